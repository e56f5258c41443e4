"""Model training and pattern mining on the curated history."""
