"""Structured Streaming jobs that handle out-of-order and arbitrarily late data, and resume after a restart."""
