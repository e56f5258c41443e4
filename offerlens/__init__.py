"""Job-posting analytics on Spark: ingest landed search pages, build a curated history and generate reports."""

__version__ = "0.1.0"
