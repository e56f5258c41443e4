"""Named queries over a data folder, each a function of ``(spark, data_dir)`` that returns a DataFrame.

Queries that write data use a new folder under ``spark.checkpoint.dir``; the data folder is never
modified. Each module has a matching ``*_sql`` module with equivalent DuckDB queries, used by the tests.
"""
