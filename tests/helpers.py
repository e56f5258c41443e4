"""Test helpers for evaluating and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from unittest.mock import patch

import duckdb
from pyspark.sql import Column, DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from offerlens.sources.tables import SCHEMAS

# DuckDB-to-Spark type mapping, for types whose names differ.
SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def _normalize_value(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or list of rows to a multiset. Timestamps are compared in UTC."""
    if isinstance(rows, DataFrame):
        rows = [row.values() for row in rows.toArrow().to_pylist()]
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that ``df`` has the same schema and rows as the DuckDB query, and return the row count."""
    cursor = connect_duckdb(data_dir).execute(sql)
    assert df.dtypes == [
        (name, SPARK_TYPES.get(str(dtype), str(dtype).lower()))
        for name, dtype, *_ in cursor.description
    ]
    actual = to_multiset(df)
    expected = to_multiset(cursor.fetchall())
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])
    return actual.total()


def evaluate_expression(spark, expression: Column, schema: str, rows: list) -> list:
    """Evaluate the expression on each row, in order. Single-column rows may be passed as scalars."""
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        value
        for (value,) in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark configs. They are unset on exit, so use only for configs left at their defaults."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


@contextmanager
def written_frames(inspect=lambda df: df):
    """Yield a list that captures ``inspect(df)`` for each DataFrame just before it is written."""
    captured = []
    original_write = ClassicDataFrame.write.fget

    def capture_write(df: DataFrame):
        captured.append(inspect(df))
        return original_write(df)

    with patch.object(ClassicDataFrame, "write", property(capture_write)):
        yield captured


class Stopped(Exception):
    """Raised to simulate a crash."""


def inject_failure(target, name: str, call: int = 1, after: bool = False):
    """Patch a function to raise ``Stopped`` on call number ``call``, before or after running the original."""
    original = getattr(target, name)
    call_counter = count(1)

    def failing_wrapper(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stopped

    return patch.object(target, name, failing_wrapper)
