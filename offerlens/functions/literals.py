"""Lists and lookup tables as Spark literals."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, try_element_at


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal that is sent to the JVM in one call and constant-folded by the optimizer."""
    return from_json(lit(json.dumps(value, default=str)), data_type)


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a sorted array literal of the distinct values."""
    return nested_literal(sorted(set(values)), "ARRAY<STRING>")


def map_lookup(
    mapping: Mapping[str, object], key: Column, value_type: str = "STRING"
) -> Column:
    """Look up ``key`` in ``mapping``, returning null if it is absent."""
    return try_element_at(
        nested_literal(dict(mapping), f"MAP<STRING, {value_type}>"), key
    )
