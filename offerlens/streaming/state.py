"""Stateful deduplication and change detection for streaming queries in update mode.

In update mode, an aggregation emits every key in a batch without indicating what changed, so rows are tagged
with ``current_timestamp``. In a streaming query this is the batch timestamp: Spark sets it once, records it
in the checkpoint and reuses it if the batch is retried.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, current_timestamp, struct


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the batch where the key first appears.

    Unlike a streaming ``dropDuplicates``, this partially aggregates rows before the shuffle, so a hot key
    does not overload a single task.
    """
    value_columns = [name for name in stream.columns if name not in keys]
    aggregated = (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(
            (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"),
            F.min(struct(*value_columns)).alias("_row"),
        )
    )
    return aggregated.filter("_is_new").select(
        *(name if name in keys else f"_row.{name}" for name in stream.columns)
    )


def detect_new_versions(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit the keys that have previously unseen values, with arrays of their ``new`` and ``earlier`` versions.

    A version is a distinct combination of the non-key columns. Intended for keys with only a few versions.
    """
    version = struct(*(name for name in stream.columns if name not in keys)).alias(
        "edition"
    )
    timestamped = stream.dropDuplicates().withColumn("batch_time", current_timestamp())
    changed_keys = timestamped.groupBy(*keys).agg(
        collect_list(struct(version, "batch_time")).alias("entries")
    )
    return changed_keys.withColumn("now", current_timestamp()).select(
        *keys,
        F.filter("entries", lambda entry: entry["batch_time"] == col("now"))[
            "edition"
        ].alias("new"),
        F.filter("entries", lambda entry: entry["batch_time"] != col("now"))[
            "edition"
        ].alias("earlier"),
    )
