"""Streaming file sources with explicit schemas."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod

from offerlens.feeds import FEEDS, Feed
from offerlens.schemas import PARTITION_COLUMN, JOB_FIELDS, PAGE_SCHEMA, to_ddl
from offerlens.sources.tables import SCHEMAS, DataFolder
from offerlens.sources.workspace import generate_scratch_path

REPLAY_BATCHES = 3

# A rerun overwrites a day's partition, which can delete files that a stream has listed but not yet read.
# Skipping them is safe because their rows arrive again in the new files.
_IGNORE_MISSING_FILES = {"ignoreMissingFiles": "true"}


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema,
    files_per_batch: int = 1_000,
    **options: str,
) -> DataFrame:
    """Stream existing and newly arriving files from a folder, as Parquet by default."""
    reader = (
        spark.readStream.format("parquet")
        .schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
    )
    return reader.load(str(folder), **options)


def read_page_streams(data: DataFolder) -> dict[Feed, DataFrame]:
    """Return a stream of pages for each feed, picking up files as collectors add them."""
    return {
        feed: read_file_stream(data.spark, data.path(f"{feed.name}_pages"), PAGE_SCHEMA)
        for feed in FEEDS
    }


def read_offer_streams(data: DataFolder) -> dict[Feed, DataFrame]:
    """Return a stream of offers for each feed, picking up files as they are added."""
    table_names = {feed: f"{feed.name}_offers" for feed in FEEDS}
    return {
        feed: read_file_stream(data.spark, data.path(name), SCHEMAS[name])
        for feed, name in table_names.items()
    }


def read_curated_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a curated table, picking up daily partitions as they are added."""
    # Spark puts the partition column last, even if the first partition appears after the stream starts.
    data_fields = {
        name: data_type
        for name, data_type in JOB_FIELDS.items()
        if name != PARTITION_COLUMN
    }
    return read_file_stream(
        spark,
        folder,
        f"{to_ddl(data_fields)}, {PARTITION_COLUMN} DATE",
        **_IGNORE_MISSING_FILES,
    ).select(*JOB_FIELDS)


def replay_table(
    data: DataFolder,
    table_name: str,
    columns: Sequence[str] = ("*",),
    n_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table as a stream of several micro-batches, to backfill a streaming job's table.

    A file stream advances by whole files, so a table with enough files is streamed in place. If it has fewer
    files than batches, the selected columns are first distributed round-robin into new files in the shared folder.
    """
    spark, table = data.spark, data.table(table_name)
    folder = data.path(table_name)
    schema = SCHEMAS[table_name]
    n_files = len(table.inputFiles())
    if n_files < max(n_batches, 2):
        bucketed = table.select(
            *columns, pmod(monotonically_increasing_id(), lit(n_batches)).alias("hand")
        )
        folder = generate_scratch_path(spark, "replay")
        schema = bucketed.schema
        bucketed.write.partitionBy("hand").parquet(folder)
        n_files = len(spark.read.schema(schema).parquet(folder).inputFiles())
    return (
        read_file_stream(spark, folder, schema, max(1, math.ceil(n_files / n_batches)))
        .drop("hand")
        .select(*columns)
    )
