"""Base class and helpers for starting streaming jobs, writing their batches and resuming from checkpoints.

No job uses a watermark, because data can arrive days or months late and no row may be dropped. State
therefore grows with history; it is kept in RocksDB or in Parquet tables, never on the heap.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offerlens.session import is_local_mode
from offerlens.sources import files
from offerlens.sources.versions import VersionedTable
from offerlens.sources.workspace import scope


class StreamingJob(ABC):
    """Base class for jobs that maintain a table from a stream, with the checkpoint and data under one ``folder``.

    Spark retries an interrupted batch with the same rows and batch ID. Batch writes are idempotent, so a job
    restarted on the same folder neither loses nor duplicates data.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, source) -> DataFrame:
        """Apply the streaming transformations. ``source`` is a stream, or one stream per feed for pages and offers."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of the transformed stream to the stored table."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last completed batch."""

    def start(self, source, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. '1 minute'), or process available data and stop if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(source)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        with _state_store_defaults(self.spark):
            return (
                writer.foreachBatch(self._run_batch)
                .option("checkpointLocation", self.path("checkpoint"))
                .start()
            )

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scope(self.spark):
            self.store(batch_df, batch_id)

    def catch_up(self, source) -> DataFrame:
        """Process all available input and return the table."""
        self.start(source).awaitTermination()
        return self.read()

    def path(self, name: str) -> str:
        """Return the path of a subfolder under the job's folder."""
        return files.join(self.folder, name)

    def versions(self, name: str, schema: str) -> VersionedTable:
        """Return a table under the job's folder with one version per batch."""
        return VersionedTable(self.spark, self.path(name), schema)


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults for unset session configs. A query copies the settings when it starts."""
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if is_local_mode(spark):
        # Each shuffle partition commits its own state store; the default 200 take a minute per batch on one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def update_running_totals(
    totals: VersionedTable, increments: DataFrame, keys: Sequence[str], batch_id: int
) -> None:
    """Add this batch's increments to the previous totals and write the result as a new version."""
    sums = [F.sum(name).alias(name) for name in increments.columns if name not in keys]
    totals.write(
        increments.unionByName(totals.latest(before=batch_id))
        .groupBy(*keys)
        .agg(*sums),
        batch_id,
    )
