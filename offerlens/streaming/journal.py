"""A date-partitioned log of the rows written by each micro-batch."""

from collections.abc import Iterable
from datetime import date
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, lit

from offerlens.sources import files
from offerlens.sources.days import DailyPartitions
from offerlens.sources.versions import has_success_marker, write_with_success_marker

BATCH_COLUMN = "batch"
SEGMENT_COLUMN = "segment"


class _Segment(NamedTuple):
    """A day's entries for a range of batches. Level 0 is a single batch; higher levels compact the level below."""

    first: int
    last: int
    level: int


class Journal:
    """A log of batches stored as Parquet under ``<folder>/<day column>=<day>/batch=<n>/``.

    A batch overwrites only its own partitions, so it is safe to retry after an interruption at any point.
    Unaffected days incur no I/O.

    Once a day has ``fan_in`` earlier segments at the same level, they are compacted into one under
    ``<folder>/_merged`` and never read again. Both the number of folders read and write amplification therefore
    grow logarithmically with the day's batch count. Nothing is deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        day_column: str,
        schema: str,
        fan_in: int = 16,
    ):
        self._spark, self._fan_in = spark, fan_in
        self._days = DailyPartitions(spark, folder, day_column)
        self._merged = DailyPartitions(spark, files.join(folder, "_merged"), day_column)
        self._schema = f"{schema}, {BATCH_COLUMN} BIGINT"

    def record(self, batch_df: DataFrame, batch_id: int) -> list[date]:
        """Write a batch, overwriting any earlier attempt, and return the affected days."""
        day_column = self._days.column
        observation = Observation()
        entries = batch_df.withColumn(BATCH_COLUMN, lit(batch_id)).observe(
            observation, collect_set(day_column).alias("days")
        )
        writer = entries.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(day_column, BATCH_COLUMN).parquet(self._days.root)
        affected_days = sorted(observation.get["days"])
        for day in affected_days:
            self._compact(day, batch_id)
        return affected_days

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Return the entries for the given days (all by default), each with its ``batch`` ID."""
        compacted_days = set(self._merged.days())
        requested_days = (
            compacted_days.union(self._days.days()) if days is None else set(days)
        )
        segments = [
            (day, segment)
            for day in sorted(requested_days & compacted_days)
            for segment in self._segments(day)
        ]
        return self._read(segments, whole_days=requested_days - compacted_days)

    def read_batch(self, days: Iterable[date], batch_id: int) -> DataFrame:
        """Return the entries that one batch wrote for the given days."""
        return self.read(days).filter(col(BATCH_COLUMN) == batch_id).drop(BATCH_COLUMN)

    def read_since(self, first_day: date, before_batch: int) -> DataFrame:
        """Return the entries dated ``first_day`` or later from batches preceding ``before_batch``."""
        entries = self.read(day for day in self._days.days() if day >= first_day)
        return entries.filter(col(BATCH_COLUMN) < before_batch).drop(BATCH_COLUMN)

    def _compact(self, day: date, batch_id: int) -> None:
        """Compact the day's segments from earlier batches. Only the current batch can still be retried, so it is excluded."""
        committed = [
            segment for segment in self._segments(day) if segment.last < batch_id
        ]
        for level in count():
            level_segments = [
                segment for segment in committed if segment.level == level
            ]
            if len(level_segments) < self._fan_in:
                return
            merged = _Segment(
                level_segments[0].first, level_segments[-1].last, level + 1
            )
            write_with_success_marker(
                self._read([(day, segment) for segment in level_segments]).drop(
                    self._days.column
                ),
                self._folder(day, merged),
            )
            committed[-len(level_segments) :] = [merged]

    def _segments(self, day: date) -> list[_Segment]:
        """Return the fewest segments covering each of the day's batches once, in order, ignoring incomplete compactions."""
        batch_ids = map(
            int,
            files.list_partition_values(
                self._spark, self._days.folder(day), BATCH_COLUMN
            ),
        )
        segment_names = files.list_partition_values(
            self._spark, self._merged.folder(day), SEGMENT_COLUMN
        )
        candidates = [
            *(_Segment(n, n, 0) for n in batch_ids),
            *(_Segment(*map(int, name.split("_"))) for name in segment_names),
        ]
        selected = []
        for segment in sorted(
            candidates, key=lambda segment: (segment.first, -segment.level)
        ):
            is_disjoint = not selected or segment.first > selected[-1].last
            if is_disjoint and (
                segment.level == 0
                or has_success_marker(self._spark, self._folder(day, segment))
            ):
                selected.append(segment)
        return selected

    def _folder(self, day: date, segment: _Segment) -> str:
        if segment.level == 0:
            return files.join(self._days.folder(day), f"{BATCH_COLUMN}={segment.first}")
        return files.join(
            self._merged.folder(day), f"{SEGMENT_COLUMN}={'_'.join(map(str, segment))}"
        )

    def _read(
        self, segments: list[tuple[date, _Segment]], whole_days: Iterable[date] = ()
    ) -> DataFrame:
        entries = self._days.read("parquet", self._schema, whole_days)
        for root, is_merged in ((self._days.root, False), (self._merged.root, True)):
            if folders := [
                self._folder(day, segment)
                for day, segment in segments
                if (segment.level > 0) == is_merged
            ]:
                segment_entries = (
                    self._spark.read.schema(self._schema)
                    .option("basePath", str(root))
                    .parquet(*folders)
                )
                entries = entries.unionByName(
                    segment_entries.drop(SEGMENT_COLUMN), allowMissingColumns=True
                )
        return entries
