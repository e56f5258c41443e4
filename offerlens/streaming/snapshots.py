"""Streams over a raw zone whose snapshots may be redelivered under the same file names and in either layout.

Spark's file source tracks files by name, so it would miss an overwritten file. This source uses a fingerprint of
each day's files as its offset, and each batch contains the days whose fingerprints changed.
"""

import hashlib
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from datetime import date
from itertools import batched

from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from offerlens.feeds import FEEDS
from offerlens.jobs.curate import DAYS_PER_COMMIT, curate_days
from offerlens.sources import files, raw
from offerlens.sources.curated import scan_history
from offerlens.sources.days import collect_distinct_days
from offerlens.streaming.runner import StreamingJob
from offerlens.vocabulary import SKILL_TERMS


def read_raw_zone_stream(spark: SparkSession, root: str) -> DataFrame:
    """Return a stream that emits a ``run_date`` whenever a snapshot for that day is added or modified."""
    # Spark runs the source in a process that may be unable to import this package, so its classes are pickled
    # by value and must not depend on anything else in the package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(_SnapshotDataSource)
    reader = spark.readStream.format(_SnapshotDataSource.name()).option(
        "sources", ",".join(feed.source for feed in FEEDS)
    )
    return reader.load(files.to_arrow_uri(files.qualify_path(spark, root)))


class _SnapshotDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "offerlens-landings"

    def schema(self) -> str:
        return "run_date DATE"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _SnapshotStreamReader(
            self.options["path"], self.options["sources"].split(",")
        )


class _SnapshotStreamReader(DataSourceStreamReader):
    def __init__(self, root: str, sources: list[str]):
        self._root, self._sources = root, sources

    def initialOffset(self) -> dict[str, str]:
        return {}

    def latestOffset(self) -> dict[str, str]:
        """Return a hash of each day's file paths, sizes and modification times."""
        filesystem, root = FileSystem.from_uri(self._root)
        files_by_day = defaultdict(list)
        for source in self._sources:
            for folder in filesystem.get_file_info(
                FileSelector(f"{root}/{source}", allow_not_found=True)
            ):
                if folder.base_name.startswith("date="):
                    files_by_day[folder.base_name.removeprefix("date=")] += [
                        (file.path, file.size, file.mtime_ns)
                        for file in filesystem.get_file_info(
                            FileSelector(folder.path, allow_not_found=True)
                        )
                        if not file.base_name.startswith(("_", "."))
                    ]
        return {
            day: hashlib.sha256(repr(sorted(file_stats)).encode()).hexdigest()
            for day, file_stats in sorted(files_by_day.items())
            if file_stats
        }

    def partitions(
        self, start: dict[str, str], end: dict[str, str]
    ) -> list[InputPartition]:
        return [InputPartition([day for day in end if end[day] != start.get(day)])]

    def read(self, partition: InputPartition) -> Iterator[tuple[date]]:
        return ((date.fromisoformat(day),) for day in partition.value)


def _get_existing_snapshot_days(batch_df: DataFrame, raw_root: str) -> list[date]:
    return sorted(
        set(collect_distinct_days(batch_df, "run_date")).intersection(
            raw.list_snapshot_days(batch_df.sparkSession, raw_root)
        )
    )


class SnapshotCuration(StreamingJob):
    """Maintains a curated table in ``<folder>/jobs`` that matches the daily job's output for the current snapshots.

    Offers missing from a new snapshot are removed, and any duplicates replace them. Unchanged days are not rewritten.
    An unreadable snapshot, such as one still being written, leaves its partition unchanged until it is redelivered.
    """

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        raw_root: str,
        folder: str,
        terms: Sequence[str] = SKILL_TERMS,
    ):
        super().__init__(spark, folder)
        self._raw_root, self._terms = raw_root, terms

    def transform(self, source: DataFrame) -> DataFrame:
        return source

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        for days in batched(
            _get_existing_snapshot_days(batch_df, self._raw_root), DAYS_PER_COMMIT
        ):
            curate_days(
                self.spark,
                self._raw_root,
                self.path("jobs"),
                days,
                self._terms,
                skip_unreadable=True,
            )

    def read(self) -> DataFrame:
        return scan_history(self.spark, self.path("jobs"))


class SnapshotJobAdapter(StreamingJob):
    """Runs a job on each feed's offers for new or changed snapshot days. The job must be unaffected by redelivered offers."""

    output_mode = "append"

    def __init__(self, job: StreamingJob, raw_root: str):
        super().__init__(job.spark, job.folder)
        self._job, self._raw_root = job, raw_root

    def transform(self, source: DataFrame) -> DataFrame:
        return source

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        days = _get_existing_snapshot_days(batch_df, self._raw_root)
        offers = {
            feed: raw.scan_raw(self.spark, self._raw_root, feed, days) for feed in FEEDS
        }
        self._job.store(self._job.transform(offers), batch_id)

    def read(self) -> DataFrame:
        return self._job.read()
