"""Transform raw snapshots into the curated table, as a daily load or a backfill."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, struct, when

from offerlens.feeds import FEEDS, Feed
from offerlens.operators.curation import (
    dedup_cross_source,
    normalize_offers,
    with_skills,
)
from offerlens.operators.groups import stack
from offerlens.schemas import PARTITION_COLUMN
from offerlens.session import run_concurrently
from offerlens.sources import files, raw
from offerlens.sources.curated import replace_curated_days, replace_curated_table
from offerlens.sources.days import DailyPartitions
from offerlens.sources.workspace import materialize, scope
from offerlens.vocabulary import SKILL_TERMS

log = logging.getLogger(__name__)

DAYS_PER_COMMIT = 7
QUARANTINE_SCHEMA = "source STRING, file STRING, text STRING, run_date DATE"


class UnreadableSnapshotError(ValueError):
    """Raised when a snapshot has only malformed records, since curating it would erase the feed's rows for that day."""


@dataclass(frozen=True)
class SnapshotCount:
    """Counts of valid offers (including duplicates) and malformed records for one feed and day."""

    day: date
    source: str
    n_read: int
    n_damaged: int


@dataclass(frozen=True)
class CurationReport:
    """Exact row counts per stage. ``read`` and ``normalized`` are per source; only ``read`` includes malformed records."""

    days: list[date]
    read: dict[str, int]
    normalized: dict[str, int]
    stacked: int
    written: int
    snapshots: list[SnapshotCount]
    refused: list[date]


def get_quarantine_folders(spark: SparkSession, curated_folder: str) -> DailyPartitions:
    """Return the daily Parquet partitions of malformed records, which are hidden from readers of the curated table."""
    return DailyPartitions(spark, files.join(curated_folder, "_quarantine"), "run_date")


def curate_days(
    spark: SparkSession,
    raw_root: str,
    curated_folder: str,
    days: Iterable[date],
    terms: Sequence[str] = SKILL_TERMS,
    keep_history: bool = True,
    skip_unreadable: bool = False,
) -> CurationReport:
    """Overwrite the curated partitions for the given days, using one scan of the raw files and one shuffle.

    Other partitions are preserved unless ``keep_history=False``. Malformed records are quarantined.

    An unreadable snapshot raises before any curated row is written. With ``skip_unreadable``, its day is reported
    in ``refused`` and keeps its existing rows while the other days are processed. A day may be missing from one feed,
    but a day missing from all feeds raises: a wrong path or date is more likely than an intent to clear the partition.
    """
    days = sorted(set(days))
    if missing_days := set(days).difference(raw.list_snapshot_days(spark, raw_root)):
        raise FileNotFoundError(
            f"No feed has a snapshot of {min(missing_days)} in {raw_root}"
        )

    def read_and_normalize(feed: Feed) -> DataFrame:
        records = raw.scan_items(spark, raw_root, feed, days).select("*", "offer.*")
        return normalize_offers(
            records,
            feed,
            damage=when(col("damaged"), struct("file", "text", "run_date")),
        )

    with scope(spark):
        records = materialize(
            stack(run_concurrently(spark, read_and_normalize, FEEDS)), "raw-items"
        )
        counts = _count_items(records, days)
        rejected_days = sorted(
            {count.day for count in counts if count.n_damaged and not count.n_read}
        )
        try:
            if rejected_days and not (skip_unreadable and keep_history):
                raise UnreadableSnapshotError(
                    f"A snapshot of {rejected_days[0]} in {raw_root} has no readable offer: {counts}"
                )
            # Skill tagging is the expensive step, so deduplicate first.
            jobs = with_skills(
                dedup_cross_source(records.filter(isnull("damage")).drop("damage")),
                terms,
            )
            if keep_history:
                n_written = sum(
                    replace_curated_days(
                        jobs, curated_folder, set(days).difference(rejected_days)
                    ).values()
                )
            else:
                n_written = replace_curated_table(jobs, curated_folder)
        finally:
            _write_quarantine(
                records, counts, get_quarantine_folders(spark, curated_folder)
            )

    by_source = {
        feed.source: [count for count in counts if count.source == feed.source]
        for feed in FEEDS
    }
    n_normalized = {
        source: sum(count.n_read for count in group)
        for source, group in by_source.items()
    }
    n_read = {
        source: sum(count.n_read + count.n_damaged for count in group)
        for source, group in by_source.items()
    }
    report = CurationReport(
        days,
        n_read,
        n_normalized,
        sum(n_normalized.values()),
        n_written,
        counts,
        rejected_days,
    )
    log.log(logging.INFO if n_read == n_normalized else logging.WARNING, "%s", report)
    return report


def _count_items(records: DataFrame, days: list[date]) -> list[SnapshotCount]:
    rows = (
        records.groupBy(PARTITION_COLUMN, "source")
        .agg(F.count("job_id"), count_if(isnull("job_id")))
        .collect()
    )
    counts_by_key = {(day, source): counts for day, source, *counts in rows}
    return [
        SnapshotCount(day, feed.source, *counts_by_key.get((day, feed.source), (0, 0)))
        for day in days
        for feed in FEEDS
    ]


def _write_quarantine(
    records: DataFrame, counts: list[SnapshotCount], partitions: DailyPartitions
) -> None:
    """Overwrite the quarantine partitions for days with malformed records in this run or a previous one."""
    existing_days = partitions.days()
    days = [
        count.day for count in counts if count.n_damaged or count.day in existing_days
    ]
    partitions.replace_days(
        records.filter(isnotnull("damage")).select("source", "damage.*"),
        "parquet",
        days,
    )


def curate_day(
    spark: SparkSession, raw_root: str, curated_folder: str, day: date, **options
) -> CurationReport:
    """Run ``curate_days`` for a single run date."""
    return curate_days(spark, raw_root, curated_folder, [day], **options)


def backfill(
    spark: SparkSession,
    raw_root: str,
    curated_folder: str,
    first_day: date = date.min,
    last_day: date = date.max,
    terms: Sequence[str] = SKILL_TERMS,
    progress_folder: str | None = None,
    days_per_commit: int = DAYS_PER_COMMIT,
    skip_unreadable: bool = False,
) -> list[CurationReport]:
    """Curate all raw snapshots in the date range, committing in batches of ``days_per_commit`` days.

    Curating a day is idempotent. If ``progress_folder`` is set, completed days are checkpointed there and
    skipped when the backfill is restarted with the same folder.
    """
    checkpoint = (
        DailyPartitions(spark, progress_folder, "done") if progress_folder else None
    )
    completed = set(checkpoint.days() if checkpoint else ())
    pending = [
        day
        for day in raw.list_snapshot_days(spark, raw_root)
        if first_day <= day <= last_day and day not in completed
    ]

    reports = []
    for days in batched(pending, days_per_commit):
        reports.append(
            curate_days(
                spark,
                raw_root,
                curated_folder,
                days,
                terms,
                skip_unreadable=skip_unreadable,
            )
        )
        if checkpoint:
            for day in set(days).difference(reports[-1].refused):
                files.make_folder(spark, checkpoint.folder(day))
    return reports


def curate_raw_zone(
    spark: SparkSession,
    raw_root: str,
    curated_folder: str,
    terms: Sequence[str] = SKILL_TERMS,
) -> list[CurationReport]:
    """Backfill every day in an existing raw zone, skipping days with unreadable snapshots."""
    return backfill(spark, raw_root, curated_folder, terms=terms, skip_unreadable=True)
