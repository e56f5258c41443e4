"""Ingest landed search pages into one raw snapshot per feed and day."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from offerlens.feeds import Feed, Hosts
from offerlens.operators import ingestion
from offerlens.session import run_concurrently
from offerlens.sources import files, raw
from offerlens.sources.days import DailyPartitions
from offerlens.sources.workspace import materialize, scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Snapshot:
    """Ingestion result for one feed and day. ``folder`` is None if the day had no pages."""

    source: str
    day: date
    n_offers: int
    n_failed_searches: int
    folder: str | None


def get_failure_report_folders(
    spark: SparkSession, raw_root: str, feed: Feed
) -> DailyPartitions:
    """Return the daily JSON Lines partitions that record failed searches so they can be retried."""
    return DailyPartitions(
        spark, files.join(raw_root, "failed-searches", feed.source), "run_date"
    )


def ingest_feeds(
    spark: SparkSession,
    pages: ingestion.PagesByFeed,
    raw_root: str,
    days: Sequence[date] | None,
    hosts: Hosts = Hosts(),
) -> list[Snapshot]:
    """Run ``ingest_feed`` for all feeds concurrently."""
    results = run_concurrently(
        spark, lambda feed: ingest_feed(pages[feed], feed, raw_root, days, hosts), pages
    )
    return [snapshot for snapshots in results for snapshot in snapshots]


def ingest_feed(
    pages: DataFrame,
    feed: Feed,
    raw_root: str,
    days: Iterable[date] | None = None,
    hosts: Hosts = Hosts(),
) -> list[Snapshot]:
    """Overwrite the feed's snapshots for the given days (default: all days in ``pages``).

    A search with an invalid page is reported and excluded without failing the job. Offers are stored in full.
    Page bodies are read once and never shuffled: a single pass validates each page and extracts its offers.

    Days with no pages are skipped. Their pages may have expired, so existing snapshots must be preserved.
    """
    spark = pages.sparkSession
    requested_days = None if days is None else sorted(set(days))
    pages, available_days = _select_pages_for_days(pages, requested_days)
    reports = get_failure_report_folders(spark, raw_root, feed)
    with scope(spark):
        parsed_pages = materialize(
            ingestion.validate_pages(pages, feed).drop("body"), "split-pages"
        )
        n_failed = reports.replace_days(
            ingestion.find_search_failures(parsed_pages), "json", available_days
        )

        # Reading the report back gives Spark its size, so it is broadcast only if it is small.
        valid_pages = ingestion.drop_failed_searches(
            parsed_pages,
            reports.read("json", "source STRING, search_no BIGINT", available_days),
        )
        offers = ingestion.dedup_by_id(
            ingestion.extract_in_country_offers(valid_pages, feed, hosts)
        )
        n_offers = raw.replace_raw_days(offers, raw_root, feed, available_days)

    def summarize_day(day: date) -> Snapshot:
        if day not in available_days:
            log.warning("%s %s: no pages", feed.source, day)
            return Snapshot(feed.source, day, 0, 0, None)
        folder = raw.snapshots(spark, raw_root, feed).folder(day)
        log.info("%s %s: %d offers in %s", feed.source, day, n_offers[day], folder)
        if n_failed[day]:
            log.warning(
                "%s %s: %d failed searches, listed in %s",
                feed.source,
                day,
                n_failed[day],
                reports.folder(day),
            )
        return Snapshot(feed.source, day, n_offers[day], n_failed[day], folder)

    return [summarize_day(day) for day in requested_days or available_days]


def _select_pages_for_days(
    pages: DataFrame, days: list[date] | None
) -> tuple[DataFrame, list[date]]:
    """Return the pages needed to ingest the given days, and the subset of days that have pages.

    A search that runs past midnight can fail on the next day, so pages are filtered by the days' ``search_no``
    range. Parquet statistics prune on that range as effectively as on a date.
    """
    day_pages = pages if days is None else pages.filter(col("run_date").isin(days))
    [(available_days, lower, upper)] = day_pages.agg(
        collect_set("run_date"), F.min("search_no"), F.max("search_no")
    ).collect()
    return pages.filter(col("search_no").between(lit(lower), lit(upper))), sorted(
        available_days
    )
