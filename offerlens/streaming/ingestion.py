"""Streaming ingestion of landed pages and collector health monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, window

from offerlens.feeds import Hosts
from offerlens.functions.text import is_non_empty
from offerlens.operators import ingestion
from offerlens.operators.collection_audit import page_outcomes
from offerlens.operators.groups import stack
from offerlens.operators.ingestion import (
    ARRIVAL_ORDER,
    DAILY_OFFER_KEY,
    SEARCH_KEY,
    PagesByFeed,
)
from offerlens.sources.workspace import materialize_with_count
from offerlens.streaming.deltas import DeltaTable
from offerlens.streaming.journal import BATCH_COLUMN, Journal
from offerlens.streaming.runner import StreamingJob, update_running_totals
from offerlens.streaming.state import deduplicate_stream

TOO_MANY_REQUESTS = 429

_INGESTED_OFFER_SCHEMA = """
    source STRING, job_id STRING, search_no BIGINT, page_no BIGINT, pos INT, title STRING, offer STRING,
    run_date DATE
"""


class PageIngestion(StreamingJob):
    """Maintains each day's deduplicated offers with their full payloads, matching the daily ingestion output.

    A batch upserts only new or higher-ranked offers. A bad page can arrive after its search's offers were
    published, so all arrivals are journalled and the streaming state tracks each search's days. Only the IDs
    retracted by a failure are looked up in the journal, which may hold a duplicate from a successful search.
    """

    def __init__(self, spark: SparkSession, folder: str, hosts: Hosts = Hosts()):
        super().__init__(spark, folder)
        self._hosts = hosts
        self._journal = Journal(
            spark,
            self.path("arrivals"),
            "run_date",
            f"{_INGESTED_OFFER_SCHEMA}, reason STRING",
        )
        self._failures = Journal(
            spark, self.path("failures"), "run_date", "source STRING, search_no BIGINT"
        )
        self._offers = DeltaTable(
            spark,
            self.path("offers"),
            "run_date",
            _INGESTED_OFFER_SCHEMA,
            DAILY_OFFER_KEY,
            ARRIVAL_ORDER,
        )

    def transform(self, source: PagesByFeed) -> DataFrame:
        """Return one row per offer arrival, plus a row with the failure ``reason`` for each day of a failed search."""
        validated_pages = {
            feed: ingestion.validate_pages(pages, feed)
            for feed, pages in source.items()
        }
        arrivals = stack(
            ingestion.extract_in_country_offers(pages, feed, self._hosts)
            for feed, pages in validated_pages.items()
        )
        failures = ingestion.find_search_failures(
            stack(validated_pages.values())
        ).select(*SEARCH_KEY, "run_date", "reason")
        return arrivals.unionByName(failures, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        days = self._journal.record(batch_df, batch_id)
        arrivals = self._journal.read_batch(days, batch_id)
        # A separate journal gives Spark size statistics for the failures, so it can broadcast them when small.
        failed_days = self._failures.record(
            arrivals.filter(isnotnull("reason")).select(*SEARCH_KEY, "run_date"),
            batch_id,
        )

        new_failures = self._failures.read_batch(failed_days, batch_id)
        retracted = self._offers.read(failed_days, batch_id).join(
            new_failures, list(SEARCH_KEY), "left_semi"
        )
        retracted, n_retracted = materialize_with_count(
            retracted.select(*DAILY_OFFER_KEY, BATCH_COLUMN), "withdrawn-offers"
        )
        if n_retracted:
            fallback_offers = self._journal.read(failed_days).join(
                retracted, list(DAILY_OFFER_KEY), "left_semi"
            )
            arrivals = arrivals.unionByName(fallback_offers.drop(BATCH_COLUMN))
        offers_with_id = arrivals.filter(is_non_empty(col("job_id"))).drop("reason")
        self._offers.upsert(
            ingestion.drop_failed_searches(offers_with_id, self._failures.read(days)),
            batch_id,
            retracted,
        )

    def read(self) -> DataFrame:
        return self._offers.read().drop(BATCH_COLUMN)


class FeedHealth(StreamingJob):
    """Counts pages, failures and offers per feed and time window, setting ``alarm`` when over 10% of pages are bad."""

    def __init__(
        self, spark: SparkSession, folder: str, window_duration: str = "10 minutes"
    ):
        super().__init__(spark, folder)
        self._window = window_duration
        self._totals = self.versions(
            "windows",
            "source STRING, window_start TIMESTAMP, n_pages BIGINT, n_bad BIGINT, n_throttled BIGINT, n_offers BIGINT",
        )

    def transform(self, source: PagesByFeed) -> DataFrame:
        pages = page_outcomes(source).select(
            *SEARCH_KEY, "page_no", "fetched_at", "status", "reason", "n_offers"
        )
        return deduplicate_stream(pages, [*SEARCH_KEY, "page_no"]).select(
            "source",
            window("fetched_at", self._window)["start"].alias("window_start"),
            lit(1).alias("n_pages"),
            col("reason").isNotNull().cast("INT").alias("n_bad"),
            col("status")
            .eqNullSafe(TOO_MANY_REQUESTS)
            .cast("INT")
            .alias("n_throttled"),
            "n_offers",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        update_running_totals(
            self._totals, batch_df, ["source", "window_start"], batch_id
        )

    def read(self) -> DataFrame:
        return self._totals.latest().withColumn(
            "alarm", 10 * col("n_bad") > col("n_pages")
        )
