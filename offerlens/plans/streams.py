"""Streaming jobs run over a replay of the stored tables. Each returns the job's final output table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from offerlens.feeds import FEEDS, Feed
from offerlens.operators.ingestion import ARRIVAL_ORDER
from offerlens.operators.saved_searches import SavedSearches
from offerlens.plans.curation import with_skills_as_text
from offerlens.session import run_concurrently
from offerlens.sources.tables import DataFolder
from offerlens.sources.workspace import generate_scratch_path
from offerlens.streaming.curation import CrossFeedMatches, Curation
from offerlens.streaming.ingestion import FeedHealth, PageIngestion
from offerlens.streaming.inputs import replay_table
from offerlens.streaming.monitoring import OnlineSpells, SearchAlerts, SkillDemand


def _replay_feeds(
    data: DataFolder,
    kind: str,
    columns: Callable[[Feed], Sequence[str]] = lambda feed: ["*"],
) -> dict[Feed, DataFrame]:
    """Replay each feed's 'pages' or 'offers' table as a stream."""
    streams = run_concurrently(
        data.spark,
        lambda feed: replay_table(data, f"{feed.name}_{kind}", columns(feed)),
        FEEDS,
    )
    return dict(zip(FEEDS, streams))


def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each day's deduplicated offers as pages arrive and searches fail."""
    job = PageIngestion(spark, generate_scratch_path(spark, "page-ingestion"))
    offers = job.catch_up(_replay_feeds(DataFolder(spark, data_dir), "pages"))
    return offers.select("source", "run_date", "job_id", *ARRIVAL_ORDER, "title")


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages, failures and offers per feed in ten-minute windows, with an alarm flag."""
    job = FeedHealth(spark, generate_scratch_path(spark, "feed-health"))
    return job.catch_up(_replay_feeds(DataFolder(spark, data_dir), "pages"))


def stream_curate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the curated table as raw offers arrive."""
    data = DataFolder(spark, data_dir)
    job = Curation(spark, generate_scratch_path(spark, "curation"), data.skill_terms())
    return with_skills_as_text(job.catch_up(_replay_feeds(data, "offers")))


def stream_cross_feed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match offers for the same vacancy across the two feeds as they arrive."""
    job = CrossFeedMatches(spark, generate_scratch_path(spark, "cross-feed-matches"))
    return job.catch_up(
        _replay_feeds(DataFolder(spark, data_dir), "offers", job.input_columns)
    )


def stream_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a rolling seven-day count of published postings per skill."""
    job = SkillDemand(spark, generate_scratch_path(spark, "skill-demand"))
    return job.catch_up(
        replay_table(DataFolder(spark, data_dir), "curated_jobs", job.input_columns)
    )


def stream_online_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the continuous periods during which each vacancy is online."""
    job = OnlineSpells(spark, generate_scratch_path(spark, "online-spells"))
    return job.catch_up(
        replay_table(DataFolder(spark, data_dir), "curated_jobs", job.input_columns)
    )


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per saved search and matching newly published vacancy."""
    data = DataFolder(spark, data_dir)
    searches = SavedSearches(data.table("saved_searches"), data.regions())
    job = SearchAlerts(spark, generate_scratch_path(spark, "search-alerts"), searches)
    return job.catch_up(replay_table(data, "curated_jobs", job.input_columns))
