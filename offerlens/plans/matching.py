"""Posting similarity, cross-feed fuzzy matching, and entity resolution for vacancies and employers."""

from pyspark.sql import DataFrame, SparkSession

from offerlens.operators import identities, similarity, twins
from offerlens.operators.curation import union_sources
from offerlens.operators.postings import get_snapshot
from offerlens.sources.tables import DataFolder


def similar_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each posting in the current snapshot, return the five others with the most similar skills."""
    return similarity.similar_postings(get_snapshot(DataFolder(spark, data_dir).jobs()))


def fuzzy_cross_feed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match WTTJ offers to FT duplicates, even when wording or location format prevents an exact key match."""
    return twins.fuzzy_cross_feed_matches(
        union_sources(DataFolder(spark, data_dir).offers())
    )


def link_posting_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one identity to all postings of a vacancy, linking title changes and reposts transitively."""
    return identities.link_posting_identities(DataFolder(spark, data_dir).jobs())


def resolve_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group employer name variants that differ by case, accents, legal form or typos."""
    return identities.resolve_company_names(DataFolder(spark, data_dir).jobs())


def top_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten employers by posting count, grouped by canonical name."""
    return identities.top_employers(DataFolder(spark, data_dir).jobs())
