"""Posting lifecycle and feed quality reports built from the daily snapshots."""

from pyspark.sql import DataFrame, SparkSession

from offerlens.operators import history, quality
from offerlens.sources.tables import DataFolder


def posting_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each posting's version history with validity periods (SCD Type 2)."""
    return history.posting_versions(DataFolder(spark, data_dir).jobs())


def daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect postings that were added, relisted, removed or edited between consecutive snapshots."""
    return history.daily_changes(DataFolder(spark, data_dir).jobs())


def posting_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival curves of how long postings stay online, per role."""
    data = DataFolder(spark, data_dir)
    return history.posting_survival(data.jobs(), data.role_rules())


def reposted_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vacancies reposted under a new ID or in the other feed."""
    return history.reposted_offers(DataFolder(spark, data_dir).jobs())


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness of the curated columns per feed and day."""
    return quality.field_completeness(DataFolder(spark, data_dir).jobs())


def run_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feed's daily row count with its baseline to detect missed and partial runs."""
    return quality.run_volumes(DataFolder(spark, data_dir).jobs())


def collection_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag between a posting's publication and its first collection, per feed."""
    return history.collection_lag(DataFolder(spark, data_dir).jobs())
