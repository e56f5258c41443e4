"""Ingestion of pages from the landing zone, and audits of the collected data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offerlens.feeds import FT, WTTJ, Feed
from offerlens.jobs.ingest import ingest_feed
from offerlens.operators import collection_audit
from offerlens.sources import raw
from offerlens.sources.tables import DataFolder
from offerlens.sources.workspace import generate_scratch_path


def _ingest_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    raw_root = generate_scratch_path(spark, "raw")
    ingest_feed(DataFolder(spark, data_dir).pages([feed])[feed], feed, raw_root)
    return raw.scan_raw(spark, raw_root, feed)


def ingest_ft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write FT's daily raw snapshots and read the offers back."""
    return _ingest_feed(spark, data_dir, FT).select(
        "run_date",
        "id",
        "intitule",
        col("entreprise.nom").alias("entreprise_nom"),
        col("salaire.libelle").alias("salaire_libelle"),
        col("dateCreation").alias("date_creation"),
    )


def ingest_wttj(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write WTTJ's daily raw snapshots of French offers with their URLs and read the offers back."""
    return _ingest_feed(spark, data_dir, WTTJ).select(
        "run_date",
        col("objectID").alias("object_id"),
        "name",
        col("organization.name").alias("organization_name"),
        "salary_minimum",
        "url_publique",
    )


def audit_offer_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fetched offer with the reason ingestion keeps or drops it."""
    return collection_audit.audit_offer_arrivals(DataFolder(spark, data_dir).pages())


def failed_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find failed searches to retry, with the failure cause and the offers lost."""
    return collection_audit.find_failed_searches(DataFolder(spark, data_dir).pages())


def incomplete_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find searches to retry because some of their pages are missing from the landing zone."""
    return collection_audit.incomplete_searches(DataFolder(spark, data_dir).page_logs())


def search_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offers and failures per run and planned search, including searches that never ran."""
    data = DataFolder(spark, data_dir)
    return collection_audit.search_yield(
        data.pages(), data.search_roles(), [region.code for region in data.regions()]
    )


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the offers that remain after each stage, per daily run."""
    return collection_audit.stage_counts(DataFolder(spark, data_dir).pages())


def search_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find role searches that return the same offers."""
    return collection_audit.search_overlap(DataFolder(spark, data_dir).pages())


def feed_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: offer fields that appear, disappear or become null between consecutive runs."""
    return collection_audit.feed_field_drift(DataFolder(spark, data_dir).pages())
