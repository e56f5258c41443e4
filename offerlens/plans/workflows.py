"""End-to-end runs of the batch jobs on a data folder. Each result is read back from the job's output."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    count,
    count_distinct,
    length,
    lit,
    size,
)

from offerlens.feeds import FEEDS, FT, WTTJ, Feed
from offerlens.jobs import curate, merge, retag
from offerlens.jobs.convert import convert_arrays_to_lines
from offerlens.jobs.daily import run_days
from offerlens.jobs.postings_table import PostingsTable
from offerlens.operators.curation import union_sources, vacancy_fields
from offerlens.operators.groups import stack
from offerlens.operators.quality import control_totals
from offerlens.plans.curation import with_skills_as_text
from offerlens.schemas import PARTITION_COLUMN
from offerlens.session import run_concurrently
from offerlens.sources import catalog, curated, raw
from offerlens.sources.days import get_latest_day
from offerlens.sources.tables import DataFolder
from offerlens.sources.workspace import materialize, generate_scratch_path


def _export_raw_zone(data: DataFolder) -> str:
    """Export the offer tables to a scratch raw zone and return its root path."""
    root = generate_scratch_path(data.spark, "raw")
    offers = data.offers()
    run_concurrently(
        data.spark,
        lambda feed: raw.write_raw(raw.serialize_offers(offers[feed]), root, feed),
        FEEDS,
    )
    return root


def _generate_table_name() -> str:
    return f"jobs_{uuid.uuid4().hex}"


def write_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the offers to a raw zone and return the row and distinct ID counts per snapshot."""
    root = _export_raw_zone(DataFolder(spark, data_dir))
    raw_df = union_sources({feed: raw.scan_raw(spark, root, feed) for feed in FEEDS})
    return raw_df.groupBy("source", col(PARTITION_COLUMN).alias("run_date")).agg(
        count("*").alias("n_offers"), count_distinct("job_id").alias("n_ids")
    )


def scan_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the offers as indented JSON arrays, convert them to JSON Lines and read back selected fields."""
    offers = DataFolder(spark, data_dir).offers()
    array_root = generate_scratch_path(spark, "raw-arrays")
    raw_root = generate_scratch_path(spark, "raw")
    fields_by_feed = {FT: ("description", "formations"), WTTJ: ("profile", "offices")}

    def round_trip_feed(feed: Feed) -> DataFrame:
        raw.write_raw_arrays(
            raw.serialize_offers(offers[feed], indented=True), array_root, feed
        )
        convert_arrays_to_lines(spark, array_root, raw_root, feed)
        (title, company, _), (text_field, array_field) = (
            vacancy_fields(feed),
            fields_by_feed[feed],
        )
        return raw.scan_raw(spark, raw_root, feed).select(
            lit(feed.source).alias("source"),
            "run_date",
            col(feed.id_field).alias("job_id"),
            title.alias("title"),
            company.alias("company"),
            col(text_field).alias("body_text"),
            array_size(array_field).alias("n_items"),
        )

    return stack(run_concurrently(spark, round_trip_feed, FEEDS))


def curate_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the latest day of raw data and return the written partition."""
    data = DataFolder(spark, data_dir)
    raw_root = _export_raw_zone(data)
    curated_folder = generate_scratch_path(spark, "curated")
    for day in raw.list_snapshot_days(spark, raw_root)[-1:]:
        curate.curate_day(
            spark, raw_root, curated_folder, day, terms=data.skill_terms()
        )
    return with_skills_as_text(curated.scan_history(spark, curated_folder))


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the landed pages of every run date into a catalog table and return that table."""
    data = DataFolder(spark, data_dir)
    table_name = _generate_table_name()
    folders = generate_scratch_path(spark, "raw"), generate_scratch_path(
        spark, "curated"
    )
    run_days(spark, data.pages(), None, *folders, table_name, data.skill_terms())
    return with_skills_as_text(catalog.read_table(spark, table_name))


def backfill_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the history from all raw snapshots and return control totals per day and feed."""
    data = DataFolder(spark, data_dir)
    curated_folder = generate_scratch_path(spark, "curated")
    curated.write_curated(data.jobs(), curated_folder)
    curate.backfill(
        spark,
        _export_raw_zone(data),
        curated_folder,
        terms=data.skill_terms(),
        progress_folder=generate_scratch_path(spark, "backfill-progress"),
    )
    return control_totals(curated.scan_history(spark, curated_folder))


def merge_duplicate_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one record per vacancy and day, with missing fields filled from its duplicates."""
    data = DataFolder(spark, data_dir)
    return with_skills_as_text(
        merge.write_merged_offers(
            data.offers(), generate_scratch_path(spark, "merged"), data.skill_terms()
        )
    )


def write_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history as a date-partitioned table and return the output's control totals."""
    folder = generate_scratch_path(spark, "curated")
    curated.write_curated(DataFolder(spark, data_dir).jobs(), folder)
    return control_totals(curated.scan_history(spark, folder))


def register_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the history as a table and return its totals before and after adding the latest partition."""
    jobs = DataFolder(spark, data_dir).jobs()
    folder = generate_scratch_path(spark, "curated")
    table_name = _generate_table_name()
    latest_day = get_latest_day(jobs, PARTITION_COLUMN)
    is_latest = col(PARTITION_COLUMN) == lit(latest_day)
    group_cols = [PARTITION_COLUMN, "source"]

    curated.write_curated(jobs.filter(~is_latest), folder)
    catalog.register_table(spark, table_name, folder)
    before_df = materialize(
        spark.table(table_name)
        .groupBy(*group_cols)
        .agg(count("*").alias("rows_before")),
        "row-counts",
    )

    curated.write_curated(jobs.filter(is_latest), folder)
    catalog.register_table(
        spark, table_name, folder, new_days=[latest_day] if latest_day else []
    )
    after_df = (
        spark.table(table_name)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("rows_after"),
            F.sum(length("description_full")).alias("description_chars"),
            F.sum(size("skills_nlp")).alias("n_tags"),
        )
    )
    return before_df.join(after_df, group_cols, "right").fillna(0)


def scan_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register the history, then read its latest partition through the catalog."""
    folder = generate_scratch_path(spark, "curated")
    table_name = _generate_table_name()
    curated.write_curated(DataFolder(spark, data_dir).jobs(), folder)
    catalog.register_table(spark, table_name, folder)
    latest_df = catalog.read_table_day(spark, table_name)
    return latest_df.withColumn("skills_nlp", array_join("skills_nlp", ","))


def upsert_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earlier days into a postings table, upsert the latest day and return the table."""
    jobs = DataFolder(spark, data_dir).jobs()
    table = PostingsTable(spark, generate_scratch_path(spark, "postings"))
    is_latest = col(PARTITION_COLUMN) == lit(get_latest_day(jobs, PARTITION_COLUMN))
    table.merge(jobs.filter(~is_latest))
    table.merge(jobs.filter(is_latest))
    return table.read()


def retag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history retagged with the current vocabulary and return the rows whose tags changed."""
    data = DataFolder(spark, data_dir)
    return retag.retag_history(
        data.jobs(), generate_scratch_path(spark, "retagged"), data.skill_terms()
    )
