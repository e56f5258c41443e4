"""Approximate statistics over the full history."""

from pyspark.sql import DataFrame, SparkSession

from offerlens.jobs.summaries import estimate_distinct, write_summaries
from offerlens.operators import sketches
from offerlens.sources.tables import DataFolder
from offerlens.sources.workspace import generate_scratch_path


def approx_distinct_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vacancy and employer counts per day, per week and overall from stored daily summaries."""
    summaries_path = generate_scratch_path(spark, "day-summaries")
    write_summaries(DataFolder(spark, data_dir).jobs(), summaries_path)
    return estimate_distinct(spark, summaries_path)


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary quantiles by sector and contract type."""
    return sketches.approx_salary_quantiles(DataFolder(spark, data_dir).jobs())


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent employers, titles and cities across all snapshots."""
    return sketches.frequent_values(
        DataFolder(spark, data_dir).jobs(), ["entreprise", "titre", "ville"]
    )
