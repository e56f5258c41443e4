"""Persist compact daily sketches for approximate distinct counts over any date range."""

from pyspark.sql import DataFrame, SparkSession

from offerlens.operators.sketches import (
    DAY_SUMMARY_SCHEMA,
    estimate_distinct_by_period,
    summarize_days,
)
from offerlens.schemas import PARTITION_COLUMN
from offerlens.sources.days import DailyPartitions


def write_summaries(jobs: DataFrame, folder: str) -> None:
    """Write or overwrite the summary partition for each day in ``jobs``. A daily run passes only its own day."""
    DailyPartitions(jobs.sparkSession, folder, PARTITION_COLUMN).replace(
        summarize_days(jobs), "parquet"
    )


def estimate_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, trailing-week and all-time distinct vacancies and employers without scanning postings."""
    return estimate_distinct_by_period(
        DailyPartitions(spark, folder, PARTITION_COLUMN).read(
            "parquet", DAY_SUMMARY_SCHEMA
        )
    )
