"""Views over the curated history: a daily snapshot and the latest record per posting."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, struct

from offerlens.functions.skills import skill_set
from offerlens.schemas import POSTING_SORT_KEY, PARTITION_COLUMN, POSTING_KEY
from offerlens.sources.days import get_latest_day


def get_snapshot(jobs: DataFrame, run_date: date | None = None) -> DataFrame:
    """Return the rows for one run date (default: latest). Filters on a literal to enable partition pruning."""
    return jobs.filter(
        col(PARTITION_COLUMN) == lit(run_date or get_latest_day(jobs, PARTITION_COLUMN))
    )


def get_latest_postings(
    jobs: DataFrame, *columns: str, **aggregates: Column
) -> DataFrame:
    """Return one row per posting, with ``columns`` from its latest run date and ``aggregates`` over its history.

    The columns are packed into one struct so that reports built on the result share one scan and shuffle.
    """
    postings = jobs.groupBy(*POSTING_SORT_KEY).agg(
        max_by(struct(*columns), PARTITION_COLUMN).alias("_latest"),
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return postings.select(*POSTING_KEY, "_latest.*", *aggregates)


def postings_with_skills(jobs: DataFrame, *columns: str) -> DataFrame:
    """Like ``get_latest_postings``, but also return each posting's sorted, distinct ``skills``."""
    return (
        get_latest_postings(jobs, "skills_nlp", *columns)
        .withColumn("skills", skill_set())
        .drop("skills_nlp")
    )
