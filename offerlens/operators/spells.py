"""Sessionize postings into spells: the continuous periods during which a vacancy is online.

A *posting interval* is one posting's part of a spell: the ``days`` on which it was observed, plus the spell's
``first_day`` and ``last_day``. A single observation is a one-day interval. Merging intervals is
order-independent and idempotent, which lets a stream extend its spells without rereading their history.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_max,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    date_from_unix_date,
    desc,
    flatten,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    unix_date,
)

from offerlens.operators.groups import with_group_totals
from offerlens.schemas import POSTING_SORT_KEY, PARTITION_COLUMN, POSTING_KEY

# Observations up to this many days apart belong to the same spell, so one missed run does not end it.
MAX_GAP_DAYS = 2

INTERVAL_SCHEMA = "dedup_key STRING, first_day DATE, last_day DATE, source STRING, job_id STRING, days ARRAY<DATE>"
SPELL_SCHEMA = (
    "dedup_key STRING, first_day DATE, last_day DATE, days_seen INT, n_postings BIGINT"
)
_SPELL_KEY = ("dedup_key", "first_day", "last_day")


def to_posting_intervals(jobs: DataFrame) -> DataFrame:
    """Convert each curated row to a one-day posting interval."""
    day = col(PARTITION_COLUMN)
    return jobs.select(
        "dedup_key",
        day.alias("first_day"),
        day.alias("last_day"),
        *POSTING_KEY,
        array(day).alias("days")
    )


def merge_posting_intervals(
    new: DataFrame, existing: DataFrame, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Merge nearby spells of vacancies with a ``new`` interval, returning one interval per posting and spell.

    Only a vacancy's distinct date ranges are collected in one task, and the calendar bounds their number.
    Its postings, which are unbounded, stay distributed across the cluster.
    """
    if max_gap_days < 1:
        raise ValueError("The gap must be at least one day")
    intervals = new.withColumn("is_new", lit(True)).unionByName(
        existing.withColumn("is_new", lit(False))
    )
    periods = collect_set(
        struct(
            unix_date("first_day").alias("first"), unix_date("last_day").alias("last")
        )
    )

    def expand_periods(start_offset: int, end_offset: int) -> Column:
        return flatten(
            transform(
                periods,
                lambda p: sequence(p["first"] + start_offset, p["last"] + end_offset),
            )
        )

    # A period starts a spell if no earlier period is within the allowed gap, and ends one if no later period is.
    vacancy_aggs = {
        "is_touched": bool_or("is_new"),
        "openings": array_except(periods["first"], expand_periods(1, max_gap_days)),
        "closings": array_except(periods["last"], expand_periods(-max_gap_days, -1)),
    }
    spell_start = array_max(
        F.filter("openings", lambda day: day <= unix_date("first_day"))
    )
    spell_end = array_min(
        F.filter("closings", lambda day: day >= unix_date("last_day"))
    )
    return (
        with_group_totals(intervals, ["dedup_key"], vacancy_aggs, spread_by=POSTING_KEY)
        .filter("is_touched")
        .withColumns(
            {
                "first_day": date_from_unix_date(spell_start),
                "last_day": date_from_unix_date(spell_end),
            }
        )
        .groupBy(*POSTING_SORT_KEY, *_SPELL_KEY)
        .agg(array_distinct(flatten(collect_set("days"))).alias("days"))
    )


def aggregate_spells(merged_intervals: DataFrame) -> DataFrame:
    """Aggregate merged intervals to one row per spell, with counts of distinct days and postings."""
    observations = merged_intervals.select(
        *_SPELL_KEY, posexplode("days").alias("place", "day")
    )
    return observations.groupBy(*_SPELL_KEY).agg(
        size(collect_set("day")).alias("days_seen"),
        count_if(col("place") == 0).alias("n_postings"),
    )


def drop_superseded_spells(revisions: DataFrame) -> DataFrame:
    """Keep the latest revision of each spell. Spells only grow, so the latest revision covers all earlier ones."""
    window = Window.partitionBy("dedup_key").orderBy(
        "first_day", desc("last_day"), desc("days_seen"), desc("n_postings")
    )
    max_previous_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_current = coalesce(col("last_day") > max_previous_end, lit(True))
    return (
        revisions.withColumn("is_current", is_current)
        .filter("is_current")
        .drop("is_current")
    )
