"""Approximate statistics from mergeable sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    struct,
    unix_date,
    when,
)

from offerlens.functions.labels import UNKNOWN
from offerlens.operators.groups import row_count
from offerlens.operators.postings import get_latest_postings
from offerlens.operators.salaries import filter_plausible_salary
from offerlens.schemas import PARTITION_COLUMN
from offerlens.session import get_shuffle_partitions

# 2**14 HyperLogLog buckets: about 16 KB per sketch and a standard error of 0.8%.
HLL_PRECISION = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

DAY_SUMMARY_SCHEMA = (
    f"measure STRING, n_rows BIGINT, sketch BINARY, {PARTITION_COLUMN} DATE"
)
_DISTINCT_MEASURES = {"n_vacancies": "dedup_key", "n_companies": "entreprise"}


def summarize_days(jobs: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog ``sketch`` of distinct values per run date and ``measure``."""
    # Sketches ignore empty strings, which are valid values here, so prefix every value.
    sketches = [
        hll_sketch_agg(concat(lit("="), column), HLL_PRECISION).alias(measure)
        for measure, column in _DISTINCT_MEASURES.items()
    ]
    summaries = jobs.groupBy(PARTITION_COLUMN).agg(
        count("*").alias("n_rows"), *sketches
    )
    return summaries.unpivot(
        [PARTITION_COLUMN, "n_rows"], list(_DISTINCT_MEASURES), "measure", "sketch"
    )


def estimate_distinct_by_period(summaries: DataFrame) -> DataFrame:
    """Roll up summaries into daily, trailing-week and cumulative row counts and vacancy and employer estimates."""
    window = Window.partitionBy("measure").orderBy(unix_date(PARTITION_COLUMN))
    frame_starts = {"day": 0, "week": -6, "to_date": Window.unboundedPreceding}
    span_stats = [
        struct(
            lit(span).alias("span"),
            F.sum("n_rows").over(window.rangeBetween(start, 0)).alias("n_rows"),
            hll_sketch_estimate(
                hll_union_agg("sketch").over(window.rangeBetween(start, 0))
            ).alias("n"),
        )
        for span, start in frame_starts.items()
    ]
    estimates = summaries.select(
        PARTITION_COLUMN, "measure", array(*span_stats).alias("spans")
    )
    estimates = estimates.select(PARTITION_COLUMN, "measure", inline("spans"))
    return estimates.groupBy(PARTITION_COLUMN, "span", "n_rows").agg(
        *(
            F.max(when(col("measure") == measure, col("n"))).alias(measure)
            for measure in _DISTINCT_MEASURES
        )
    )


def approx_salary_quantiles(
    jobs: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Estimate percentiles of plausible salaries per sector and contract type, without interpolation."""
    group_cols = ["secteur", "type_contrat"]
    postings = filter_plausible_salary(
        get_latest_postings(jobs, *group_cols, "salaire_min")
    ).fillna(UNKNOWN, group_cols)
    quantiles = percentile_approx(
        "salaire_min",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    return postings.groupBy(*group_cols).agg(
        count("*").alias("n"),
        *(
            quantiles[i].alias(f"p{percentile}")
            for i, percentile in enumerate(percentiles)
        ),
    )


def frequent_values(
    df: DataFrame, fields: Sequence[str], support: float = 0.002
) -> DataFrame:
    """Return each field's values with a relative frequency of at least ``support``, and none below half of it.

    Uses a single-pass frequent-items sketch. With m counters the error is below 3.5 / m of the rows, so the
    sketch is sized for an error under ``support / 8``, and the threshold is midway between the two bounds.
    Sketches are merged in two levels so that no task receives one from every input split.
    """
    n_counters = int(32 / support)
    max_items = int(2 / support)
    shard = pmod(
        spark_partition_id(), lit(get_shuffle_partitions(df.sparkSession))
    ).alias("shard")
    values = (
        df.select(shard, *fields)
        .unpivot(["shard"], list(fields), "field", "value")
        .dropna()
    )
    shard_sketches = values.groupBy("field", "shard").agg(
        expr(f"approx_top_k_accumulate(value, {n_counters})").alias("sketch")
    )
    merged = shard_sketches.groupBy("field").agg(
        expr(f"approx_top_k_combine(sketch, {n_counters})").alias("sketch")
    )
    estimates = merged.select(
        "field", inline(expr(f"approx_top_k_estimate(sketch, {max_items})"))
    )
    estimates = estimates.toDF("field", "value", "n_estimate").withColumn(
        "n_total", row_count(df)
    )
    return estimates.filter(col("n_estimate") >= 0.75 * support * col("n_total"))
