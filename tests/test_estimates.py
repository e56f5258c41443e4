"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, when

from offerlens.jobs.summaries import estimate_distinct, write_summaries
from offerlens.operators.sketches import frequent_values
from offerlens.plans import estimates
from offerlens.plans.shared_sql import LABELLED_JOBS
from tests.helpers import connect_duckdb
from tests.samples import day, make_df, make_job


@pytest.fixture(params=["large_sample_data", "awkward_data", "empty_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_counts = connect_duckdb(data_dir).execute("""
        SELECT day, span, count(*), count(DISTINCT dedup_key), count(DISTINCT entreprise)
        FROM curated_jobs, (SELECT DISTINCT date_partition AS day FROM curated_jobs),
            (VALUES ('day', 0), ('week', 6), ('to_date', 99999)) AS spans (span, reach)
        WHERE day - date_partition BETWEEN 0 AND reach GROUP BY ALL ORDER BY ALL
    """).fetchall()
    for row, expected in zip(
        sorted(estimates.approx_distinct_postings(spark, data_dir).collect()),
        exact_counts,
        strict=True,
    ):
        assert row[:3] == expected[:3]
        assert row[3:] == pytest.approx(expected[3:], rel=0.05)


def test_summary_writes_are_incremental_and_idempotent(spark, tmp_path):
    for rows in (
        [make_job("a", 0, entreprise="")],
        [make_job("a", 7), make_job("b", 7)],
        [make_job("a", 7), make_job("b", 7)],
    ):
        write_summaries(make_df(spark, "curated_jobs", rows), str(tmp_path))
    counts_by_span = {
        row.span: row[2:]
        for row in estimate_distinct(spark, str(tmp_path)).collect()
        if row[0] == day(7)
    }
    assert counts_by_span == {"day": (2, 2, 0), "week": (2, 2, 0), "to_date": (3, 2, 1)}


def test_quantiles_are_observed_salaries_within_rank_error(spark, data_dir):
    groups = connect_duckdb(data_dir).execute(f"""
        WITH {LABELLED_JOBS}
        SELECT coalesce(secteur, 'Non renseigné'), coalesce(type_contrat, 'Non renseigné'), list_sort(list(salary))
        FROM postings WHERE salary IS NOT NULL GROUP BY ALL ORDER BY ALL
    """).fetchall()
    rows = sorted(estimates.approx_salary_quantiles(spark, data_dir).collect())
    for row, (sector, contract, salaries) in zip(rows, groups, strict=True):
        assert row[:3] == (sector, contract, len(salaries))
        assert list(row[3:]) == sorted(row[3:]) and set(row[3:]) <= set(salaries)
        for quantile, value in zip((0.1, 0.25, 0.5, 0.75, 0.9), row[3:]):
            assert bisect_left(salaries, value) <= (quantile + 0.01) * row.n + 1
            assert bisect_right(salaries, value) >= (quantile - 0.01) * row.n - 1


def assert_frequent_items(rows, exact_counts: dict, total: int) -> None:
    reported = {(row.field, row.value): row for row in rows}
    assert len(reported) == len(rows)
    assert {
        item for item, count in exact_counts.items() if count >= 0.002 * total
    } <= set(reported)
    for item, row in reported.items():
        assert exact_counts[item] >= 0.001 * total
        assert (
            abs(row.n_estimate - exact_counts[item]) <= 0.001 * total
            and row.n_total == total
        )


def test_finds_all_frequent_values(spark, data_dir):
    connection = connect_duckdb(data_dir)
    exact_counts = connection.execute("""
        SELECT name, value, count(*) FROM (UNPIVOT curated_jobs ON entreprise, titre, ville) GROUP BY ALL
    """).fetchall()
    [(total,)] = connection.execute("SELECT count(*) FROM curated_jobs").fetchall()
    rows = estimates.approx_frequent_values(spark, data_dir).collect()
    assert_frequent_items(
        rows, {(field, value): count for field, value, count in exact_counts}, total
    )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    total, row_id = 1_000_000, col("id")
    value = (
        when(row_id % 500 < 20, row_id % 500)
        .when(row_id % 1500 == 20, -1)
        .otherwise(row_id + 1000)
    )
    df = spark.range(total, numPartitions=20).select(value.cast("STRING").alias("name"))
    exact_counts = {("name", str(frequent_value)): 2000 for frequent_value in range(20)}
    assert_frequent_items(frequent_values(df, ["name"]).collect(), exact_counts, total)
