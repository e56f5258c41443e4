"""Tests for cluster behaviour: data skew, task retries and shared intermediate storage."""

from collections.abc import Iterator
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    left,
    lit,
    md5,
    right,
    udf,
    upper,
    when,
)

from offerlens.feeds import FT
from offerlens.jobs.ingest import ingest_feed
from offerlens.operators import (
    curation,
    demand,
    history,
    metrics,
    quality,
    salaries,
    spells,
)
from offerlens.operators.components import connected_components
from offerlens.operators.groups import salted_join, join_null_safe, with_group_totals
from offerlens.operators.numbering import with_row_numbers, with_offsets
from offerlens.operators.saved_searches import SavedSearches
from offerlens.operators.similarity import similar_postings
from offerlens.schemas import PARTITION_COLUMN, JOB_SCHEMA
from offerlens.sources import files, raw
from offerlens.sources.tables import DataFolder
from offerlens.sources.workspace import (
    keeps_only_result,
    materialize,
    scope,
    get_shared_folder,
)
from offerlens.streaming.inputs import read_file_stream
from offerlens.streaming.monitoring import SearchAlerts
from tests.helpers import to_multiset, settings, written_frames
from tests.samples import day, make_df

N_ROWS = 60_000
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def hot_jobs(spark) -> DataFrame:
    """Return skewed postings for one feed and day, where a third share the same dedup key and employer."""
    unique_key = md5(col("id").cast("STRING"))
    skewed_key = when(col("id") % 3 == 0, "hot").otherwise(unique_key)
    df = spark.range(N_ROWS, numPartitions=8).withColumns(
        {
            "job_id": unique_key,
            "source": lit(FT.source),
            PARTITION_COLUMN: lit(day(0)),
            "dedup_key": skewed_key,
            "entreprise": skewed_key,
            "type_contrat": lit("CDI"),
            "salaire_min": (30_000 + col("id") % 500).cast("INT"),
            "skills_nlp": array(lit("sql")),
        }
    )
    return materialize(
        make_df(spark, "curated_jobs", []).unionByName(df.drop("id"), True), "hot-jobs"
    )


def iter_shuffle_sizes(node) -> Iterator[list[int]]:
    """Yield the partition sizes, in bytes, of each executed shuffle under a physical plan node."""
    if node.nodeName() == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif node.nodeName().endswith("QueryStage"):
        children = [node.plan()]
    else:
        children = [node.children().apply(i) for i in range(node.children().size())]
    if node.nodeName() == "ShuffleQueryStage":
        yield list(node.mapStats().get().bytesByPartitionId())
    for child in children:
        yield from iter_shuffle_sizes(child)


def merged_stints(jobs: DataFrame) -> DataFrame:
    intervals = spells.to_posting_intervals(jobs)
    return spells.aggregate_spells(spells.merge_posting_intervals(intervals, intervals))


@pytest.mark.parametrize(
    "operator",
    [
        curation.dedup_cross_source,
        curation.trace_survivors,
        quality.dedup_losses,
        history.reposted_offers,
        history.posting_versions,
        metrics.top_companies,
        demand.company_profiles,
        demand.skill_share_by_role,
        salaries.salary_grid,
        merged_stints,
    ],
)
def test_hot_key_does_not_skew_shuffles(spark, hot_jobs, operator):
    with settings(spark, NO_BROADCAST):
        assert_no_skew(large_shuffles(operator(hot_jobs)))


def large_shuffles(result: DataFrame) -> list[list[int]]:
    result.toArrow()
    return [
        sizes
        for sizes in iter_shuffle_sizes(result._jdf.queryExecution().executedPlan())
        if sum(sizes) > 5 * N_ROWS
    ]


def assert_no_skew(shuffles: list[list[int]]) -> None:
    # A balanced partition holds 1/8 of the shuffle; the hot key's partition would hold more than 1/3.
    assert (
        shuffles and [sizes for sizes in shuffles if max(sizes) >= sum(sizes) / 5] == []
    )


def with_varied_skills(jobs: DataFrame) -> DataFrame:
    return jobs.withColumn(
        "skills_nlp",
        array(lit("sql"), left("dedup_key", lit(2)), right("dedup_key", lit(2))),
    )


def vacancy_components(jobs: DataFrame) -> DataFrame:
    return connected_components(
        jobs.select(col("dedup_key").alias("a"), upper("job_id").alias("b"))
    )


def suggestions(jobs: DataFrame) -> DataFrame:
    return similar_postings(with_varied_skills(jobs), orders=2)


@pytest.mark.parametrize("operator", [vacancy_components, suggestions])
def test_hot_key_does_not_skew_intermediate_shuffles(spark, hot_jobs, operator):
    with settings(spark, NO_BROADCAST), written_frames(large_shuffles) as steps:
        materialize(operator(hot_jobs), "result")
    assert_no_skew([sizes for shuffles in steps for sizes in shuffles])


def test_results_and_alerts_scale_to_100k_saved_searches(spark, hot_jobs, tmp_path):
    phrases = when(col("id") > 0, array(left(md5(col("id").cast("STRING")), lit(12))))
    searches_df = spark.range(100_000).select(
        col("id").alias("search_id"), phrases.alias("roles")
    )
    overrides = {
        "titre": left("dedup_key", lit(14)),
        "date_publication": col(PARTITION_COLUMN),
    }
    hot_jobs.withColumns(overrides).write.parquet(str(tmp_path / "jobs"))
    with settings(spark, NO_BROADCAST):
        searches = SavedSearches(
            make_df(spark, "saved_searches", []).unionByName(searches_df, True)
        )
        with written_frames(large_shuffles) as steps:
            results = materialize(
                searches.results(spark.read.parquet(str(tmp_path / "jobs"))), "result"
            )
        alert_job = SearchAlerts(spark, str(tmp_path / "alerts"), searches)
        alerts = alert_job.catch_up(
            read_file_stream(spark, tmp_path / "jobs", JOB_SCHEMA)
        )
    assert_no_skew([sizes for shuffles in steps for sizes in shuffles])
    assert dict(results.groupBy("total").count().collect()) == {
        N_ROWS: 1,
        1: 40_000,
        0: 59_999,
    }
    assert dict(alerts.groupBy(col("search_id") == 0).count().collect()) == {
        True: 40_001,
        False: 40_000,
    }


def test_salted_join_avoids_skew_on_hot_key(spark, hot_jobs):
    with settings(spark, NO_BROADCAST):
        joined = salted_join(
            hot_jobs, hot_jobs.groupBy("dedup_key").count(), ["dedup_key"]
        )
        assert joined.toArrow().num_rows == N_ROWS
    assert_no_skew(large_shuffles(joined))


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("n_rows", [0, 20, 9_000])
def test_salted_join_matches_unsalted_join(spark, how, n_rows):
    """Cover four hot keys (including null), mismatched join key types, and keys with 0, 1 or 2 lookup rows."""
    row_id = col("id")
    key = when(row_id % 3 == 0, row_id % 9).when(row_id % 3 == 1, row_id)
    df = spark.range(n_rows).withColumn("key", key.cast("INT"))
    lookup_rows = [(None, -1), (0, -2), *((n, n) for n in range(0, 9_000, 2))]
    lookup = spark.createDataFrame(lookup_rows, "key BIGINT, value INT")
    with settings(spark, NO_BROADCAST):
        assert to_multiset(salted_join(df, lookup, ["key"], how)) == to_multiset(
            join_null_safe(df, lookup, ["key"], how)
        )


def test_group_totals_are_added_to_all_rows_including_null_keys(spark):
    df = spark.createDataFrame(
        [(None, 1), (None, 2), ("a", 3), ("a", 3)], "key STRING, value INT"
    )
    totals = with_group_totals(
        df, ["key"], {"total": F.sum("value")}, spread_by=["value"]
    )
    assert to_multiset(totals) == to_multiset(
        [(None, 1, 3), (None, 2, 3), ("a", 3, 6), ("a", 3, 6)]
    )


def fail_first_task_attempts(df: DataFrame, column: str) -> DataFrame:
    """Add a pass-through filter that fails each task's first attempt to force a retry."""

    def fail_on_first_attempt(_):
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost task")
        return True

    return df.filter(udf(fail_on_first_attempt, "BOOLEAN")(column))


def test_large_group_row_numbering_is_parallel_and_retry_safe(spark):
    df = spark.range(9_000, numPartitions=2).withColumn(
        "team", when(col("id") % 3 > 0, "large")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = with_row_numbers(
            fail_first_task_attempts(df, "id"), ["team"], [-col("id")]
        )
    assert len(numbered.inputFiles()) == 8

    teams = {"large": [n for n in range(9_000) if n % 3], None: range(0, 9_000, 3)}
    expected = [
        (n, team, row_number)
        for team, ids in teams.items()
        for row_number, n in enumerate(reversed(ids), start=1)
    ]
    assert to_multiset(numbered) == to_multiset(expected)


def test_task_retries_do_not_change_snapshot_or_counts(spark, awkward_data, tmp_path):
    def ingest_and_read(pages: DataFrame, root: str):
        counts = [
            (snapshot.n_offers, snapshot.n_failed_searches)
            for snapshot in ingest_feed(pages, FT, root)
        ]
        return counts, to_multiset(raw.serialize_offers(raw.scan_raw(spark, root, FT)))

    pages = DataFolder(spark, awkward_data).pages()[FT]
    assert ingest_and_read(
        fail_first_task_attempts(pages, "page_no"), str(tmp_path / "retried")
    ) == ingest_and_read(pages, str(tmp_path / "calm"))


def test_materialize_writes_to_checkpoint_dir(spark):
    [file] = materialize(spark.range(1, numPartitions=1), "probe").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scope_cleans_up_only_its_own_tables(spark):
    tables = {"before": materialize(spark.range(1, numPartitions=1), "probe")}

    @keeps_only_result
    def operator(df):
        tables["step"] = materialize(df, "probe")
        return tables["step"]

    def get_existing_tables():
        return {
            name
            for name, table in tables.items()
            if files.exists(spark, table.inputFiles()[0])
        }

    with scope(spark):
        tables["result"] = operator(tables["before"])
        assert get_existing_tables() == {"before", "result"}
    assert get_existing_tables() == {"before"}


def test_offsets_accumulate_across_blocks_within_each_group(spark):
    df = spark.createDataFrame(
        [(None, 1, 5), (None, 12, 0), (None, 13, 2), ("a", 2, 3)],
        "team STRING, n INT, w INT",
    )
    offsets = with_offsets(df, ["team"], floor(col("n") / 10), ["n"], col("w"))
    assert to_multiset(offsets.select("n", "offset")) == to_multiset(
        [(1, 0), (12, 5), (13, 5), (2, 0)]
    )
