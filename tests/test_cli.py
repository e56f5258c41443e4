"""End-to-end CLI tests, from ingesting landed pages to building the dashboard tables."""

import json
from itertools import count

import pytest
from pyspark.errors import AnalysisException

from offerlens.cli import main
from offerlens.plans import dashboard_sql, ingestion, streams_sql
from offerlens.sources.curated import write_curated
from offerlens.sources.days import collect_distinct_days
from offerlens.sources.tables import DataFolder
from tests.helpers import assert_matches_sql, to_multiset
from tests.samples import make_df, make_job


@pytest.fixture
def report(spark, capsys):
    """Provide a function that runs a CLI command and parses the JSON report it prints."""

    def run(*args):
        main(list(map(str, args)), spark)
        return json.loads(capsys.readouterr().out)

    return run


@pytest.fixture
def table(spark, tmp_path):
    """Provide a function that runs a CLI command and reads its output table as a DataFrame."""
    output_ids = count()

    def run(*args):
        output_path = str(tmp_path / f"output-{next(output_ids)}")
        main([*map(str, args), "--output", output_path], spark)
        return spark.read.parquet(output_path)

    return run


def test_daily_pipeline_end_to_end(spark, sample_data, tmp_path, report, table):
    stage_counts = max(ingestion.stage_counts(spark, sample_data).collect())
    data_args = ("--data", sample_data)
    raw_args = ("--raw", tmp_path / "raw")
    curated_args = ("--curated", tmp_path / "curated")
    run_day_args = ("--run-day", stage_counts.run_date)
    total = stage_counts.deduplicated

    snapshots = report("ingest", *data_args, *raw_args, *run_day_args)
    assert [snapshot["n_offers"] for snapshot in snapshots] == [
        stage_counts.unique_ft,
        stage_counts.unique_wttj,
    ]
    assert (
        report(
            "curate",
            *raw_args,
            *curated_args,
            *run_day_args,
            "--word-lists",
            sample_data,
        )["stacked"]
        == stage_counts.stacked
    )
    assert report("register", *curated_args, "--table", "cli_jobs")["days"] == [
        str(stage_counts.run_date)
    ]
    assert report("backfill", *raw_args, *curated_args)[0]["written"] == total
    assert (
        report(
            "daily-run",
            *data_args,
            *raw_args,
            *curated_args,
            *run_day_args,
            "--table",
            "cli_jobs",
        )["snapshots"]
        == snapshots
    )
    assert spark.table("cli_jobs").count() == total

    assert (
        table("search", *curated_args, "--source", "wttj").count()
        == stage_counts.kept_wttj
    )
    assert (
        table("overview", *curated_args).filter("label = 'total'").first().value
        == total
    )
    assert sorted(
        row.position
        for row in table(
            "listing", *curated_args, "--page", 2, "--page-size", 2
        ).collect()
    ) == [3, 4]
    panels_df = table(
        "benchmark", *curated_args, "--points", tmp_path / "points"
    ).filter("panel = 'experience'")
    assert (
        sum(row.n for row in panels_df.collect())
        == spark.read.parquet(str(tmp_path / "points")).count()
    )
    assert report(
        "merge-postings", *curated_args, "--folder", tmp_path / "postings"
    ) == {"merged": [str(stage_counts.run_date)]}
    assert (
        table("summarize", *curated_args, "--folder", tmp_path / "summaries")
        .first()
        .n_rows
        == total
    )
    assert table("retag", *curated_args, "--folder", tmp_path / "retagged").isEmpty()


def test_named_query_matches_reference_sql(sample_data, table):
    assert_matches_sql(
        table("query", "top_skills", "--data", sample_data),
        dashboard_sql.TOP_SKILLS,
        sample_data,
    )


def test_saved_role_model_classifies_new_postings(
    spark, sample_data, tmp_path, report, table
):
    data_args = ("--data", sample_data)
    model_args = ("--model", tmp_path / "model")
    curated_args = ("--curated", tmp_path / "curated")
    assert report("train-roles", *data_args, *model_args)["accuracy"] >= 0.85
    posting = make_job("a", titre="Data Engineer", skills_nlp=["spark", "airflow"])
    write_curated(make_df(spark, "curated_jobs", [posting]), str(tmp_path / "curated"))
    assert (
        table("predict-roles", *curated_args, *model_args).first().predicted
        == "Data Engineer"
    )


def test_queries_are_listed_with_descriptions(capsys):
    main(["queries"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions["top_skills"] == "Each day's fifteen skills most in demand."


def test_streaming_jobs_are_consistent_with_batch_output(
    spark, sample_data, tmp_path, report, table
):
    source = DataFolder(spark, sample_data)
    lake = DataFolder(spark, str(tmp_path / "lake"))
    for table_name in ("ft_pages", "wttj_pages", "saved_searches"):
        source.table(table_name).write.parquet(lake.path(table_name))
    data_args = ("--data", lake.root)
    raw_args = ("--raw", tmp_path / "raw")
    curated_args = ("--curated", lake.path("curated_jobs"))

    def run_stream(job: str, *input_args):
        return table(f"stream-{job}", *input_args, "--folder", tmp_path / job)

    for run_day in collect_distinct_days(lake.table("ft_pages"), "run_date"):
        report(
            "daily-run",
            *data_args,
            *raw_args,
            *curated_args,
            "--run-day",
            run_day,
            "--table",
            "lake_jobs",
        )
        streamed_df = run_stream("curate", *raw_args)
        spells_df = run_stream("online-spells", *curated_args)
    jobs_df = lake.jobs()
    assert to_multiset(streamed_df) == to_multiset(jobs_df.select(streamed_df.columns))
    assert to_multiset(spells_df.select("dedup_key", "days_seen")) == to_multiset(
        jobs_df.groupBy("dedup_key").count()
    )
    assert_matches_sql(
        run_stream("feed-health", *data_args), streams_sql.FEED_HEALTH, sample_data
    )
    assert not run_stream("search-alerts", *curated_args, *data_args).isEmpty()


def test_missing_lookup_tables_fall_back_to_defaults(spark, sample_data, tmp_path):
    sample_folder = DataFolder(spark, sample_data)
    empty_folder = DataFolder(spark, str(tmp_path))
    assert sorted(empty_folder.skill_terms()) == sorted(sample_folder.skill_terms())
    assert sorted(zip(*empty_folder.search_roles().values())) == sorted(
        zip(*sample_folder.search_roles().values())
    )
    for load_lookup in (DataFolder.role_rules, DataFolder.regions):
        assert {
            entry[:2]: set(entry.keywords) for entry in load_lookup(empty_folder)
        } == {entry[:2]: set(entry.keywords) for entry in load_lookup(sample_folder)}


def test_missing_path_raises_instead_of_returning_empty_report(tmp_path, table):
    with pytest.raises(FileNotFoundError):
        table("overview", "--curated", tmp_path / "missing")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        table("overview", "--curated", tmp_path, "--word-lists", tmp_path / "missing")
