"""Tests for physical plans: native operators, column pruning, predicate pushdown and shuffle counts."""

import re

import pytest

from offerlens.functions.filters import Filters
from offerlens.operators.curation import dedup_cross_source, union_sources, with_skills
from offerlens.operators.dashboard import Dashboard
from offerlens.plans import (
    curation,
    dashboard,
    demand,
    history,
    ingestion,
    salaries,
    steps,
    upkeep,
    workflows,
)
from offerlens.plans.directory import discover_queries
from offerlens.sources import catalog
from offerlens.sources.curated import scan_curated, write_curated
from offerlens.sources.tables import DataFolder
from tests.helpers import get_physical_plan, written_frames
from tests.samples import day

REPORT_MODULES = {
    module.__name__
    for module in (curation, dashboard, demand, history, salaries, upkeep)
}
REPORTS = [
    query for query in discover_queries().values() if query.__module__ in REPORT_MODULES
]


@pytest.fixture
def data(spark, awkward_data) -> DataFolder:
    return DataFolder(spark, awkward_data)


def get_file_scans(df) -> list[str]:
    return re.findall("FileScan .*", get_physical_plan(df))


@pytest.mark.parametrize("query", REPORTS)
def test_reports_avoid_python_udfs_and_cross_joins_and_prune_unused_description(
    spark, awkward_data, query
):
    result_df = query(spark, awkward_data)
    assert not re.search(
        "Python|InPandas|InArrow|CartesianProduct|NestedLoopJoin",
        get_physical_plan(result_df),
    )
    assert any("description_full" in scan for scan in get_file_scans(result_df)) == (
        query is history.field_completeness
    )


def test_curation_shuffles_once_and_tags_after_deduplication(data):
    plan = get_physical_plan(
        with_skills(dedup_cross_source(union_sources(data.offers())), ["kubernetes"])
    )
    after_shuffle, before_shuffle = plan.split("Exchange")
    assert "partial_min_by" in before_shuffle
    assert "kubernetes" in after_shuffle and "kubernetes" not in before_shuffle


def test_raw_scan_prunes_unused_fields(spark, awkward_data):
    [scan] = get_file_scans(curation.parse_salary(spark, awkward_data))
    assert scan.endswith(
        "ReadSchema: struct<id:string,salaire:struct<libelle:string>,run_date:date>"
    )


def test_salary_benchmark_scans_once_with_predicate_pushdown(data):
    filters = Filters(source="wttj", contracts=["CDI", "CDD"], days=7)
    [scan] = get_file_scans(
        Dashboard(data.jobs(), filters, day(7), as_of=day(7)).salary_benchmark().panels
    )
    pushed_filters = scan.split("PushedFilters")[1]
    assert (
        f"EqualTo(date_partition,{day(7)})" in pushed_filters
        and f"GreaterThanOrEqual(date_publication,{day(0)})" in pushed_filters
    )
    assert (
        "EqualTo(source,wttj)" in pushed_filters and "In(type_contrat" in pushed_filters
    )


def test_overview_scans_once_and_kpi_total_shuffles_once(spark, data, awkward_data):
    assert len(get_file_scans(Dashboard(data.jobs(), day=day(7)).overview())) == 1
    assert (
        get_physical_plan(steps.kpi_total(spark, awkward_data)).count("Exchange") == 1
    )


def test_tag_changes_need_no_join_shuffle_or_description(spark, awkward_data):
    assert not re.search(
        "Join|Exchange|description_full",
        get_physical_plan(workflows.retag_history(spark, awkward_data)),
    )


def test_ingestion_scans_response_bodies_once(spark, awkward_data):
    with written_frames() as written_dfs:
        ingestion.ingest_ft(spark, awkward_data)
    assert sum("body" in scan for df in written_dfs for scan in get_file_scans(df)) == 1


def test_early_listing_page_avoids_global_sort(data):
    plan = get_physical_plan(Dashboard(data.jobs()).listing(page=2))
    assert "TakeOrderedAndProject(limit=50" in plan and "rangepartitioning" not in plan


def test_single_day_read_prunes_other_partitions(spark, data, tmp_path):
    write_curated(data.jobs(), str(tmp_path))
    assert all(
        f"date_partition={day(7)}" in file
        for file in scan_curated(spark, str(tmp_path)).inputFiles()
    )

    catalog.register_table(spark, "pruned", str(tmp_path))
    [scan] = get_file_scans(catalog.read_table_day(spark, "pruned"))
    assert re.search(rf"PartitionFilters: \[[^\]]*= {day(7)}", scan)
