"""Tests for search filters, pagination and dashboard sections."""

import pytest

from offerlens.functions import labels
from offerlens.functions.filters import Filters
from offerlens.operators import metrics, search
from offerlens.operators.dashboard import Dashboard
from offerlens.operators.saved_searches import SavedSearches
from offerlens.sources.tables import DataFolder
from tests.helpers import to_multiset
from tests.samples import day, make_df, make_job


@pytest.fixture(scope="module")
def jobs(spark):
    return make_df(
        spark,
        "curated_jobs",
        [
            make_job(
                "a",
                titre="DATA ENGINEER 100%",
                type_contrat="CDI",
                ville="75 - Paris",
                date_publication=day(-3),
            ),
            make_job(
                "b",
                titre="Chargé d'études",
                type_contrat="cdi",
                experience_annees=6,
                date_publication=day(-4),
            ),
            make_job(
                "c",
                source="wttj",
                titre="Développeur",
                region="Bretagne",
                date_publication=day(9),
            ),
            make_job("d"),
        ],
    )


@pytest.mark.parametrize(
    "filters, passing",
    [
        (Filters(), "abcd"),
        (
            Filters(
                roles=[], source="", contracts=[None], days=0, bands=[], regions=[]
            ),
            "abcd",
        ),
        (Filters(roles=["Data Engineer", "DÉVELOPPEUR"]), "ac"),
        (Filters(roles=["Developpeur", "data_engineer", "data.engineer"]), ""),
        (Filters(roles=["%", "d'études"]), "ab"),
        (Filters(source="wttj"), "c"),
        (Filters(contracts=["CDI", "' OR 1=1 --"]), "a"),
        (Filters(days=3), "ac"),
        (Filters(bands=[labels.UNKNOWN]), "acd"),
        (Filters(regions=["Île-de-France", "Bretagne"]), "ac"),
        (Filters(regions=["Atlantide"]), ""),
        (Filters(days=3, source="france-travail"), "a"),
    ],
)
def test_filters(jobs, filters, passing):
    assert (
        "".join(
            sorted(row.job_id for row in search.apply_filters(jobs, filters).collect())
        )
        == passing
    )


def test_age_filter_uses_as_of_date(jobs):
    assert [
        row.job_id
        for row in search.apply_filters(jobs, Filters(days=3), as_of=day(1)).collect()
    ] == ["c"]


@pytest.mark.parametrize("n_rows, page_size", [(53, 25), (2_500, 900)])
def test_pagination_returns_each_row_once_in_order(spark, n_rows, page_size):
    rows = [
        make_job(i, date_publication=day(i % 7) if i % 5 else None)
        for i in range(n_rows)
    ]
    sorted_rows = sorted(
        rows,
        key=lambda row: (
            -(row["date_publication"] or day(-1)).toordinal(),
            row["job_id"],
        ),
    )
    dashboard = Dashboard(make_df(spark, "curated_jobs", rows))
    actual = sorted(
        row
        for page in range(1, 5)
        for row in dashboard.listing(page, page_size).collect()
    )
    assert [(row.position, row.job_id) for row in actual] == list(
        enumerate((row["job_id"] for row in sorted_rows), 1)
    )
    assert {(row.total, row.page_count) for row in actual} == {(n_rows, 3)}


def test_paginate_rejects_page_zero(jobs):
    with pytest.raises(ValueError):
        search.paginate(jobs, 0)


@pytest.mark.parametrize("part, total, percent", [(1, 8, 12), (3, 8, 38), (23, 40, 57)])
def test_percentages_round_half_to_even(spark, part, total, percent):
    rows = [make_job(i, salaire_min=1 if i < part else None) for i in range(total)]
    assert (
        metrics.headline_kpis(make_df(spark, "curated_jobs", rows)).first().salary_pct
        == percent
    )


def test_dashboard_sections_handle_empty_results(jobs):
    dashboard = Dashboard(jobs, Filters(source="none"))
    assert {row.label: row.value for row in dashboard.overview().collect()} == {
        "total": 0,
        "salary_pct": None,
        "median_salary": 0,
        "full_remote_pct": None,
        "new_postings": 0,
    }
    assert dashboard.listing().isEmpty()
    assert dashboard.salary_benchmark().panels.isEmpty()


def test_dashboard_uses_requested_day_and_defaults_to_latest(spark):
    salaries = [(0, 40000), (0, 40001), (0, 10000), (1, 90000)]
    rows = [
        make_job(n, run_day, salaire_min=salary, experience_annees=n or None)
        for n, (run_day, salary) in enumerate(salaries)
    ]
    jobs = make_df(spark, "curated_jobs", rows)
    panels, points = Dashboard(jobs, day=day(0)).salary_benchmark()
    assert to_multiset(panels) == to_multiset(
        [
            ("coverage", "all", 2, 67, None, None, None),
            ("role", "Autre", 2, None, 40000.5, None, None),
            ("company_type", "Startup", 2, None, 40000.0, 40000, 40001),
            ("experience", labels.JUNIOR, 1, None, None, None, None),
        ]
    )
    assert [row.salaire_min for row in points.collect()] == [40001]
    assert [row.job_id for row in Dashboard(jobs).listing().collect()] == ["3"]


def test_saved_search_counts_match_individual_searches(spark, awkward_data):
    data = DataFolder(spark, awkward_data)
    jobs = data.jobs()
    regions = data.regions()
    searches = data.table("saved_searches")
    index = SavedSearches(searches, regions)
    match_counts = dict(
        index.each_search(index.matching_sets(jobs).checkpoint())
        .groupBy("search_id")
        .count()
        .collect()
    )
    for saved in searches.collect():
        filters = Filters(
            saved.roles,
            saved.source,
            saved.contracts,
            saved.max_age_days,
            saved.bands,
            saved.regions,
        )
        assert (
            match_counts.get(saved.search_id, 0)
            == search.apply_filters(jobs, filters, regions).count()
        )
