"""Report tests on small inputs with hand-computed results. Each input covers a tie, a null and a boundary value."""

from datetime import date

import pytest

from offerlens.feeds import FT, WTTJ
from offerlens.functions.labels import CONFIRMED, JUNIOR, SENIOR, UNKNOWN
from offerlens.plans.directory import discover_queries
from offerlens.vocabulary import ROLE_RULES
from tests.helpers import to_multiset
from tests.samples import day, make_job, page, write_data_folder

F, W = FT.source, WTTJ.source
D0, D1, D2, D3 = map(day, range(4))
LOOKUP_TABLES = {
    "role_rules": [rule._asdict() for rule in ROLE_RULES],
    "skill_terms": [{"term": term} for term in ("aws", "r", "sql")],
    "search_roles": [{"role": "Data Engineer", "ft_role": "Data Engineer"}],
    "search_regions": [
        {"region_code": "11", "region_name": "North", "keywords": ["paris"]},
        {"region_code": "84", "region_name": "South", "keywords": ["lyon"]},
    ],
}


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a named query on the given tables and asserts its column types and rows."""

    def assert_query_result(
        query_name: str,
        expected_types: str,
        expected: list[tuple],
        **tables: list[dict],
    ) -> None:
        result = discover_queries()[query_name](
            spark, write_data_folder(tmp_path, **LOOKUP_TABLES | tables)
        )
        assert " ".join(dtype for _, dtype in result.dtypes) == expected_types
        assert to_multiset(result) == to_multiset(expected)

    return assert_query_result


def jobs(*overrides: dict) -> list[dict]:
    return [make_job(job_id, **fields) for job_id, fields in enumerate(overrides)]


def make_salary_rows(salaries: list[int | None], **fields) -> list[dict]:
    return [fields | {"salaire_min": salary} for salary in salaries]


def test_top_skills(check):
    skill_lists = [["z", "z", None, ""], ["z", "Z"], list("abcdefghijklmn")]
    expected = [
        (D0, 1, "z", 2),
        *((D0, rank, skill, 1) for rank, skill in enumerate("Zabcdefghijklm", start=2)),
    ]
    rows = [
        *jobs(*({"skills_nlp": skills} for skills in skill_lists)),
        make_job("untagged", 1),
    ]
    check("top_skills", "date int string bigint", expected, curated_jobs=rows)


def test_top_skills_from_raw(check):
    ft = [
        {"id": "1", "intitule": "A", "description": "aws", "run_date": D0},
        {"id": "1", "intitule": "A", "description": "SQL, R&D", "run_date": D1},
        {"id": "2", "intitule": "B", "description": None, "run_date": D0},
    ]
    wttj = [
        {"objectID": "0", "name": "a", "profile": "aws", "run_date": D1},
        {"objectID": "3", "name": "C", "profile": "<b>sql</b> nosql", "run_date": D0},
        {"objectID": "4", "name": "D", "key_missions": ["aws"], "run_date": D0},
    ]
    expected = [(1, "sql", 2, 0.5), (2, "aws", 1, 0.25), (3, "r", 1, 0.25)]
    check(
        "top_skills_from_raw",
        "int string bigint double",
        expected,
        ft_offers=ft,
        wttj_offers=wttj,
    )


def test_top_companies(check):
    rows = jobs(
        *(
            {"entreprise": name}
            for name in [None, None, None, "z", "z", "", *"Zabcdefgh"]
        )
    )
    expected = [
        (D0, 1, "z", 2),
        *((D0, rank, name, 1) for rank, name in enumerate(["", *"Zabcdefg"], start=2)),
    ]
    check("top_companies", "date int string bigint", expected, curated_jobs=rows)


def test_posting_breakdowns(check):
    rows = jobs(
        {"type_contrat": "CDI", "remote": "fulltime", "experience_annees": 2},
        {"type_contrat": "cdi", "remote": "Fulltime", "experience_annees": 5},
        {"source": W, "remote": "no", "experience_annees": 6},
        {"source": W},
    )
    breakdowns = {
        "source": {F: 2, W: 2},
        "contract": {"CDI": 1, "Autre": 3},
        "remote": {"Full remote": 1, "Présentiel": 1, UNKNOWN: 2},
        "experience": {JUNIOR: 1, CONFIRMED: 1, SENIOR: 1, UNKNOWN: 1},
    }
    expected = [
        (D0, dimension, *item)
        for dimension, counts in breakdowns.items()
        for item in counts.items()
    ]
    check(
        "posting_breakdowns", "date string string bigint", expected, curated_jobs=rows
    )


def test_median_salary_by_role(check):
    rows = jobs(
        *make_salary_rows([15_000, 40_000, 40_001, None], titre="DevOps"),
        *make_salary_rows([15_001, 65_000, 200_000]),
        *make_salary_rows([199_999], titre="QA"),
    )
    expected = [
        (D0, "Autre", 1, 2, 40_000.5),
        (D0, "DevOps", 2, 2, 40_000.5),
        (D0, "QA Engineer", 3, 1, 199_999.0),
    ]
    check(
        "median_salary_by_role",
        "date string int bigint double",
        expected,
        curated_jobs=rows,
    )


def test_salary_by_company_type(check):
    rows = jobs(
        *make_salary_rows([40_000], taille_entreprise="199"),
        *make_salary_rows([45_001, 15_000, None]),
        *make_salary_rows([30_000], taille_entreprise="200"),
        *make_salary_rows([30_000], taille_entreprise="5000"),
        *make_salary_rows([90_000], taille_entreprise="5001"),
    )
    check(
        "salary_by_company_type",
        "date string bigint int int int string",
        [
            (D0, "Startup", 2, 42_500, 40_000, 45_001, "42,500 €"),
            (D0, "Autre", 2, 30_000, 30_000, 30_000, "30,000 €"),
            (D0, "Grand groupe", 1, 90_000, 90_000, 90_000, "90,000 €"),
        ],
        curated_jobs=rows,
    )


def test_skill_salary_premium(check):
    rows = jobs(
        *make_salary_rows([50_000, 60_000], skills_nlp=["sql", "sql", "aws"]),
        *make_salary_rows([40_000, None, 200_000], skills_nlp=["sql"]),
        *make_salary_rows([30_000, 35_001, 40_000, 40_000], skills_nlp=[None]),
    )
    rows.append(make_job(0, -1, salaire_min=99_000, skills_nlp=["sql", "aws"]))
    expected = [("Autre", "sql", 3, 4, 50_000.0, 37_500.5, 12_499.5)]
    check(
        "skill_salary_premium",
        "string string bigint bigint double double double",
        expected,
        curated_jobs=rows,
    )


def test_salary_grid(check):
    rows = jobs(
        *make_salary_rows(
            [20_000, 20_000, 40_000, 15_000], type_contrat="CDI", experience_annees=2
        ),
        *make_salary_rows([60_000, None], type_contrat="CDI"),
        *make_salary_rows([90_000], type_contrat="CDD"),
    )
    overall_stats = 4, 20_000.0, 30_000.0, 45_000.0
    check(
        "salary_grid",
        "int string string string bigint double double double",
        [
            (0, "all", "all", "all", *overall_stats),
            (1, "Autre", "all", "all", *overall_stats),
            (2, "Autre", "Startup", "all", *overall_stats),
            (3, "Autre", "Startup", JUNIOR, 3, 20_000.0, 20_000.0, 30_000.0),
            (3, "Autre", "Startup", UNKNOWN, 1, 60_000.0, 60_000.0, 60_000.0),
        ],
        curated_jobs=rows,
    )


def test_salary_outliers(check):
    peer_salaries = [
        25_000,
        40_000,
        40_000,
        44_000,
        45_000,
        46_000,
        50_000,
        65_000,
        65_001,
    ]
    rows = jobs(
        *make_salary_rows([*peer_salaries, 12, None]),
        *make_salary_rows([*peer_salaries[:7], 12], type_contrat="CDD"),
    )
    check(
        "salary_outliers",
        "string string string string int double double string",
        [
            (F, "8", "Autre", UNKNOWN, 65_001, 25_000.0, 65_000.0, "high"),
            (F, "9", "Autre", UNKNOWN, 12, 25_000.0, 65_000.0, "low"),
        ],
        curated_jobs=rows,
    )


def test_filter_cube(check):
    rows = jobs(
        {"salaire_min": 40_001, "remote": "fulltime", "date_publication": day(-2)},
        {"salaire_min": 40_000, "date_publication": day(-3)},
        {"source": W, "salaire_min": 15_000},
    )
    metrics_by_source = {
        "all": (3, 3, 1, 1, 40_000),
        F: (2, 2, 1, 1, 40_000),
        W: (1, 1, 0, 0, 0),
    }
    group_keys = [
        (source, contract, band)
        for source in metrics_by_source
        for contract in ("all", "Autre")
        for band in ("all", UNKNOWN)
    ]
    expected = [
        (D0, 3 - key.count("all"), *key, *metrics_by_source[key[0]])
        for key in group_keys
    ]
    check(
        "filter_cube",
        "date int string string string bigint bigint bigint bigint int",
        expected,
        curated_jobs=rows,
    )


def test_skill_pairs(check):
    rows = jobs(
        *(
            {"skills_nlp": skills}
            for skills in (["b", "a", "a"], ["a", "B", None], ["b", ""], [])
        )
    )
    expected = [("a", "b", 2, 2, 1, 0.25, 1.0), ("B", "a", 1, 2, 1, 0.25, 2.0)]
    check(
        "skill_pairs",
        "string string bigint bigint bigint double double",
        expected,
        curated_jobs=rows,
    )


def test_skill_trend(check):
    skills_by_day = [(5, ["sql"]), (11, []), (12, [None]), (26, ["sql", "sql"])]
    rows = jobs(
        *(
            {"date_publication": date(2024, 2, n), "skills_nlp": skills}
            for n, skills in skills_by_day
        ),
        {"skills_nlp": ["r"]},
    )
    check(
        "skill_trend",
        "date string bigint bigint double double",
        [
            (date(2024, 2, 5), "sql", 2, 1, 0.5, None),
            (date(2024, 2, 12), "sql", 1, 0, 0.0, 0.5),
            (date(2024, 2, 26), "sql", 1, 1, 1.0, None),
        ],
        curated_jobs=rows,
    )


def test_posting_survival(check):
    days_seen = {
        "from the start": (0, 1),
        "a": (1,),
        "b": (4,),
        "with a gap": (1, 3),
        "c": (1, 4),
    }
    check(
        "posting_survival",
        "string int bigint bigint bigint double",
        [
            ("Autre", 1, 4, 1, 1, 0.75),
            ("Autre", 3, 2, 1, 0, 0.375),
            ("Autre", 4, 1, 0, 1, 0.375),
        ],
        curated_jobs=[
            make_job(job_id, run_day)
            for job_id, days in days_seen.items()
            for run_day in days
        ],
    )


def test_posting_versions(check):
    rows = [
        make_job("a", run_day, titre=title, secteur=str(run_day))
        for run_day, title in ((0, None), (2, None), (3, ""), (5, None))
    ]
    versions = [
        (1, D0, D2, D3, None),
        (2, D3, D3, day(5), ""),
        (3, day(5), day(5), None, None),
    ]
    expected_types = (
        "string string int date date date string string string string string int int"
    )
    check(
        "posting_versions",
        expected_types,
        [(F, "a", *version, *[None] * 6) for version in versions],
        curated_jobs=rows,
    )


def test_daily_changes(check):
    rows = [
        make_job("a", 0),
        make_job("a", 3),
        make_job("b", 0),
        *(make_job("b", run_day, ville="", salaire_max=0) for run_day in (1, 3)),
        make_job("c", 3),
    ]
    check(
        "daily_changes",
        "date string string date string string",
        [
            (D1, F, "a", D0, "gone", ""),
            (D3, F, "a", D1, "back", ""),
            (D1, F, "b", D0, "edited", "ville,salaire_max"),
            (D3, F, "c", D1, "new", ""),
        ],
        curated_jobs=rows,
    )


def test_reposted_offers(check):
    rows = [
        make_job("b", 0, dedup_key="k", salaire_min=1),
        make_job("a", 0, dedup_key="k", salaire_min=-(2**31)),
        make_job("z", 2, dedup_key="k", titre="Not last"),
        make_job("a", 2, dedup_key="k", source=W, salaire_min=5),
        make_job("alone", 0),
        make_job("alone", 1),
    ]
    expected_types = "string bigint int date date string string string string bigint"
    check(
        "reposted_offers",
        expected_types,
        [("k", 4, 2, D0, D2, "a", "a", None, None, 2**31 + 5)],
        curated_jobs=rows,
    )


def test_saved_search_results(check):
    rows = jobs(
        {
            "titre": "Data Engineer",
            "ville": "Paris, Lyon",
            "date_publication": day(-2),
            "salaire_min": 40_000,
        },
        {
            "titre": "BIG DATA",
            "ville": "Lyon",
            "date_publication": day(-2),
            "salaire_min": 40_003,
        },
        {"titre": "QA", "date_publication": day(-3)},
        {},
    )
    searches = [
        {"roles": ["data", "Engineer", None], "regions": ["North", "South"]},
        {"max_age_days": 2},
        {"max_age_days": 2},
        {"roles": ["qa"]},
        {"roles": [None], "max_age_days": 0},
        {"roles": [""]},
        {"regions": ["Atlantis"]},
    ]
    summaries = [
        *[(2, 2, 40_001, F, "0")] * 3,
        (1, 0, 0, F, "2"),
        (4, 2, 40_001, F, "0"),
        (3, 2, 40_001, F, "0"),
    ]
    check(
        "saved_search_results",
        "bigint date bigint bigint int string string",
        [
            (search_id, D0, *summary)
            for search_id, summary in enumerate([*summaries, (0, 0, 0, None, None)])
        ],
        curated_jobs=rows,
        saved_searches=[
            search | {"search_id": search_id}
            for search_id, search in enumerate(searches)
        ],
    )


def test_keyword_search(check):
    # BM25: four postings of mean length 1; "data" is in two of length 1, so each scores ln(1 + 2.5 / 2.5) * 2.2 / 2.2.
    rows = jobs(
        {"titre": "DATA"},
        {"description_full": "data!"},
        {"titre": "database engineers"},
        {},
    )
    rows.append(make_job(3, -1, titre="Data Engineer"))
    expected = [
        ("Data Engineer", 1, F, "0", 1, 0.693147181),
        ("Data Engineer", 2, F, "1", 1, 0.693147181),
    ]
    check(
        "keyword_search",
        "string int string string int double",
        expected,
        curated_jobs=rows,
    )


PAGES = [
    *[page(FT, 1, 0, [{"id": "a", "x": None}, {"id": ""}, {"id": "b"}])] * 2,
    page(FT, 2, 0, [{"id": "a"}], role="Unplanned", status=399),
    page(FT, 3, 0, [{"id": "c"}]),
    page(FT, 3, 1, [{"id": "d"}], on=1, status=400),
    page(FT, 4, 0, [{"X": 1}], on=1, region_code="84"),
]


def test_search_yield(check):
    counts = [
        (D0, "11", 2, 1, 3),
        (D0, "84", 0, 0, 0),
        (D1, "11", 1, 1, 0),
        (D1, "84", 1, 0, 1),
    ]
    expected = [(F, run_day, "Data Engineer", *values) for run_day, *values in counts]
    check(
        "search_yield",
        "string date string string bigint bigint bigint",
        expected,
        ft_pages=PAGES,
    )


def test_audit_offer_arrivals(check):
    check(
        "audit_offer_arrivals",
        "string bigint bigint int date string string",
        [
            (F, 1, 0, 0, D0, "a", "kept"),
            (F, 1, 0, 1, D0, "", "no_id"),
            (F, 1, 0, 2, D0, "b", "kept"),
            (F, 2, 0, 0, D0, "a", "repeat"),
            (F, 3, 0, 0, D0, "c", "failed_search"),
            (F, 4, 0, 0, D1, None, "no_id"),
            (W, 1, 0, 0, D0, None, "foreign"),
        ],
        ft_pages=PAGES,
        wttj_pages=[page(WTTJ, 1, 0, [{"offices": [{"country_code": "fr"}]}])],
    )


def test_search_overlap(check):
    expected = [
        (F, D0, "Data Engineer", "Unplanned", 2, 1, 0.5),
        (F, D0, "Unplanned", "Data Engineer", 1, 1, 1.0),
    ]
    check(
        "search_overlap",
        "string date string string bigint bigint double",
        expected,
        ft_pages=PAGES,
    )


def test_feed_field_drift(check):
    check(
        "feed_field_drift",
        "string date string bigint bigint bigint string",
        [
            (F, D0, "id", 5, 5, 0, "none"),
            (F, D0, "x", 5, 1, 1, "none"),
            (F, D0, "X", 5, 0, 0, "none"),
            (F, D1, "id", 1, 0, 0, "vanished"),
            (F, D1, "x", 1, 0, 0, "vanished"),
            (F, D1, "X", 1, 1, 0, "appeared"),
        ],
        ft_pages=PAGES,
    )


def test_incomplete_searches(check):
    def make_wttj_page(search_no: int, page_no: int, n_pages: str) -> dict:
        return page(
            WTTJ, search_no, page_no, body=f'{{"hits": [null], "nbPages": {n_pages}}}'
        )

    ft = [
        *[page(FT, 1, 0, [{}] * 150)] * 2,
        page(FT, 2, 0, [{}] * 149, status=206),
        page(FT, 3, 1, [{}]),
        page(FT, 3, 3, on=1, status=204, body=None),
        page(FT, 4, 2),
        page(FT, 4, 3, status=None),
    ]
    wttj = [
        make_wttj_page(1, 0, "9"),
        make_wttj_page(1, 1, "2"),
        make_wttj_page(2, 0, str(2**31 - 1)),
        make_wttj_page(3, 1, "null"),
    ]
    wttj += [
        make_wttj_page(4, 0, str(2**31)),
        make_wttj_page(5, 0, "3.0"),
        make_wttj_page(6, 0, '"3"'),
    ]
    check(
        "incomplete_searches",
        "string bigint date string string bigint bigint bigint bigint bigint",
        [
            (F, 1, D0, "Data Engineer", "11", 1, 1, 150, 1, 1),
            (F, 3, D0, "Data Engineer", "11", 3, 2, 1, 2, 0),
            (W, 2, D0, "Data Engineer", None, 2**31 - 2, 1, 1, 2**31 - 2, 1),
            (W, 3, D0, "Data Engineer", None, 1, 1, 1, 1, 0),
        ],
        ft_page_log=ft,
        wttj_page_log=wttj,
    )


CROSS_FEED_DUPLICATES = {
    "ft_offers": [
        {
            "id": "f",
            "intitule": "Dev",
            "entreprise": {"nom": "X"},
            "secteurActiviteLibelle": " ",
            "description": "sql",
        },
        {"id": "nameless", "intitule": "Dev"},
    ],
    "wttj_offers": [
        *[
            {
                "objectID": "b",
                "name": "DEV",
                "organization": {"name": "x"},
                "salary_minimum": 40_000.0,
                "remote": "no",
            }
        ]
        * 2,
        {
            "objectID": "a",
            "name": "dev",
            "organization": {"name": "x"},
            "salary_maximum": 9.0,
            "remote": "partial",
            "profile": "aws",
            "sectors": [{"parent_name": "Tech"}],
        },
        {"objectID": "nameless", "name": "Dev", "remote": "no"},
    ],
}


@pytest.fixture
def twins(spark, tmp_path) -> str:
    offers = {
        name: [row | {"run_date": D0} for row in rows]
        for name, rows in CROSS_FEED_DUPLICATES.items()
    }
    return write_data_folder(tmp_path, **LOOKUP_TABLES, **offers)


def test_merge_duplicate_offers(spark, twins):
    columns = "job_id titre remote secteur salaire_min salaire_max salaire_periode skills_nlp n_offers n_filled".split()
    assert to_multiset(
        discover_queries()["merge_duplicate_offers"](spark, twins).select(columns)
    ) == to_multiset(
        [
            ("f", "Dev", "hybrid", "Tech", 40_000, None, "annuel", "aws,sql", 3, 5),
            ("nameless", "Dev", None, None, None, None, None, "", 2, 0),
        ]
    )


def test_dedup_losses(spark, twins):
    losses = {
        row.field: row[2:]
        for row in discover_queries()["dedup_losses"](spark, twins).collect()
    }
    assert (
        len(losses) == 17
        and losses["titre"] == (2, 0, 0)
        and losses["description_full"] == (2, 1, 0)
    )
    assert {name: n for name, (_, _, n) in losses.items() if n} == {
        "remote": 2,
        "salaire_min": 1,
        "salaire_max": 1,
        "salaire_periode": 2,
        "secteur": 1,
    }


def test_run_volumes(check):
    rows = [
        make_job(job_id, run_day)
        for run_day, n_rows in ((0, 4), (1, 3), (3, 5), (4, 2))
        for job_id in range(n_rows)
    ]
    check(
        "run_volumes",
        "string date bigint double string",
        [
            (F, D0, 4, None, "usual"),
            (F, D1, 3, 4.0, "usual"),
            (F, D2, 0, 3.5, "missed"),
            (F, D3, 5, 3.5, "high"),
            (F, day(4), 2, 4.0, "low"),
        ],
        curated_jobs=rows,
    )


def test_collection_lag(check):
    observations = [
        ("waited", 0, 0),
        ("a", 1, 1),
        ("a", 2, -9),
        ("b", 2, 2),
        ("c", 2, -1),
        ("d", 1, -2),
    ]
    rows = [
        *(
            make_job(job_id, run_day, date_publication=day(published_day))
            for job_id, run_day, published_day in observations
        ),
        make_job("undated", 1),
    ]
    check(
        "collection_lag",
        "string int bigint double",
        [(F, 0, 2, 0.5), (F, 3, 2, 1.0)],
        curated_jobs=rows,
    )


def test_salary_trend(check):
    salaries_by_day = [
        (5, 40_000),
        (11, 40_001),
        (12, 50_000),
        (12, 15_000),
        (12, None),
        (26, 50_000),
    ]
    rows = jobs(
        *(
            {
                "type_contrat": "CDI",
                "date_publication": date(2024, 2, n),
                "salaire_min": salary,
            }
            for n, salary in salaries_by_day
        )
    )
    rows.append(
        make_job(
            "not permanent",
            type_contrat="CDD",
            date_publication=date(2024, 2, 5),
            salaire_min=90_000,
        )
    )
    check(
        "salary_trend",
        "date string bigint double double",
        [
            (date(2024, 2, 5), "Autre", 2, 40_000.5, None),
            (date(2024, 2, 12), "Autre", 1, 50_000.0, 9_999.5),
            (date(2024, 2, 26), "Autre", 1, 50_000.0, None),
        ],
        curated_jobs=rows,
    )


def test_salary_label_patterns(check):
    labels = ["De 15000 à 20000", "de  50000 à 40000", "Selon profil", "", None]
    offers = [
        {"id": str(n), "salaire": {"libelle": label}, "run_date": D0}
        for n, label in enumerate(labels)
    ]
    expected = [
        ("de # à #", 2, 2, 1, 1, "De 15000 à 20000"),
        ("selon profil", 1, 0, 0, 0, "Selon profil"),
    ]
    check(
        "salary_label_patterns",
        "string bigint bigint bigint bigint string",
        expected,
        ft_offers=offers * 2,
    )


def test_role_rule_accuracy(check):
    labels = [
        {"source": F, "job_id": str(n), "role_class": role}
        for n, role in enumerate(["DevOps", "MLOps", "DevOps"])
    ]
    check(
        "role_rule_accuracy",
        "string bigint bigint bigint double double",
        [
            ("DevOps", 2, 2, 1, 0.5, 0.5),
            ("MLOps", 1, 0, 0, None, 0.0),
            ("Autre", 0, 1, 0, 0.0, None),
        ],
        curated_jobs=jobs(
            {"titre": "DevOps"}, {"titre": "devops"}, {}, {"titre": "QA"}
        ),
        role_labels=labels,
    )


def test_unresolved_places(check):
    rows = jobs({"ville": "Paris"}, {"ville": "Paris", "region": "Lyon"}, {}, {})
    expected = [("Paris", "Lyon", "North|South", 1), (None, None, "", 2)]
    check(
        "unresolved_places", "string string string bigint", expected, curated_jobs=rows
    )


def test_top_employers(check):
    rows = jobs(
        *(
            {"entreprise": name}
            for name in ("Zéro", "ZERO SAS", "Nulla", "Nulla", "Nullo", None, "--")
        )
    )
    expected = [
        (D0, 1, "Nulla", 2, 1),
        (D0, 2, "ZERO SAS", 2, 2),
        (D0, 3, "Nullo", 1, 1),
    ]
    check("top_employers", "date int string bigint bigint", expected, curated_jobs=rows)


def test_filter_funnel(check):
    matching_job = {
        "titre": "DATA ENGINEER",
        "type_contrat": "CDI",
        "date_publication": day(-30),
        "experience_annees": 5,
    }
    overrides = [
        {},
        {"experience_annees": None},
        {"source": W},
        {"type_contrat": None},
        {"date_publication": day(-31)},
        {"experience_annees": 6},
        {"titre": "Chef", "source": W},
        {"ville": "Lille"},
    ]
    rows = jobs(
        *(matching_job | {"ville": "Paris"} | override for override in overrides)
    )
    regions = [
        {"region_code": "11", "region_name": "Île-de-France", "keywords": ["paris"]}
    ]
    expected = [
        (D0, 1, "source", 8, 6, 6, 3),
        (D0, 2, "contracts", 8, 7, 5, 3),
        (D0, 3, "days", 8, 7, 4, 3),
        (D0, 4, "bands", 8, 7, 3, 3),
        (D0, 5, "roles", 8, 7, 3, 2),
        (D0, 6, "regions", 8, 7, 2, 3),
    ]
    expected_types = "date int string bigint bigint bigint bigint"
    check(
        "filter_funnel",
        expected_types,
        expected,
        curated_jobs=rows,
        search_regions=regions,
    )
