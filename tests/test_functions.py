"""Tests for column expressions, using fixed examples and Python reference implementations on random text."""

import hashlib
import random
import re
import sys
import unicodedata
from datetime import date

import pytest
from pyspark.sql.functions import col, struct

from offerlens.feeds import FT, WTTJ, Hosts
from offerlens.functions import display, labels, parsing, text
from offerlens.functions.matching import (
    contains_any,
    find_keyword_labels,
    find_whole_words,
)
from offerlens.functions.responses import is_json_object
from offerlens.functions.skills import skill_set, tag_skills
from offerlens.operators.curation import normalize_offers
from tests.helpers import evaluate_expression
from tests.samples import day, make_df

VALUE_SCHEMA = "value STRING"


def assert_expression_cases(spark, expression, schema: str, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, schema, list(cases))))
        == cases
    )


def random_texts(fragments, count: int = 2000, max_fragments: int = 12) -> list[str]:
    rng = random.Random(1)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def test_salary_labels_are_parsed_to_annual_ranges(spark):
    unparsed = (None, None, None)
    cases = {
        "Annuel de 40000 à 50000 EUR": (40000, 50000, "annuel"),
        "Mensuel de 3000 à 3500 EUR": (36000, 42000, "mensuel"),
        "Horaire de 20 à 25 EUR": (36400, 45500, "horaire"),
        "47000 - 59000 €": (47000, 59000, "annuel"),
        "Annuel de 40 000,50 à 50000 EUR": (40000, 50000, "annuel"),
        "Horaire de 16,15 à 16,40 EUR": (29392, 29847, "horaire"),
        "Mensuel de 3000 à 3500 EUR + tickets restaurant": (3000, 3500, "annuel"),
        "Annuel de 45000 Euros sur 12 mois": (45000, 12, "annuel"),
        "Horaire de 12 à 14 Euros sur 12 mois": (144, 168, "mensuel"),
        "Annuel de 40 000 à 50 000": (40, 0, "annuel"),
        "Mensuel de 999999999 à 2000": (None, 24000, "mensuel"),
        "Annuel de 45000,50 Euros": unparsed,
        "Salaire selon profil": unparsed,
        "": unparsed,
        None: unparsed,
    }
    offers_df = make_df(
        spark, "ft_offers", [{"salaire": {"libelle": label}} for label in cases]
    )
    parsed = (
        normalize_offers(offers_df, FT)
        .select("salaire_min", "salaire_max", "salaire_periode")
        .collect()
    )
    assert dict(zip(cases, map(tuple, parsed))) == cases


def test_wttj_salary_is_annualized_for_exact_period_names_only(spark):
    cases = {
        (500.0, "daily"): 110000,
        (3000.9, "monthly"): 36010,
        (20.0, "hourly"): 20,
        (3000.0, "Monthly"): 3000,
        (-0.5, None): 0,
        (1e7, "daily"): None,
        (float("inf"), None): None,
        (None, "daily"): None,
    }
    offers_df = make_df(
        spark,
        "wttj_offers",
        [
            {"salary_minimum": salary, "salary_period": period}
            for salary, period in cases
        ],
    )
    assert [
        row.salaire_min for row in normalize_offers(offers_df, WTTJ).collect()
    ] == list(cases.values())


def test_parse_experience_extracts_first_number_regardless_of_unit(spark):
    assert_expression_cases(
        spark,
        parsing.parse_experience(col("value")),
        VALUE_SCHEMA,
        {
            "Débutant accepté, 2 ans": 0,
            "Debutant": None,
            "3 An(s)": 3,
            "18 Mois": 18,
            "2.5 ans": 2,
            "Expérience exigée": None,
            "99999999999 ans": None,
            None: None,
        },
    )


def test_contract_codes_map_to_canonical_labels(spark):
    assert_expression_cases(
        spark,
        parsing.normalize_contract(col("value"), FT),
        VALUE_SCHEMA,
        {
            "CDI": "CDI",
            "MIS": "Intérim",
            "STA": "Stage",
            "cdi intérimaire": "CDI",
            "SAI": "SAI",
            "": None,
            None: None,
        },
    )
    assert_expression_cases(
        spark,
        parsing.normalize_contract(col("value"), WTTJ),
        VALUE_SCHEMA,
        {
            "full_time": "CDI",
            "internship": "Stage",
            "apprenticeship": "Alternance",
            "PART_TIME": "CDD",
            "Vie": "Vie",
        },
    )


def test_remote_codes_are_case_sensitive(spark):
    assert_expression_cases(
        spark,
        parsing.normalize_remote(col("value")),
        VALUE_SCHEMA,
        {
            "partial": "hybrid",
            "fulltime": "fulltime",
            "Fulltime": None,
            "unknown": None,
            None: None,
        },
    )


def test_publication_date_ignores_time_and_offset(spark):
    assert_expression_cases(
        spark,
        parsing.publication_date(col("value")),
        VALUE_SCHEMA,
        {
            "2024-02-29T23:59:59-11:00": date(2024, 2, 29),
            "\t2024-01-30 \n": date(2024, 1, 30),
            "2023-02-29": None,
            "0000-01-01": None,
            "30/01/2024": None,
            "2024-1-3": None,
            "2024-01-301": None,
            "": None,
            None: None,
        },
    )


def test_skills_match_whole_words_and_may_overlap(spark):
    assert_expression_cases(
        spark,
        tag_skills(col("value")),
        VALUE_SCHEMA,
        {
            "Maîtrise de Python et SQL requise": ["python", "sql"],
            "Expérience AWS et Docker souhaitée": ["aws", "docker"],
            "Stack : Python, Spark, Airflow, dbt, AWS, Docker, Git, CI/CD": [
                "airflow",
                "aws",
                "ci/cd",
                "dbt",
                "docker",
                "git",
                "python",
                "spark",
            ],
            "Expérience nosql database": [],
            "réseau pyspark": ["pyspark"],
            "R&D, scikit-learn": ["r", "scikit", "scikit-learn"],
            "Azure Synapse": ["azure", "azure synapse", "synapse"],
            "azure synapses, power  bi": ["azure"],
            "texte " * 50_000 + "Kafka": ["kafka"],
            "": [],
            None: [],
        },
    )


@pytest.mark.parametrize(
    "terms",
    [
        [],
        ["a"],
        ["a", "a b", "a b a", "ab", "b+", "b++", ".a", "-", "é", "🚀"],
        [*"ab]^-\\[&.+é_1", "a]", "&&"],
    ],
)
def test_single_pass_matching_equals_per_term_matching(spark, terms):
    texts = random_texts([*"ab  .+-_é1²]^\\[&", "🚀", "𝐀", "\n"])
    value = col("value")
    matches = struct(
        find_whole_words(value, terms),
        find_keyword_labels(value, zip(terms, terms)),
        contains_any(value, terms),
    )
    for sample, (words, substrings, has_match) in zip(
        texts, evaluate_expression(spark, matches, VALUE_SCHEMA, texts)
    ):
        assert words == sorted(
            term
            for term in terms
            if re.search(rf"(?<!\w){re.escape(term)}(?!\w)", sample)
        )
        assert substrings == sorted(term for term in terms if term in sample)
        assert has_match == bool(substrings)


def test_skill_set_deduplicates_and_drops_empty_tags(spark):
    tags = [["sql", None, "", "aws", "sql", "SQL"], [], None]
    assert evaluate_expression(
        spark, skill_set(), "skills_nlp ARRAY<STRING>", tags
    ) == [["SQL", "aws", "sql"], [], []]


def test_normalize_text_collapses_all_unicode_whitespace(spark):
    whitespace = [
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    ]
    texts = random_texts([*whitespace, *"  aB​﻿"])
    assert evaluate_expression(
        spark, text.normalize_text(col("value")), VALUE_SCHEMA, texts
    ) == [" ".join(sample.lower().split()) for sample in texts]


def test_html_is_stripped_without_decoding_entities(spark):
    assert_expression_cases(
        spark,
        text.strip_html(col("value")),
        VALUE_SCHEMA,
        {
            "<p>R&amp;D&#39;s</p>": "R D&#39;s",
            "<a\nhref=x>lien</a> <> 3 < 4": "lien <> 3 < 4",
            "&l<b>t;": "&l t;",
            "<script>code()</script>": "code()",
            "$1 \\ <<b>>": "$1 \\ >",
            "<" * 300_000: "<" * 300_000,
            None: "",
        },
    )


def test_dedup_key_ignores_only_case_and_whitespace(spark):
    vacancies = [
        ("Data Engineer", "Fictiva", "Paris"),
        ("DATA ENGINEER", "FICTIVA", "PARIS"),
        ("Data  Engineer", "Fictiva  ", "\tParis"),
        ("Data Engineer", "Fictiva", "75 - Paris"),
        ("Data Engineer", None, "Fictiva"),
        ("Data Engineer", "Fictiva", None),
        (None, None, None),
    ]
    keys = evaluate_expression(
        spark,
        text.dedup_key(*map(col, "abc")),
        "a STRING, b STRING, c STRING",
        vacancies,
    )
    assert keys[:3] == [hashlib.md5(b"data engineer|fictiva|paris").hexdigest()] * 3
    assert len(set(keys[2:])) == 5
    assert keys[-1] == "7d010443693eec253a121e2aa2ba177c"


def test_company_name_normalization_matches_nfd_reference(spark):
    def normalize_with_nfd(name: str) -> str:
        base_chars = [
            char
            for char in unicodedata.normalize("NFD", name.lower())
            if unicodedata.category(char)[0] != "M"
        ]
        return " ".join(re.findall("[a-z0-9]+", "".join(base_chars)))

    names = [f"x{chr(code)}y" for code in (*range(0x20, 0x500), *range(0x1E00, 0x2300))]
    assert evaluate_expression(
        spark, text.normalize_company_name(col("value")), VALUE_SCHEMA, names
    ) == list(map(normalize_with_nfd, names))
    assert_expression_cases(
        spark,
        text.normalize_company_name(col("value")),
        VALUE_SCHEMA,
        {"Été & Cie, SA SAS.": "ete cie sa", "SAS": "sas"},
    )


def test_response_body_must_be_a_single_json_object(spark):
    # These invalid response bodies are synthetic.
    invalid = [
        None,
        "",
        "null",
        "5",
        "[{}]",
        "{} x",
        "{}}",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": [tru]}',
        '{"a": {"b": 1}',
        '{"a": "\t"}',
        "<html></html>",
    ]
    valid = ["{}", ' {"a": [1, {"b": null}]}\n', '{"a": 1, "a": 2}']
    assert_expression_cases(
        spark,
        is_json_object(col("value")),
        VALUE_SCHEMA,
        dict.fromkeys(invalid, False) | dict.fromkeys(valid, True),
    )


def test_experience_bands(spark):
    assert_expression_cases(
        spark,
        labels.experience_band(),
        "experience_annees INT",
        {
            -1: labels.JUNIOR,
            2: labels.JUNIOR,
            3: labels.CONFIRMED,
            5: labels.CONFIRMED,
            6: labels.SENIOR,
            None: labels.UNKNOWN,
        },
    )


def test_company_type_is_classified_by_name_then_headcount(spark):
    assert_expression_cases(
        spark,
        labels.company_type(),
        "entreprise STRING, taille_entreprise STRING",
        {
            ("Banque CATALANE", "9000"): "ESN",
            ("Fictiva", "199"): "Startup",
            ("Fictiva", "200"): "Autre",
            ("Fictiva", "5000"): "Autre",
            ("Fictiva", " +5001\n"): "Grand groupe",
            (None, None): "Startup",
            ("Fictiva", "20 à 49 salariés"): "Autre",
            ("Fictiva", ""): "Autre",
            ("Fictiva", "12.0"): "Autre",
        },
    )


def test_role_class_uses_lowest_numbered_matching_rule(spark):
    assert_expression_cases(
        spark,
        labels.role_class(),
        "titre STRING",
        {
            "Business Analyste": "Data Analyst",
            "Cloud DevOps": "DevOps",
            "Ingénieur sécurité": "Autre",
            None: "Autre",
        },
    )


def test_location_can_match_multiple_regions(spark):
    assert_expression_cases(
        spark,
        labels.matched_regions(),
        "ville STRING, region STRING",
        {
            ("38 - Seyssinet-Pariset", None): ["Auvergne-Rhône-Alpes", "Île-de-France"],
            ("971 - Basse-Terre", None): ["Bourgogne-Franche-Comté"],
            (None, "CORSE"): ["Corse"],
            (None, None): [],
        },
    )


def test_plausible_salary_bounds_are_exclusive(spark):
    cases = {15000: None, 15001: 15001, 199999: 199999, 200000: None}
    assert_expression_cases(spark, labels.plausible_salary(), "salaire_min INT", cases)


def test_new_postings_include_future_dates(spark):
    cases = {day(-2): True, day(-3): False, day(1): True, None: False}
    assert_expression_cases(
        spark, labels.is_new(as_of=day(0)), "date_publication DATE", cases
    )


def test_display_formats(spark):
    assert_expression_cases(
        spark,
        display.format_salary(col("low"), col("high")),
        "low INT, high INT",
        {
            (0, 50000): "N/R",
            (None, 1): "N/R",
            (40000, None): "40,000 €",
            (40000, 0): "40,000 €",
            (45000, 12): "45,000-12 €",
        },
    )
    tags = [["b", None, "a", "a", "", "c"], [None], None]
    previews = evaluate_expression(
        spark, display.skills_preview(col("tags")), "tags ARRAY<STRING>", tags
    )
    assert previews == ["b, a, a, ", "N/R", "N/R"]


def test_links_use_configured_hosts_and_escape_feed_text(spark):
    link = display.anchor(
        display.posting_url(Hosts(search="s.test", wttj="w.test", ft="f.test")),
        col("titre"),
    )
    assert_expression_cases(
        spark,
        link,
        "source STRING, titre STRING, entreprise STRING, url_publique STRING",
        {
            (
                "wttj",
                "R&D",
                None,
                'u"',
            ): '<a href="u&quot;" target="_blank">R&amp;D</a>',
            (
                "wttj",
                None,
                None,
                None,
            ): '<a href="https://s.test/search?q=++site:w.test" target="_blank"></a>',
            (
                "france-travail",
                "<a b",
                "c",
                "u",
            ): '<a href="https://s.test/search?q=&lt;a+b+c+site:f.test" target="_blank">&lt;a b</a>',
        },
    )
