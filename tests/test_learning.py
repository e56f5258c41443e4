"""Tests for the ML models: held-out accuracy, test fold leakage and edge cases."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import expr

from offerlens.learning.bundles import find_frequent_skill_sets
from offerlens.learning.pay import train_and_evaluate_salary_model
from offerlens.learning.roles import train_and_evaluate_role_model
from offerlens.learning.terms import discover_skill_terms
from offerlens.sources.tables import DataFolder
from tests.helpers import to_multiset, settings
from tests.samples import PLACES, TAGS, TEXTS, TITLES, make_df, make_job

TRAIN_KEY, TEST_KEY = "f" * 32, "0" * 32


def make_noisy_posting(rng: random.Random, job_id: int, **overrides) -> dict:
    """Build a posting with a random title, location and tags, which are often null or malformed."""
    noise = {
        "titre": rng.choice(TITLES),
        "ville": rng.choice(PLACES),
        "skills_nlp": rng.choices(TAGS, k=2),
    }
    return make_job(job_id, **noise | overrides)


def test_role_model_learns_from_end_of_description(spark, tmp_path):
    rng = random.Random(1)
    duties_by_role = {
        "DevOps": "déployer superviser automatiser",
        "QA Engineer": "vérifier recetter",
    }
    roles = rng.choices(list(duties_by_role), k=400)
    rows = [
        make_noisy_posting(
            rng, i, description_full=f"{rng.choice(TEXTS)} {duties_by_role[role]}"
        )
        for i, role in enumerate(roles)
    ]
    labels = [
        {"job_id": str(i), "source": "france-travail", "role_class": role}
        for i, role in enumerate(roles)
    ]
    jobs_df = make_df(spark, "curated_jobs", [*rows, make_job("wordless")])
    result = train_and_evaluate_role_model(
        jobs_df, make_df(spark, "role_labels", labels), tmp_path / "model"
    )
    assert result.n_test > 50 and result.accuracy >= 0.95


def test_role_model_learns_from_rare_words_in_large_vocabulary(spark, tmp_path):
    common_text = " ".join(f"mot{i}" for i in range(25_000))
    rare_words = {"DevOps": "superviser", "QA Engineer": "recetter"}
    rows = [
        make_job(role, dedup_key=TRAIN_KEY, description_full=f"{common_text} {word}")
        for role, word in rare_words.items()
    ]
    rows += [make_job(word, description_full=word) for word in rare_words.values()]
    labels = [
        {"job_id": role, "source": "france-travail", "role_class": role}
        for role in rare_words
    ]
    result = train_and_evaluate_role_model(
        make_df(spark, "curated_jobs", rows),
        make_df(spark, "role_labels", labels),
        tmp_path / "m",
    )
    assert (
        dict(
            result.predictions.filter("label IS NULL")
            .select("predicted", "job_id")
            .collect()
        )
        == rare_words
    )


def test_salary_estimates_are_independent_of_partitioning(spark, large_sample_data):
    jobs_df = DataFolder(spark, large_sample_data).jobs()
    result = train_and_evaluate_salary_model(jobs_df)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        repartitioned_result = train_and_evaluate_salary_model(jobs_df.repartition(7))
    assert to_multiset(result.estimates) == to_multiset(repartitioned_result.estimates)
    assert result.test_error <= 0.4 * result.train_median_error


def test_salary_model_learns_experience_and_contract_effects_despite_noise(spark):
    rng, rows = random.Random(2), []
    for i in range(600):
        years = rng.randrange(8)
        contract = rng.choice(["CDI", "Freelance", None])
        salary = int(35_000 * 1.08**years * (1.5 if contract == "Freelance" else 1))
        posted_salary = rng.choice([salary, salary, salary, None, 12, 2**31 - 1])
        rows.append(
            make_noisy_posting(
                rng,
                i,
                experience_annees=years,
                type_contrat=contract,
                salaire_min=posted_salary,
            )
        )
    result = train_and_evaluate_salary_model(make_df(spark, "curated_jobs", rows))
    assert result.test_error <= 0.2 * result.train_median_error


def test_role_model_is_accurate_without_test_label_leakage(
    spark, sample_data, tmp_path
):
    data = DataFolder(spark, sample_data)
    result = train_and_evaluate_role_model(
        data.jobs(), data.table("role_labels"), tmp_path / "model"
    )
    test_rows = result.predictions.filter("fold = 'test'").collect()
    assert result.n_test == len(test_rows) > 100
    assert result.accuracy == pytest.approx(
        np.mean([row.predicted == row.label for row in test_rows])
    )
    assert result.accuracy >= 0.85

    masked_labels_df = result.predictions.dropna().selectExpr(
        "source", "job_id", "if(fold = 'test', '?', label) role_class"
    )
    masked_result = train_and_evaluate_role_model(
        data.jobs(), masked_labels_df, tmp_path / "blind"
    )
    assert to_multiset(masked_result.predictions.drop("label")) == to_multiset(
        result.predictions.drop("label")
    )


@pytest.mark.parametrize("key, predicted", [(TRAIN_KEY, "DevOps"), (TEST_KEY, None)])
def test_role_model_handles_single_textless_example_or_empty_training_set(
    spark, tmp_path, key, predicted
):
    jobs_df = make_df(
        spark,
        "curated_jobs",
        [make_job("a", dedup_key=key), make_job("b", titre="Inconnu")],
    )
    labels_df = make_df(
        spark,
        "role_labels",
        [{"job_id": "a", "source": "france-travail", "role_class": "DevOps"}],
    )
    predictions_df = train_and_evaluate_role_model(
        jobs_df, labels_df, tmp_path / "model"
    ).predictions
    assert [row.predicted for row in predictions_df.collect()] == [predicted] * 2


def test_salary_model_is_accurate_without_test_label_leakage(spark, sample_data):
    jobs_df = DataFolder(spark, sample_data).jobs()
    result = train_and_evaluate_salary_model(jobs_df)
    rows = result.estimates.collect()
    train_median = np.median([row.actual for row in rows if row.fold == "train"])
    test_rows = [row for row in rows if row.fold == "test"]
    assert result.test_error == pytest.approx(
        np.mean([abs(row.actual - row.estimate) for row in test_rows])
    )
    assert result.train_median_error == pytest.approx(
        np.mean([abs(row.actual - train_median) for row in test_rows])
    )
    assert result.test_error <= 0.6 * result.train_median_error
    assert all(15_000 <= row.estimate <= 200_000 for row in rows)

    masked_jobs_df = jobs_df.withColumn(
        "salaire_min", expr("if(dedup_key < '4', 99999, salaire_min)")
    )
    masked_estimates_df = train_and_evaluate_salary_model(masked_jobs_df).estimates
    assert to_multiset(masked_estimates_df.drop("fold", "actual")) == to_multiset(
        result.estimates.drop("fold", "actual")
    )


@pytest.mark.parametrize(
    "key, salaries, estimate",
    [
        (TRAIN_KEY, [40_000], 40_000),
        (TRAIN_KEY, [40_000, 90_000], 60_000),
        (TEST_KEY, [40_000], None),
    ],
)
def test_salary_model_handles_constant_features_or_empty_training_set(
    spark, key, salaries, estimate
):
    rows = [
        make_job(salary, dedup_key=key, salaire_min=salary) for salary in salaries
    ] + [make_job("unknown", salaire_min=12)]
    estimates_df = train_and_evaluate_salary_model(
        make_df(spark, "curated_jobs", rows)
    ).estimates
    assert [row.estimate for row in estimates_df.collect()] == [estimate] * len(rows)


@pytest.mark.parametrize(
    "n_holders, n_postings, frequent",
    [
        (9, 9, False),
        (10, 10, True),
        (11, 1100, True),
        (11, 1101, False),
    ],
)
def test_frequent_skill_set_requires_ten_postings_and_one_percent_support(
    spark, n_holders, n_postings, frequent
):
    rows = [
        make_job(i, skills_nlp=["b", "a"] if i < n_holders else [])
        for i in range(n_postings)
    ]
    assert [
        row.skills
        for row in find_frequent_skill_sets(
            make_df(spark, "curated_jobs", rows)
        ).collect()
    ] == ["a,b"] * frequent


def test_large_frequent_skill_set_yields_all_multi_skill_subsets(spark):
    skills = list("abcdefg")
    rows = [
        make_job(i, skills_nlp=skills if i % 3 == 0 else [f"own{i}"])
        for i in range(300)
    ]
    skill_sets_df = find_frequent_skill_sets(make_df(spark, "curated_jobs", rows))
    expected = [
        (",".join(subset), size, 100, 1 / 3)
        for size in range(2, 8)
        for subset in combinations(skills, size)
    ]
    assert to_multiset(skill_sets_df) == to_multiset(expected)


def test_discovered_terms_must_share_multiple_contexts_with_known_skills(spark):
    templates = (
        "Vous maîtrisez {} au quotidien.",
        "Avec {} et du café",
        "Outils : {}, souvent",
    )
    texts = [
        template.format(skill)
        for template in templates
        for skill in ("SQL", "Power BI", "kafka", "Fictiva.js")
    ]
    texts += (
        [f"Avec plaisir et {i} collègues" for i in range(5)]
        + ["Outils : copié, souvent"] * 20
        + TEXTS
    )
    jobs_df = make_df(
        spark,
        "curated_jobs",
        [make_job(i, description_full=text) for i, text in enumerate(texts)],
    )
    [candidate] = discover_skill_terms(jobs_df).collect()
    assert candidate[:3] == ("fictiva.js", 3, 2)
    assert candidate.score == pytest.approx((3 / 4 + 3 / 9 + 3 / 5) / 3, abs=1e-6)
