"""Tests comparing graph and similarity operators with brute-force reference implementations."""

import random
from collections import defaultdict

import numpy as np
import pytest

from offerlens.operators.components import connected_components
from offerlens.operators.twins import generate_candidate_pairs
from offerlens.plans import matching, matching_sql
from tests.helpers import assert_matches_sql, connect_duckdb
from tests.samples import day, make_job, write_data_folder


def to_cluster_sets(assignments) -> set[frozenset]:
    clusters = defaultdict(set)
    for node, cluster_id in assignments:
        clusters[cluster_id].add(node)
    return set(map(frozenset, clusters.values()))


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(600)] + [
        (1000, leaf) for leaf in range(1001, 4000)
    ]
    edges += [
        (rng.randrange(5000, 5600), rng.randrange(5000, 5600)) for _ in range(300)
    ] + [(9000, 9000)]
    reachable = {node: {node} for a, b in edges if a != b for node in (a, b)}
    for a, b in edges:
        if a != b and reachable[a] is not reachable[b]:
            reachable[a] |= reachable[b]
            reachable.update(dict.fromkeys(reachable[b], reachable[a]))

    components = connected_components(
        spark.createDataFrame(edges, "a INT, b INT")
    ).collect()
    assert len(components) == len(reachable)
    assert to_cluster_sets(components) == {
        frozenset(group) for group in {id(g): g for g in reachable.values()}.values()
    }
    assert all(component in reachable[node] for node, component in components)


def test_typo_matching_links_only_names_within_one_edit(spark, tmp_path):
    rng = random.Random(4)
    names = [
        "abab" + "".join(rng.choices("abc", k=rng.randint(5, 8))) for _ in range(250)
    ]
    names += ["Fictiva Conseil", "Fictiva Consiel", "z" * 3000 + "a", "z" * 3001]
    data_dir = write_data_folder(
        tmp_path,
        curated_jobs=[make_job(i, entreprise=name) for i, name in enumerate(names)],
    )
    assert_matches_sql(
        matching.resolve_company_names(spark, data_dir),
        matching_sql.COMPANY_NAME_VARIANTS,
        data_dir,
    )


def test_fuzzy_matches_equal_brute_force_for_any_title_length(spark, tmp_path):
    rng = random.Random(5)
    words = [f"mot{i}" for i in range(18)]

    def make_title() -> str:
        return " ".join(rng.sample(words, rng.randint(1, 16)))

    ft_base = {
        "entreprise": {"nom": "Fictiva"},
        "lieuTravail": {"libelle": "75 - Paris 12"},
        "run_date": day(0),
    }
    wttj_base = {
        "organization": {"name": "FICTIVA"},
        "offices": [{"city": "Paris"}],
        "run_date": day(1),
    }
    data_dir = write_data_folder(
        tmp_path,
        ft_offers=[
            ft_base | {"id": str(i), "intitule": make_title()} for i in range(300)
        ],
        wttj_offers=[
            wttj_base | {"objectID": str(i), "name": make_title()} for i in range(600)
        ],
    )
    matches_df = matching.fuzzy_cross_feed_matches(spark, data_dir)
    assert (
        assert_matches_sql(matches_df, matching_sql.CROSS_FEED_MATCHES, data_dir) > 200
    )


def test_many_long_titles_at_one_company_yield_few_candidate_pairs(spark):
    rng = random.Random(8)
    words = [f"mot{i}" for i in range(60)]
    rows = [("x", "paris", sorted(rng.sample(words, 12)), str(i)) for i in range(8000)]
    ft_df, wttj_df = (
        spark.createDataFrame(
            feed_rows, "company STRING, city STRING, words ARRAY<STRING>, ft_id STRING"
        )
        for feed_rows in (rows[:4000], rows[4000:])
    )
    assert (
        generate_candidate_pairs(wttj_df.drop("ft_id"), ft_df).count() < 4000**2 / 100
    )


@pytest.fixture
def unrelated_skills_data(spark, tmp_path) -> str:
    """Write postings with uniformly sampled skills: the worst case, as even nearest neighbours overlap little."""
    rng = random.Random(6)
    skills = [f"skill{i}" for i in range(90)]
    rows = [
        make_job(i, skills_nlp=rng.sample(skills, rng.randint(3, 10)))
        for i in range(3000)
    ]
    return write_data_folder(tmp_path, curated_jobs=rows)


@pytest.mark.parametrize(
    "tables",
    ["sample_data", "large_sample_data", "awkward_data", "unrelated_skills_data"],
)
def test_similar_postings_approximate_exact_top_five(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    latest_partition_sql = "SELECT source, job_id, skills_nlp FROM curated_jobs QUALIFY date_partition = max(date_partition) OVER ()"
    rows = connect_duckdb(data_dir).execute(latest_partition_sql).fetchall()
    skills_by_posting = {
        (source, job_id): set(filter(None, tags))
        for source, job_id, tags in rows
        if any(tags)
    }
    index_by_posting = {posting: i for i, posting in enumerate(skills_by_posting)}
    vocabulary = sorted(set().union(*skills_by_posting.values()))
    vectors = np.array(
        [
            [skill in skills for skill in vocabulary]
            for skills in skills_by_posting.values()
        ],
        dtype=float,
    )
    intersection_sizes = vectors @ vectors.T
    set_sizes = vectors.sum(axis=1)
    jaccard = intersection_sizes / (set_sizes[:, None] + set_sizes - intersection_sizes)
    np.fill_diagonal(jaccard, 0)

    neighbours = defaultdict(list)
    for row in sorted(
        matching.similar_postings(spark, data_dir).collect(),
        key=lambda row: row.position,
    ):
        i, j = (
            index_by_posting[row.source, row.job_id],
            index_by_posting[row.other_source, row.other_job_id],
        )
        assert row.similarity == pytest.approx(jaccard[i, j]) and row.similarity > 0
        assert j not in neighbours[i] and row.position == len(neighbours[i]) + 1
        neighbours[i].append(j)
    for i in index_by_posting.values():
        assert len(neighbours[i]) == min(5, np.count_nonzero(jaccard[i]))
        assert (np.diff(jaccard[i, neighbours[i]]) <= 0).all()
    assert (
        sum(jaccard[i, indices].sum() for i, indices in neighbours.items())
        >= 0.95 * np.sort(jaccard)[:, -5:].sum()
    )
