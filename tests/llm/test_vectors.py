"""Tests for nearest-neighbour search and near-duplicate detection against brute-force results."""

import math

import numpy as np
import pytest

from offerlens.llm import queries
from offerlens.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    squared_distances,
)
from offerlens.llm.collisions import count_collisions, link_near_duplicates
from offerlens.llm.neighbours import build_index, search
from offerlens.llm.vectors import l2_normalize
from tests.llm.corpus import EMBEDDING_SCHEMA, compute_expected_components, table

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [-math.inf, 1.0],
]


def round_to_float32(matrix: np.ndarray) -> np.ndarray:
    return matrix.astype(np.float32).astype(float)


def measure_recall(result_df, matrix: np.ndarray, query_ids) -> float:
    """Validate ranks, scores and tie-breaking, then return recall@20. Vector ids are row indices of ``matrix``."""
    rows, hits = sorted(result_df.collect()), []
    assert [(row.query_id, row.rank) for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 21)
    ]
    for i, query_id in enumerate(query_ids):
        neighbours, scores = rows[20 * i : 20 * i + 20], (
            matrix * matrix[query_id]
        ).sum(axis=1)
        assert [row.score for row in neighbours] == pytest.approx(
            [scores[row.vec_id] for row in neighbours], rel=1e-12
        )
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        scores[query_id] = -np.inf
        hits.append(
            len(
                set(np.argsort(-scores, kind="stable")[:20])
                & {row.vec_id for row in neighbours}
            )
        )
    return np.mean(hits) / 20


def test_recall_on_sample_embeddings(spark, large_sample_data):
    rows = sorted(queries.table(spark, large_sample_data, "embeddings").collect())
    matrix = np.array([row.embedding for row in rows])
    assert (
        measure_recall(
            queries.nearest_neighbours(spark, large_sample_data),
            matrix,
            range(0, len(rows), 20),
        )
        >= 0.9
    )


def test_recall_with_varying_norms_duplicates_and_held_out_queries(spark):
    rng = np.random.default_rng(0)
    matrix = (
        rng.normal(size=(30, 16))[rng.integers(30, size=3000)]
        + rng.normal(size=(3000, 16)) / 2
    )
    matrix = round_to_float32(matrix * rng.lognormal(0, 0.5, (3000, 1)))
    matrix[::3] = matrix[np.linalg.norm(matrix, axis=1).argmax()]
    rows = [
        *enumerate(matrix.tolist()),
        *zip(range(4000, 9000, 10), INVALID_VECTORS),
        (1, matrix[1].tolist()),
        (None, [1.0]),
    ]
    embeddings_df = table(spark, EMBEDDING_SCHEMA, rows)
    index = build_index(embeddings_df, max_sample=1500)
    assert index.home_sizes.sum() == 3000 < index.postings.count()
    result_df = search(
        index,
        embeddings_df.filter("vec_id % 10 = 0"),
        n_trial_queries=100,
        tile_size=64,
    )
    assert measure_recall(result_df, matrix, range(0, 3000, 10)) >= 0.9
    assert [
        row.vec_id for row in sorted(result_df.filter("query_id = 0").collect())
    ] == list(range(3, 63, 3))


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], []),
        (
            [(0, [1.0, 2.0]), (1, [-1.0]), (2, [0.0, 2.0]), (3, [4.0, 0.0])],
            [(0, 1, 2, 4.0), (0, 2, 3, 4.0), (0, 3, 1, -1.0)],
        ),
    ],
)
def test_search_returns_all_candidates_when_fewer_than_k(spark, rows, expected):
    embeddings_df = table(spark, EMBEDDING_SCHEMA, rows)
    result_df = search(build_index(embeddings_df), embeddings_df.filter("vec_id = 0"))
    assert sorted(result_df.drop("trial_recall").collect()) == expected


def test_centroids_are_balanced_and_graph_finds_nearest_centroid():
    rng = np.random.default_rng(1)
    points = np.concatenate(
        [rng.normal(size=(4000, 8)), rng.normal(3, 0.1, size=(4000, 8))]
    )
    graph = CentroidGraph.build(fit_balanced_centroids(points, 200, rng), rng)
    nearest = squared_distances(points, graph.centroids).argmin(axis=1)
    assert np.bincount(nearest).max() < 2 * 40
    assert np.mean(graph.nearest(points, 16)[0][:, 0] == nearest) > 0.99


def test_collisions_are_counted_in_windows_around_the_query():
    query_projections, candidate_projections = (
        np.random.default_rng(2).integers(0, 9, (2, 12, 300)).astype(float)
    )
    expected = (
        np.abs(query_projections[:, :, None] - candidate_projections[:, None, :]) <= 2
    ).sum(axis=0)
    assert (
        count_collisions(query_projections, candidate_projections, 2) == expected
    ).all()


def test_near_duplicate_links_match_brute_force_across_cells_and_tiles(spark):
    rng = np.random.default_rng(3)
    angles = np.arange(12) * 0.15
    matrix = round_to_float32(
        np.concatenate(
            [
                rng.normal(size=(500, 24)),
                rng.normal(size=24) + rng.normal(size=(250, 24)) * 0.13,
                np.repeat(rng.normal(size=(60, 24)), 2, axis=0)
                + rng.normal(size=(120, 24)) * 0.14,
                np.pad(
                    np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 22))
                )
                * 1e30,
            ]
        )
    )
    matrix[:100] = matrix[500]
    labels = [None if n % 50 == 7 else int(n % 10 == 3) for n in range(len(matrix))]
    rows = [
        *zip(range(len(matrix)), matrix.tolist(), labels),
        *((1000 + n, vector, 0) for n, vector in enumerate(INVALID_VECTORS * 2)),
    ]
    similarities = l2_normalize(matrix) @ l2_normalize(matrix).T
    pairs = [
        (a, b)
        for a, b in np.argwhere(np.triu(similarities >= 0.98, 1))
        if labels[a] is not None and labels[a] == labels[b]
    ]
    expected = compute_expected_components([row[0] for row in rows], pairs)

    result_df = link_near_duplicates(
        table(spark, EMBEDDING_SCHEMA, [*rows, rows[0], (None, *rows[0][1:])]),
        cell_size=40,
    )
    assert sorted(result_df.collect()) == [
        (vec_id, *expected[vec_id], expected[vec_id][1] == vec_id)
        for vec_id in sorted(expected)
    ]


def test_empty_input_returns_no_links(spark):
    assert link_near_duplicates(table(spark, EMBEDDING_SCHEMA, [])).isEmpty()
