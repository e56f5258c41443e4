"""Test the chosen-path similarity join against a brute-force all-pairs comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from offerlens.llm import chosen_path, queries
from offerlens.llm.arrays import rows_to_binary
from offerlens.llm.chosen_path import SimilarityConfig, chosen_path_join
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    compute_expected_components,
    replace_random_words,
    table,
    generate_words,
)


def brute_force_components(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    shingles = {}
    for doc_id, text in texts.items():
        if words := (text or "").lower().split():
            shingles[doc_id] = {
                hash(tuple(words[start : start + 5]))
                for start in range(max(len(words) - 4, 1))
            }
    candidate_pairs = (
        (a, b)
        for a, b in combinations(shingles, 2)
        if 0.8 <= len(shingles[a]) / len(shingles[b]) <= 1.25
    )
    return compute_expected_components(
        texts,
        [
            (a, b)
            for a, b in candidate_pairs
            if 9 * len(shingles[a] & shingles[b])
            >= 4 * (len(shingles[a]) + len(shingles[b]))
        ],
    )


def collect_components(df) -> dict[int, tuple[int, int]]:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows)
    return {row.doc_id: (row.n_links, row.class_id) for row in rows}


def test_handles_edge_cases_chains_and_oversized_buckets(spark):
    base = generate_words(1, 200)
    chain_words = generate_words(2, 400)
    template = generate_words(3, 60)
    long_doc = generate_words(4, 60_000)
    words_by_doc = {
        **{n: replace_random_words(base, n, 1 + n % 4) for n in range(70)},
        **dict.fromkeys(range(100, 200), base),
        **{200 + n: chain_words[8 * n : 8 * n + 100] for n in range(20)},
        **{300 + n: template + generate_words(300 + n, 25) for n in range(150)},
        500: long_doc,
        501: replace_random_words(long_doc, 1, 100),
        # Jaccard threshold boundary: these pairs share exactly 80 and 79 of 100 shingles.
        510: generate_words(5, 104),
        511: generate_words(5, 84),
        520: generate_words(6, 104),
        521: generate_words(6, 83),
    }
    texts = {doc_id: " ".join(words) for doc_id, words in words_by_doc.items()}
    texts |= {
        600: None,
        601: "",
        602: " \n",
        603: "Two  words",
        -(2**63): "two\tWORDS",
        605: "two",
    }
    docs = table(
        spark, DOCUMENT_SCHEMA, [*texts.items(), (100, texts[100]), (None, texts[100])]
    )
    expected = brute_force_components(texts)
    assert [expected[doc_id] for doc_id in (511, 521, 219, 601)] == [
        (1, 510),
        (0, 521),
        (1, 200),
        (0, 601),
    ]
    assert collect_components(chosen_path_join(docs, bucket_size=16)) == expected


def test_matches_brute_force_on_sample_data(spark, sample_data):
    texts = dict(
        queries.table(spark, sample_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_components(
        queries.near_duplicate_texts(spark, sample_data)
    ) == brute_force_components(texts)


@pytest.mark.parametrize("recall", [0.9, 0.99])
def test_runs_reach_target_recall_at_max_depth(recall):
    config = SimilarityConfig(recall=recall)
    n_pairs = 2000
    rng = np.random.default_rng(0)
    sketches = np.repeat(
        rng.integers(0, 2**16, (n_pairs, chosen_path.SKETCH_SIZE), np.uint16), 2, axis=0
    )
    sketches[1::2] += rng.random(sketches[1::2].shape) > 0.8
    nodes = np.arange(2 * n_pairs)
    paths = np.repeat(
        rng.integers(-(2**63), 2**63, (n_pairs, config.n_runs())), 2, axis=0
    )
    for _ in range(chosen_path.MAX_PASSES):
        columns = {
            "node": nodes,
            "sketch": rows_to_binary(sketches[nodes]),
            "paths": paths.tolist(),
            "parent_size": nodes,
        }
        nodes, paths, _ = chosen_path._split_buckets(config, pa.record_batch(columns))
        nodes, paths = nodes.to_numpy(), paths[:, None]
    colliding_nodes = nodes[nodes % 2 == 0][
        np.isin(paths[nodes % 2 == 0, 0], paths[nodes % 2 == 1, 0])
    ]
    assert recall - 0.005 <= len(set(colliding_nodes)) / n_pairs < 1


def test_empty_input_returns_no_rows(spark):
    assert chosen_path_join(table(spark, DOCUMENT_SCHEMA, [])).isEmpty()
