"""Test source mixing: hand-computed targets, exact sampled word counts and even interleaving."""

from collections import Counter

import pytest

from offerlens.llm import mixing
from offerlens.llm.mixing import mix_sources, resample_documents
from tests.llm.corpus import DOCUMENT_SCHEMA, table

# Sources sort as "B" (100 words), "a" (1,800), "é" (1,000), null (100), so their weights are 5, 2, 1 and 5.
ROWS = [
    *((n, "w " * 10, "B") for n in range(10)),
    *((n, "w\tw w\n" * 4, "a") for n in range(100, 200)),
    (200, "w " * 1000, "a"),
    *((n, "w " * 20, "é") for n in range(300, 350)),
    *((n, "w " * 25, None) for n in range(400, 404)),
    (500, None, "a"),
    (501, " ", "é"),
    (0, "w " * 10, "B"),
    (None, "no id", "a"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, DOCUMENT_SCHEMA, ROWS)


@pytest.fixture(scope="module")
def plan(docs):
    return mix_sources(docs, (5, 2, 1), block_words=16)


def sum_taken_by_source(rows) -> Counter:
    return sum((Counter({row.source: row.taken}) for row in rows), Counter())


def test_caps_targets_at_three_epochs_and_redistributes_excess(plan):
    rows = plan.collect()
    assert len(rows) == len(ROWS) - 2
    assert {(row.source, row.source_size, row.target) for row in rows} == {
        ("B", 100, 300),
        ("a", 1800, 1600),
        ("é", 1000, 800),
        (None, 100, 300),
    }
    assert sum_taken_by_source(rows) == {"B": 300, "a": 1600, "é": 800, None: 300}
    assert all(
        row.taken == sum(piece.length for piece in row.pieces) <= 3 * row["size"]
        for row in rows
    )
    assert sum(row.taken % max(row["size"], 1) > 0 for row in rows) <= 2


def test_slots_are_fixed_size_and_every_prefix_matches_target_proportions(plan):
    words_per_slot, source_by_slot = Counter(), {}
    for row in plan.collect():
        for piece in row.pieces:
            words_per_slot[piece.slot] += piece.length
            assert source_by_slot.setdefault(piece.slot, row.source) == row.source
    assert sorted(words_per_slot) == list(range(19 + 100 + 50 + 19))
    assert Counter(words_per_slot.values()) == {16: 186, 12: 2}
    totals = Counter(source_by_slot.values())
    running_counts = Counter()
    for slot in sorted(source_by_slot):
        running_counts[source_by_slot[slot]] += 1
        assert all(
            abs(running_counts[source] - total * (slot + 1) / len(source_by_slot)) < 3
            for source, total in totals.items()
        )


def test_plan_is_independent_of_partitioning(spark, plan):
    repartitioned_plan = mix_sources(
        table(spark, DOCUMENT_SCHEMA, ROWS[::-1], 5), (5, 2, 1), block_words=16
    )
    assert sorted(repartitioned_plan.collect()) == sorted(plan.collect())


@pytest.mark.parametrize("broadcast_bytes", [0, mixing.MAX_BROADCAST_BYTES])
def test_resampling_returns_whole_documents(docs, plan, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", broadcast_bytes)
    resampled_df = resample_documents(docs, plan)
    assert resampled_df.columns == docs.columns
    expected = Counter(
        {
            row.doc_id: int(row.taken / row["size"] + 0.5)
            for row in plan.filter("size > 0").collect()
        }
    )
    assert Counter(row.doc_id for row in resampled_df.collect()) == expected


def test_named_weights_with_budget_exceeding_epoch_caps(docs):
    rows = mix_sources(
        docs, {"B": 1, None: 2, "unknown": 9}, budget=2, max_epochs=2
    ).collect()
    assert sum_taken_by_source(rows) == {"B": 200, None: 200}


@pytest.mark.parametrize(
    "rows, expected", [([], []), ([(1, None, None)], [(1, 0, 0, 0.0, 0, None, [])])]
)
def test_handles_corpus_without_words(spark, rows, expected):
    assert (
        mix_sources(table(spark, DOCUMENT_SCHEMA, rows), (5, 2, 1)).collect()
        == expected
    )
