"""Test passage deduplication on injected duplicates, and chaining and alignment against quadratic references."""

import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerlens.llm import chaining, queries
from offerlens.llm.chaining import align_with_anchors, chain_scores, edit_distance
from offerlens.llm.passages import find_passages, remove_passages
from offerlens.llm.words import WORD_PATTERN
from offerlens.sources import workspace
from tests.llm.corpus import DOCUMENT_SCHEMA, table, generate_words

SHARED = generate_words(1, 50)
FUZZY = generate_words(2, 200)
FIRST = generate_words(3, 70)
SECOND = generate_words(4, 70)
SHORT = generate_words(5, 45)
FUZZY_COPY = [
    *FUZZY[:40],
    "changed",
    *FUZZY[41:80],
    *FUZZY[82:130],
    "two",
    "added",
    *FUZZY[130:],
]


def make_filler_words(doc_id: int, n_words: int) -> list[str]:
    return [f"😀{doc_id}é{pos}" for pos in range(n_words)]


TEXTS = {
    doc_id: " ".join(words)
    for doc_id, words in {
        1: [*make_filler_words(1, 30_000), *SHARED, *make_filler_words(-1, 9), *FUZZY],
        **{
            n: [*make_filler_words(n, n % 7), *SHARED, *make_filler_words(-n, n % 3)]
            for n in range(100, 300)
        },
        2: [*make_filler_words(2, 80), *FUZZY_COPY, *make_filler_words(-2, 80)],
        3: [
            *FIRST,
            *make_filler_words(3, 30),
            *SECOND,
            *make_filler_words(-3, 9),
            *SHORT,
        ],
        4: [*SECOND, *make_filler_words(4, 9), *FIRST],
        5: [*FIRST, *make_filler_words(5, 30), *SECOND],
        6: [*["spam"] * 30, *make_filler_words(6, 20), *SHORT],
        7: ["spam"] * 300,
        8: ["SPAM"] * 200,
        9: [],
    }.items()
} | {10: None}


@pytest.fixture(scope="module")
def docs(spark):
    return table(
        spark, DOCUMENT_SCHEMA, [*TEXTS.items(), (6, TEXTS[6]), (None, TEXTS[2])]
    )


@pytest.fixture(scope="module")
def passages(docs):
    return find_passages(docs)


@given(st.dictionaries(st.integers(0, 200), st.integers(0, 200), max_size=40))
@settings(deadline=None)
def test_chain_scores_match_quadratic_recurrence(positions):
    matches, expected = sorted(positions.items()), []
    for x, y in matches:
        candidate_scores = [
            score - (x - a + y - b) / 8
            for (a, b), score in zip(matches, expected)
            if b < y
        ]
        expected.append(10 + max([0, *candidate_scores]))
    assert chain_scores(matches, reward=10, gap_cost=1 / 8)[0] == expected


@given(*[st.lists(st.integers(0, 2), max_size=9)] * 2)
@settings(deadline=None, max_examples=300)
def test_edit_distance_matches_recursive_definition(a, b):
    @cache
    def levenshtein(i: int, j: int) -> int:
        if not i or not j:
            return i + j
        return min(
            levenshtein(i - 1, j) + 1,
            levenshtein(i, j - 1) + 1,
            levenshtein(i - 1, j - 1) + (a[i - 1] != b[j - 1]),
        )

    expected = levenshtein(len(a), len(b))
    assert edit_distance(a, b, limit=5) == (expected if expected <= 5 else None)


@pytest.mark.parametrize(
    ("n_changed", "expected"), [(3, ((0, 0), (40, 40), 3)), (4, ((0, 0), (20, 20), 0))]
)
def test_alignment_extends_over_at_most_three_consecutive_edits(n_changed, expected):
    original = list(range(40))
    edited = [*original[:20], *[-1] * n_changed, *original[20 + n_changed :]]
    assert list(align_with_anchors(original, edited, [(5, 5)], max_gap_edits=8)) == [
        expected
    ]


def test_skips_wavefront_search_where_texts_fully_diverge(monkeypatch):
    monkeypatch.setattr(
        chaining, "_wavefronts", lambda a, b: pytest.fail("Edits were tried")
    )
    a, b = (
        [*make_filler_words(n, 30), *SHORT, *make_filler_words(-n, 30)] for n in (1, 2)
    )
    assert list(align_with_anchors(a, b, [(35, 35), (60, 60)], max_gap_edits=8)) == [
        ((30, 30), (75, 75), 0)
    ]


def test_materialized_rows_scale_with_document_count_not_seed_count(spark, monkeypatch):
    """A single task reads more seeds than fit in one batch and sees their source documents last."""
    originals = [" ".join(make_filler_words(n, 8000)) for n in range(4)]
    original_store = workspace._store
    row_counts = []

    def store_and_count(df, path):
        stored_df = original_store(df, path)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(workspace, "_store", store_and_count)
    docs = table(
        spark,
        DOCUMENT_SCHEMA,
        [(n, originals[n % 4]) for n in range(200)],
        n_partitions=1,
    )
    passages_df = find_passages(docs.sortWithinPartitions("doc_id", ascending=False))
    rows = passages_df.select("doc_id", "source_doc_id", "n_words", "n_edits").collect()
    assert sorted(map(tuple, rows)) == [(n, n % 4, 8000, 0) for n in range(4, 200)]
    assert max(row_counts) <= 2 * 200


def test_finds_injected_passages_with_exact_word_boundaries(passages):
    actual = [
        (
            row.doc_id,
            TEXTS[row.doc_id][row.start : row.end].split(" "),
            row.n_edits,
            row.source_doc_id,
            TEXTS[row.source_doc_id][row.source_start : row.source_end].split(" "),
        )
        for row in passages.collect()
    ]
    assert sorted(actual) == sorted(
        [
            *((n, SHARED, 0, 1, SHARED) for n in range(100, 300)),
            (2, FUZZY_COPY, 5, 1, FUZZY),
            *(
                (n, passage, 0, 3, passage)
                for n in (4, 5)
                for passage in (FIRST, SECOND)
            ),
            (8, ["SPAM"] * 200, 0, 7, ["spam"] * 200),
        ]
    )


def test_finds_short_passages_with_one_edit_per_ten_words(spark):
    rows, expected = [], []
    for n in range(60):
        original = generate_words(1000 + n, 50 + 10 * (n % 3))
        edited = [
            "changed" if pos % 10 == 4 + n % 2 else word
            for pos, word in enumerate(original)
        ]
        for doc_id, words in ((n + 1, original), (n + 101, edited)):
            rows.append(
                (
                    doc_id,
                    " ".join(
                        [
                            *make_filler_words(doc_id, 20),
                            *words,
                            *make_filler_words(-doc_id, 20),
                        ]
                    ),
                )
            )
        expected.append((n + 101, n + 1, len(edited), len(edited) // 10))
    passages_df = find_passages(table(spark, DOCUMENT_SCHEMA, rows)).select(
        "doc_id", "source_doc_id", "n_words", "n_edits"
    )
    assert sorted(map(tuple, passages_df.collect())) == expected


def test_finds_passage_despite_earlier_partial_matches(spark):
    """A passage's seeds first occur in fragments, in a copy one word short, or in a shorter run of its repeated word."""
    fragmented = generate_words(11, 120)
    truncated = generate_words(12, 50)
    words_by_doc = {
        **{
            n: [
                *make_filler_words(n, 20),
                *fragmented[8 * n : 8 * n + 20],
                *make_filler_words(-n - 1, 20),
            ]
            for n in range(14)
        },
        20: truncated[:49],
        21: ["echo"] * 60,
        **{
            n: [*make_filler_words(n, n % 4), *fragmented, *make_filler_words(-n, 30)]
            for n in (30, 31, 32)
        },
        **{n: [*make_filler_words(n, 70 * (n % 2)), *truncated] for n in (40, 41, 42)},
        50: ["echo"] * 1000,
    }
    docs = table(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, " ".join(words)) for doc_id, words in words_by_doc.items()],
    )
    passages_df = find_passages(docs)
    actual = [
        (row.doc_id, row.source_doc_id, row.n_words) for row in passages_df.collect()
    ]
    assert sorted(row for row in actual if row[0] != 50) == [
        (31, 30, 120),
        (32, 30, 120),
        (41, 40, 50),
        (42, 40, 50),
    ]
    assert len(actual) < 50

    remaining_words = {
        31: make_filler_words(31, 3) + make_filler_words(-31, 30),
        32: make_filler_words(-32, 30),
        41: make_filler_words(41, 70),
        42: [],
        50: [],
    }
    cleaned_rows = remove_passages(docs, passages_df).select("doc_id", "text").collect()
    assert {
        doc_id: text.split() for doc_id, text in cleaned_rows
    } == words_by_doc | remaining_words


def test_finds_edited_passage_despite_earlier_partial_matches(spark):
    """Overlapping fragments occur before and between the two full copies, which share no exact 50-word run."""
    words_by_doc, expected = {}, []
    for n, (length, fragment_length) in enumerate([(120, 20), (120, 45), (60, 30)]):
        original, base_id = generate_words(20 + n, length), 1000 * n + 1
        for start in range(0, length, 5):
            words_by_doc |= {
                base_id + id_offset + start: original[start : start + fragment_length]
                for id_offset in (0, 200, 500)
            }
        words_by_doc[base_id + 400] = original
        words_by_doc[base_id + 900] = [
            "changed" if pos in (40, 80) else word for pos, word in enumerate(original)
        ]
        expected.append((base_id + 900, base_id + 400, length, length // 50))
    rows = [
        (n, " ".join([*make_filler_words(n, 20), *words, *make_filler_words(-n, 20)]))
        for n, words in words_by_doc.items()
    ]
    passages_df = find_passages(table(spark, DOCUMENT_SCHEMA, rows)).select(
        "doc_id", "source_doc_id", "n_words", "n_edits"
    )
    assert sorted(map(tuple, passages_df.collect())) == expected


def test_removal_preserves_first_occurrence_and_other_text(docs, passages):
    cleaned_df = remove_passages(docs, passages)
    assert cleaned_df.columns == docs.columns
    texts = dict(cleaned_df.select("doc_id", "text").collect())
    assert all(texts[doc_id] == TEXTS[doc_id] for doc_id in (1, 3, 6, 7, 9, 10))
    assert [texts[doc_id].split() for doc_id in (2, 5, 8)] == [
        make_filler_words(2, 80) + make_filler_words(-2, 80),
        make_filler_words(5, 30),
        [],
    ]


def test_passages_cover_duplicate_ngrams_in_sample_data(spark, sample_data):
    passages = queries.repeated_passages(spark, sample_data).collect()
    first_doc_by_ngram = {}
    n_duplicates = 0
    n_covered = 0
    for doc_id, text in sorted(
        queries.table(spark, sample_data, "documents")
        .select("doc_id", "text")
        .collect()
    ):
        spans, words = [
            match.span() for match in re.finditer(WORD_PATTERN, text)
        ], re.findall(WORD_PATTERN, text.lower())
        duplicate_starts = [
            n
            for n in range(len(words) - 49)
            if first_doc_by_ngram.setdefault(hash(tuple(words[n : n + 50])), doc_id)
            != doc_id
        ]
        doc_passages = [row for row in passages if row.doc_id == doc_id]
        assert doc_passages or not duplicate_starts
        n_duplicates += len(duplicate_starts)
        n_covered += sum(
            any(row.start <= spans[n + 25][0] < row.end for row in doc_passages)
            for n in duplicate_starts
        )
    assert n_covered >= 0.99 * n_duplicates > 0
    assert all(row.n_edits <= row.n_words / 3 for row in passages)


def test_empty_input_returns_no_passages(spark):
    assert find_passages(table(spark, DOCUMENT_SCHEMA, [])).isEmpty()
