"""Test retrieval packing: each token is packed once, sequences are full, and related documents are adjacent."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest

from offerlens.llm import packing
from offerlens.llm.arrays import lengths_to_offsets
from offerlens.llm.packing import pack_by_retrieval
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_prose, table

TOPICS = [
    "goal match team coach league player score season".split(),
    "oven flour sugar butter recipe bake dough cream".split(),
    "planet orbit star galaxy rocket moon space comet".split(),
    "court judge law trial lawyer jury case appeal".split(),
]
TOPIC_ROWS = [
    (n, " ".join(random.Random(n).choices([*TOPICS[n % 4], "the", "of"], k=10 + n % 9)))
    for n in range(200)
]
ROWS_WITH_IDS = [
    *TOPIC_ROWS,
    (300, None),
    (301, ""),
    (302, generate_prose(1, 3000)),
    *TOPIC_ROWS[:40],
]
ROWS = [*ROWS_WITH_IDS, (None, "no id")]
SMALL_CONFIG = {"sequence_length": 64, "shard_tokens": 4000}


@pytest.fixture(scope="module")
def pieces(spark, vocabulary):
    return sorted(
        pack_by_retrieval(
            table(spark, DOCUMENT_SCHEMA, ROWS), vocabulary, **SMALL_CONFIG
        ).collect()
    )


@pytest.fixture(scope="module")
def sequences(pieces):
    pieces_by_sequence = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        pieces_by_sequence[piece.sequence_id].append(piece)
    return pieces_by_sequence


def test_pieces_reconstruct_document_token_ids(pieces, ids_of):
    reconstructed = defaultdict(list)
    for piece in pieces:
        token_ids = np.frombuffer(piece.ids, "<u2")
        assert (piece.start, piece.length) == (
            len(reconstructed[piece.doc_id, piece.copy_no]),
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(token_ids.astype("<u4").tobytes())
        reconstructed[piece.doc_id, piece.copy_no] += token_ids.tolist()
    assert sorted(
        (key[0], token_ids) for key, token_ids in reconstructed.items()
    ) == sorted((n, ids_of(text)) for n, text in ROWS_WITH_IDS)
    assert all(
        piece.doc_tokens == len(reconstructed[piece.doc_id, piece.copy_no])
        for piece in pieces
    )


def test_sequences_are_contiguous_and_only_last_in_shard_is_padded(sequences):
    assert (
        len({sequence_id >> packing.SEQUENCE_ID_BITS for sequence_id in sequences}) > 1
    )
    for sequence_id, sequence in sequences.items():
        *offsets, length = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == offsets
        assert length == 64 or (length < 64 and sequence_id + 1 not in sequences)


def test_adjacent_documents_share_topic_and_are_rarely_duplicates(sequences):
    adjacent_pairs = [
        (a.doc_id, b.doc_id)
        for sequence in sequences.values()
        for a, b in pairwise(sequence)
        if max(a.doc_id, b.doc_id) < 200
    ]
    assert np.mean([a % 4 == b % 4 for a, b in adjacent_pairs]) > 0.8
    assert np.mean([a == b for a, b in adjacent_pairs]) < 0.02


def test_scores_match_bm25_formula():
    docs = [[0, 0, 1, 2], [0, 3], [1, 1, 1, 2, 3, 3], [4]]
    doc_freq = Counter(term for doc in docs for term in set(doc))
    idf = [
        math.log(1 + (4 - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
        for term in range(5)
    ]
    stats = packing._CorpusStatistics(np.array(idf), mean_length=3.25)
    index = packing._BM25Index(
        np.concatenate(docs).astype("<u2"),
        lengths_to_offsets(list(map(len, docs))),
        stats,
        query_terms=8,
    )
    assert index.scores(0) == pytest.approx(
        [
            sum(
                idf[t]
                * doc.count(t)
                * 2.2
                / (doc.count(t) + 1.2 * (0.25 + 0.75 * len(doc) / 3.25))
                for t in (0, 1, 2)
            )
            for doc in docs
        ]
    )


def test_packing_is_independent_of_partitioning(spark, vocabulary, pieces):
    assert (
        sorted(
            pack_by_retrieval(
                table(spark, DOCUMENT_SCHEMA, ROWS[::-1], 5), vocabulary, **SMALL_CONFIG
            ).collect()
        )
        == pieces
    )


def test_distributes_large_duplicate_group_across_shards(spark, vocabulary):
    packed_df = pack_by_retrieval(
        table(spark, DOCUMENT_SCHEMA, [(n, "the same " * 20) for n in range(1000)]),
        vocabulary,
        **SMALL_CONFIG
    )
    docs_per_shard = Counter(
        row.sequence_id >> packing.SEQUENCE_ID_BITS
        for row in packed_df.filter("start = 0").collect()
    )
    assert docs_per_shard.total() == 1000 and max(docs_per_shard.values()) < 150


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert pack_by_retrieval(table(spark, DOCUMENT_SCHEMA, []), vocabulary).isEmpty()
