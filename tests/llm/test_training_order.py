"""Tests that token shards round-trip exactly and that their order depends only on the shuffle key."""

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from offerlens.llm.training_order import (
    permute,
    read_training_order,
    write_training_order,
)
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_prose, table

SMALL_CONFIG = {
    "sequence_length": 32,
    "shard_sequences": 50,
    "stream_text_bytes": 20_000,
}
ROWS_WITH_IDS = [(n, generate_prose(n, n)) for n in range(1, 60)] + [
    (-1, None),
    (70, ""),
    (71, generate_prose(0, 9000)),
    (5, generate_prose(5, 5)),
]
ROWS = [*ROWS_WITH_IDS, (None, "no id")]


@pytest.fixture(scope="module")
def written(spark, vocabulary, tmp_path_factory):
    shard_dir = str(tmp_path_factory.mktemp("token shards"))
    index_df = write_training_order(
        table(spark, DOCUMENT_SCHEMA, ROWS),
        shard_dir,
        vocabulary,
        key=7,
        **SMALL_CONFIG,
    )
    return shard_dir, sorted(index_df.collect())


def read_shard_bytes(shard_dir) -> list[bytes]:
    return [path.read_bytes() for path in sorted(Path(shard_dir).glob("*.bin"))]


@pytest.mark.parametrize("n", [1, 2, 3, 16, 17, 1000, 4097])
def test_slots_are_a_permutation(n):
    assert sorted(permute(np.arange(n), n, key=-3)) == list(range(n))


def test_permutation_is_uncorrelated_and_deterministic_per_key():
    indices = np.arange(10_000)
    first = permute(indices, 10_000, key=1)
    second = permute(indices, 10_000, key=2)
    assert abs(np.corrcoef([indices, first, second]) - np.eye(3)).max() < 0.05
    assert (
        permute(indices[5000:5003], 10_000, key=1).tolist() == first[5000:5003].tolist()
    )
    assert permute(indices, 10**15, key=1).max() < 10**15


def test_documents_round_trip_through_shards(written, ids_of):
    shard_dir, index = written
    sequences = list(read_training_order(shard_dir))
    expected = {doc_id: ids_of(text) for doc_id, text in ROWS_WITH_IDS}
    sorted_index = sorted(index, key=lambda row: row.sequence_no)
    token_stream = [
        token
        for row in sorted_index
        for token in sequences[row.slot][: row.n_tokens].tolist()
    ]
    ordered_doc_ids = [
        doc_id for row in sorted_index for doc_id in row.doc_ids[row.first_start > 0 :]
    ]
    assert Counter(ordered_doc_ids) == Counter(doc_id for doc_id, _ in ROWS_WITH_IDS)
    assert token_stream == [
        token for doc_id in ordered_doc_ids for token in expected[doc_id]
    ]


def test_index_offsets_point_to_fixed_stride_sequences(written):
    shard_dir, index = written
    shards = read_shard_bytes(shard_dir)
    assert (
        [row.slot for row in index]
        == sorted(row.sequence_no for row in index)
        == list(range(len(index)))
    )
    assert {len(shard) for shard in shards[:-1]} == {50 * 64}
    for row in index:
        assert (row.shard, row.byte_offset) == (row.slot // 50, row.slot % 50 * 64)
        assert (
            zlib.crc32(shards[row.shard][row.byte_offset : row.byte_offset + 64])
            == row.ids_crc32
        )


def test_reading_resumes_at_any_slot(written):
    shard_dir, index = written
    for slot in (49, 50, 123, len(index) - 1, len(index)):
        assert list(map(zlib.crc32, read_training_order(shard_dir, slot))) == [
            row.ids_crc32 for row in index[slot:]
        ]


def test_shard_bytes_are_independent_of_input_partitioning(
    spark, vocabulary, written, tmp_path
):
    write_training_order(
        table(spark, DOCUMENT_SCHEMA, ROWS[::-1], 5),
        str(tmp_path),
        vocabulary,
        key=7,
        **SMALL_CONFIG,
    )
    assert read_shard_bytes(tmp_path) == read_shard_bytes(written[0])


def test_empty_input_writes_no_shards_and_non_empty_output_dir_is_rejected(
    spark, vocabulary, tmp_path
):
    empty_df = table(spark, DOCUMENT_SCHEMA, [])
    assert write_training_order(empty_df, str(tmp_path), vocabulary).isEmpty()
    assert list(read_training_order(str(tmp_path))) == []
    with pytest.raises(ValueError, match="not empty"):
        write_training_order(empty_df, str(tmp_path), vocabulary)
