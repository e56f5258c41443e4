"""Writes a corpus as binary token shards, pre-shuffled into the order in which a trainer reads them.

Documents are concatenated and packed into fixed-length sequences. A keyed Feistel permutation assigns each sequence a
slot without a sort or lookup table, and each range of slots becomes one fixed-stride file. A trainer's read position
is therefore a single number: slot ``s`` is in shard ``s // shard_sequences``, at a byte offset derived from ``s``.
"""

import json
import math
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from offerlens.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    mix64,
    concat_ranges,
    rows_to_binary,
)
from offerlens.llm.tasks import Columns, map_batches, map_groups
from offerlens.llm.tokens import Vocabulary, tokenize
from offerlens.llm.words import select_texts
from offerlens.sources import files
from offerlens.sources.workspace import keeps_only_result, materialize, release_shuffles

MANIFEST_FILENAME = "manifest.json"
FEISTEL_ROUNDS = 8
STREAM_TEXT_BYTES = 8 << 20
# Caps the array of stream sizes used to number sequences globally. Streams grow only beyond 128 TiB of text.
MAX_STREAMS = 1 << 24

_SEQUENCE_SCHEMA = "n_tokens INT, doc_ids ARRAY<BIGINT>, first_start BIGINT"


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read a folder of shards, stored there as the manifest."""

    n_sequences: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_id: int
    key: int

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize


def permute(indices: np.ndarray, n: int, key: int) -> np.ndarray:
    """Map ``indices`` through the permutation of ``range(n)`` determined by ``key``.

    A Feistel network permutes the integers of an even bit width. Reapplying it until the result is below ``n``
    (cycle-walking) restricts it to the range, in fewer than four iterations on average.
    """
    half_bits = max(1, math.ceil((n - 1).bit_length() / 2))
    mask = (1 << half_bits) - 1
    round_keys = mix64(
        mix64(np.array([key % 2**64], np.uint64))
        + np.arange(1, FEISTEL_ROUNDS + 1, dtype=np.uint64)
    )
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = permuted[pending] >> half_bits
        right = permuted[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right + round_key) & mask)
        permuted[pending] = (left << half_bits) | right
        pending = pending[permuted[pending] >= n]
    return permuted.astype(np.int64)


def write_training_order(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    key: int = 0,
    sequence_length: int = 2048,
    shard_sequences: int = 1024,
    stream_text_bytes: int = STREAM_TEXT_BYTES,
) -> DataFrame:
    """Write the shards and then the manifest to a new folder, and return an index with one row per slot.

    The index has ``slot``, ``shard``, ``byte_offset``, ``sequence_no`` (the position before shuffling), ``n_tokens``
    (excluding padding), ``doc_ids`` (in order), ``first_start`` (the sequence's token offset into its first
    document) and ``ids_crc32`` (checksum of the stored bytes). The same rows and key produce identical bytes,
    regardless of input partitioning.

    Documents are hash-partitioned into streams of about ``stream_text_bytes``; only a stream's last sequence is padded,
    with ``end_id``. Null or empty texts encode to just ``end_id``, long texts span sequences, duplicate rows are kept,
    and rows with a null ``doc_id`` are dropped. Other columns are ignored. Empty input writes a manifest and no shards.
    """
    spark = docs.sparkSession
    if files.children(spark, folder):
        raise ValueError(f"{folder} is not empty")
    layout = ShardLayout(
        0,
        sequence_length,
        shard_sequences,
        vocabulary.dtype.str,
        vocabulary.end_id,
        key,
    )
    files.make_folder(spark, folder)
    index = _write_shards(
        docs, files.qualify_path(spark, folder), vocabulary, layout, stream_text_bytes
    )
    manifest = asdict(layout) | {"n_sequences": index.count()}
    files.write_bytes(
        spark, files.join(folder, MANIFEST_FILENAME), json.dumps(manifest).encode()
    )
    return index


@keeps_only_result
def _write_shards(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    layout: ShardLayout,
    stream_bytes: int,
) -> DataFrame:
    n_bytes = select_texts(docs).agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    n_streams = min(math.ceil(n_bytes / stream_bytes), MAX_STREAMS)
    tokenized = tokenize(docs, vocabulary).withColumn(
        "stream", pmod(xxhash64("doc_id"), lit(n_streams))
    )
    schema = f"stream BIGINT, place BIGINT, {_SEQUENCE_SCHEMA}, ids BINARY"
    sequences = materialize(
        map_groups(
            tokenized,
            ["stream"],
            ["doc_id", "ids"],
            partial(_pack_sequences, layout),
            schema,
        ),
        "sequences",
    )

    counts = sequences.groupBy("stream").count().toArrow()
    stream_sizes = np.zeros(n_streams, np.int64)
    stream_sizes[counts["stream"].to_numpy()] = counts["count"].to_numpy()
    stream_offsets = docs.sparkSession.sparkContext.broadcast(
        lengths_to_offsets(stream_sizes)
    )
    release_shuffles(docs.sparkSession)

    def assign_slots(batch: pa.RecordBatch) -> Columns:
        sequence_numbers = (
            stream_offsets.value[batch["stream"].to_numpy()] + batch["place"].to_numpy()
        )
        slots = permute(sequence_numbers, int(stream_offsets.value[-1]), layout.key)
        compressed = list(
            map(zstandard.ZstdCompressor(level=1).compress, batch["ids"].to_pylist())
        )
        metadata_cols = batch.select(["n_tokens", "doc_ids", "first_start"]).columns
        return (
            slots,
            slots // layout.shard_sequences,
            sequence_numbers,
            *metadata_cols,
            compressed,
        )

    slot_schema = "slot BIGINT, shard BIGINT"
    slotted = map_batches(
        sequences,
        assign_slots,
        f"{slot_schema}, sequence_no BIGINT, {_SEQUENCE_SCHEMA}, ids BINARY",
    )
    index_schema = f"{slot_schema}, byte_offset BIGINT, sequence_no BIGINT, {_SEQUENCE_SCHEMA}, ids_crc32 BIGINT"
    return map_groups(
        slotted,
        ["shard"],
        ["slot"],
        partial(_write_shard, folder, layout),
        index_schema,
    )


def _pack_sequences(layout: ShardLayout, stream: pa.RecordBatch) -> Columns:
    """Pack one stream's documents into fixed-length sequences."""
    ids, doc_offsets = from_binary(stream["ids"], layout.dtype)
    starts = np.arange(0, len(ids), layout.sequence_length)
    ends = np.minimum(starts + layout.sequence_length, len(ids))
    padded = np.pad(
        ids, (0, -len(ids) % layout.sequence_length), constant_values=layout.end_id
    )
    first_docs = np.searchsorted(doc_offsets, starts, "right") - 1
    n_docs = np.searchsorted(doc_offsets, ends) - first_docs
    doc_ids = pa.LargeListArray.from_arrays(
        lengths_to_offsets(n_docs),
        stream["doc_id"].take(concat_ranges(first_docs, n_docs)),
    )
    return (
        np.full(len(starts), stream["stream"][0].as_py()),
        np.arange(len(starts)),
        ends - starts,
        doc_ids,
        starts - doc_offsets[first_docs],
        rows_to_binary(padded.reshape(len(starts), -1)),
    )


def _write_shard(folder: str, layout: ShardLayout, shard: pa.RecordBatch) -> Columns:
    """Write a shard to a per-attempt temporary file and then rename it, so task retries are idempotent."""
    fs, root = files.resolve_arrow_path(folder)
    temp_path = f"{root}/.attempt-{uuid.uuid4().hex}"
    checksums = []
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as output:
        for sequence in map(
            zstandard.ZstdDecompressor().decompress, shard["ids"].to_pylist()
        ):
            output.write(sequence)
            checksums.append(zlib.crc32(sequence))
    fs.move(temp_path, _shard_path(root, shard["shard"][0].as_py()))
    metadata_cols = shard.select(
        ["sequence_no", "n_tokens", "doc_ids", "first_start"]
    ).columns
    return (
        shard["slot"],
        shard["shard"],
        np.arange(len(shard)) * layout.stride,
        *metadata_cols,
        checksums,
    )


def read_training_order(folder: str, start_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences from ``start_slot`` on, using one seek and sequential reads. For trainers; needs no Spark."""
    fs, root = files.resolve_arrow_path(folder)
    with fs.open_input_stream(f"{root}/{MANIFEST_FILENAME}") as manifest:
        layout = ShardLayout(**json.loads(manifest.read()))
    slot = start_slot
    while slot < layout.n_sequences:
        shard, index_in_shard = divmod(slot, layout.shard_sequences)
        n_remaining = min(
            layout.shard_sequences - index_in_shard, layout.n_sequences - slot
        )
        with fs.open_input_file(_shard_path(root, shard)) as shard_file:
            shard_file.seek(index_in_shard * layout.stride)
            for _ in range(n_remaining):
                yield np.frombuffer(
                    shard_file.read(layout.stride), layout.dtype, layout.sequence_length
                )
        slot += n_remaining


def _shard_path(root: str, shard: int) -> str:
    return f"{root}/shard-{shard:08d}.bin"
