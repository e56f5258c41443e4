"""Packs documents into training sequences together with their nearest neighbours by BM25.

Token ids serve as terms. Document frequencies and the mean document length are computed over the whole corpus. The
inverted index is sharded by topic: each document is routed by one of its rare terms, sampled so that similar documents
tend to get the same term. Within a shard, a seed document queries the index and the top-scoring unused documents fill
its sequence. A document that overflows is split and its remainder seeds the next sequence, so only the last sequence
of each shard needs padding.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from offerlens.llm.arrays import lengths_to_offsets, from_binary, mix64, concat_ranges
from offerlens.llm.tasks import Columns, map_batches, map_groups, run_bounds
from offerlens.llm.tokens import Vocabulary, tokenize
from offerlens.sources.workspace import keeps_only_result, materialize

BM25_K1, BM25_B = 1.2, 0.75
SEQUENCE_ID_BITS = 32

_PIECE_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, ids_crc32 BIGINT, doc_tokens BIGINT, sequence_id BIGINT, "
    "offset BIGINT, copy_no INT"
)


@dataclass(frozen=True)
class _CorpusStatistics:
    """Corpus-wide BM25 statistics, whose size is bounded by the vocabulary size."""

    idf: np.ndarray
    mean_length: float


@keeps_only_result
def pack_by_retrieval(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sequence_length: int = 2048,
    shard_tokens: int = 2_000_000,
    query_terms: int = 32,
    with_ids: bool = True,
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece. Every token is in exactly one piece.

    Each row has ``doc_id``, the piece's ``start`` and ``length`` within the document's ``doc_tokens`` tokens,
    ``ids_crc32`` (a checksum of its token ids as little-endian 32-bit integers), ``sequence_id``, the ``offset`` in
    that sequence and ``copy_no``. If ``with_ids`` is set, ``ids`` holds the token ids as bytes in the vocabulary's
    dtype. A seed's query consists of its ``query_terms`` highest-weighted terms. Ties are broken by the lower id.

    Null or empty text yields only the end token, and long text spans multiple sequences. Rows with the same
    ``doc_id``, such as those from an upsampled source, are all packed and numbered by ``copy_no``. Each shard is packed
    one ``copy_no`` at a time so that duplicates do not retrieve each other. Rows with a null ``doc_id`` are dropped,
    other columns are ignored, and empty input returns an empty DataFrame.
    """
    sc = docs.sparkSession.sparkContext
    dtype = vocabulary.dtype
    tokens = materialize(tokenize(docs, vocabulary), "tokens")
    corpus_stats = sc.broadcast(_compute_corpus_statistics(tokens, dtype))

    def pack(shard: pa.RecordBatch) -> Columns:
        ids, bounds = from_binary(shard["ids"], dtype)
        doc_ids = shard["doc_id"].to_numpy()
        lengths = np.diff(bounds)
        n_copies = np.diff(run_bounds(doc_ids))
        copy_nos = concat_ranges(np.zeros_like(n_copies), n_copies)
        index = _BM25Index(ids, bounds, corpus_stats.value, query_terms)
        rows, starts, sizes = np.array(
            list(_pack_shard(index, lengths.tolist(), copy_nos, sequence_length))
        ).T
        sequence_nos, offsets = np.divmod(
            lengths_to_offsets(sizes)[:-1], sequence_length
        )
        pieces = [
            ids[start : start + size]
            for start, size in zip((bounds[rows] + starts).tolist(), sizes.tolist())
        ]
        columns = [
            doc_ids[rows],
            starts,
            sizes,
            [zlib.crc32(piece.astype("<u4")) for piece in pieces],
            lengths[rows],
            (shard["shard"][0].as_py() << SEQUENCE_ID_BITS) + sequence_nos,
            offsets,
            copy_nos[rows],
        ]
        return (
            columns + [[piece.tobytes() for piece in pieces]] if with_ids else columns
        )

    sharded = _assign_shards(tokens, dtype, corpus_stats.value, shard_tokens)
    return map_groups(
        sharded,
        ["shard"],
        ["doc_id", "ids"],
        pack,
        _PIECE_SCHEMA + ", ids BINARY" * with_ids,
    )


def _term_counts(
    ids: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each document's distinct terms, their term frequencies, and the document offsets into both arrays."""
    sorted_ids = ids.copy()
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        sorted_ids[start:end].sort(kind="stable")
    is_run_start = np.ones(len(ids) + 1, bool)
    is_run_start[1:-1] = sorted_ids[1:] != sorted_ids[:-1]
    is_run_start[bounds] = True
    run_offsets = np.flatnonzero(is_run_start)
    return (
        sorted_ids[run_offsets[:-1]],
        np.diff(run_offsets),
        np.searchsorted(run_offsets, bounds),
    )


def _sum_by_term(tokens: DataFrame, count_fn) -> np.ndarray:
    """Sum the term-indexed arrays that ``count_fn`` returns for each batch."""

    def compute_sparse_counts(batch: pa.RecordBatch) -> Columns:
        counts = count_fn(batch).astype(np.int64)
        return np.flatnonzero(counts), counts[counts > 0]

    totals = (
        map_batches(tokens, compute_sparse_counts, "term BIGINT, n BIGINT")
        .groupBy("term")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    return np.bincount(totals["term"].to_numpy(), totals["n"].to_numpy(), minlength=1)


def _compute_corpus_statistics(tokens: DataFrame, dtype: np.dtype) -> _CorpusStatistics:
    n_docs, n_tokens = tokens.agg(count("*"), F.sum("n_tokens")).first()
    doc_freqs = _sum_by_term(
        tokens,
        lambda batch: np.bincount(_term_counts(*from_binary(batch["ids"], dtype))[0]),
    )
    idf = np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
    return _CorpusStatistics(
        idf.astype(np.float32), n_tokens / n_docs if n_docs else 1.0
    )


def _assign_shards(
    tokens: DataFrame,
    dtype: np.dtype,
    corpus_stats: _CorpusStatistics,
    shard_tokens: int,
) -> DataFrame:
    """Assign each document a ``shard``.

    A document's topic is its weighted MinHash: the term with the lowest priority value, where priorities are
    exponentially distributed with the squared IDF as the rate. Topics get consecutive ranges sized by their total
    token count, and each document is hashed to a position in its topic's range. The positions are then
    range-partitioned into equal shards, so a hot topic spans multiple shards instead of causing skew.
    """
    priority = (
        -np.log(_hash_to_uniform(np.arange(len(corpus_stats.idf)) + 1))
        / corpus_stats.idf.astype(float) ** 2
    )
    ranks = np.argsort(np.argsort(priority, kind="stable")).astype(dtype)

    def get_topics(batch: pa.RecordBatch) -> np.ndarray:
        ids, bounds = from_binary(batch["ids"], dtype)
        return np.minimum.reduceat(ranks.take(ids), bounds[:-1])

    topic_sizes = _sum_by_term(
        tokens,
        lambda batch: np.bincount(get_topics(batch), batch["n_tokens"].to_numpy()),
    )
    topic_starts = np.cumsum(topic_sizes) - topic_sizes
    n_shards = math.ceil(topic_sizes.sum() / shard_tokens)

    def route_to_shards(batch: pa.RecordBatch) -> Columns:
        topics = get_topics(batch)
        positions = (
            topic_starts[topics]
            + _hash_to_uniform(batch["doc_id"].to_numpy()) * topic_sizes[topics]
        )
        return (
            (positions * n_shards // topic_sizes.sum()).astype(np.int64),
            batch["doc_id"],
            batch["ids"],
        )

    return map_batches(
        tokens, route_to_shards, "shard BIGINT, doc_id BIGINT, ids BINARY"
    )


def _hash_to_uniform(values: np.ndarray) -> np.ndarray:
    return ((mix64(values) >> 32) + 0.5) / 2**32


class _BM25Index:
    """Inverted index for one shard, with precomputed BM25 weights in its postings."""

    def __init__(
        self,
        ids: np.ndarray,
        bounds: np.ndarray,
        corpus_stats: _CorpusStatistics,
        query_terms: int,
    ):
        self.n_docs = len(bounds) - 1
        self.query_terms = query_terms
        self.terms, term_freqs, self.doc_bounds = _term_counts(ids, bounds)
        doc_indices = np.repeat(np.arange(self.n_docs), np.diff(self.doc_bounds))
        length_norm = BM25_K1 * (
            1 - BM25_B + BM25_B * np.diff(bounds) / corpus_stats.mean_length
        )
        self.weights = (
            corpus_stats.idf[self.terms]
            * term_freqs
            * (BM25_K1 + 1)
            / (term_freqs + length_norm[doc_indices])
        )

        term_order = np.argsort(self.terms, kind="stable")
        self.posting_docs, self.posting_weights = (
            doc_indices[term_order],
            self.weights[term_order],
        )
        self.list_sizes = np.bincount(self.terms)
        self.list_starts = lengths_to_offsets(self.list_sizes)
        # Deprioritize terms unique to one document in the shard, since they would waste a query slot.
        self.weights[self.list_sizes[self.terms] == 1] = 0

    def scores(self, seed_doc: int) -> np.ndarray:
        """Return every document's BM25 score for the seed document's query."""
        seed_slice = slice(self.doc_bounds[seed_doc], self.doc_bounds[seed_doc + 1])
        query = self.terms[seed_slice][
            np.argsort(self.weights[seed_slice], kind="stable")[-self.query_terms :]
        ]
        postings = concat_ranges(self.list_starts[query], self.list_sizes[query])
        return np.bincount(
            self.posting_docs[postings], self.posting_weights[postings], self.n_docs
        )


def _pack_shard(
    index: _BM25Index, lengths: list[int], copy_nos: np.ndarray, sequence_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (document index, start, length) for each piece in a shard, in packing order."""
    remaining = sequence_length
    for copy_no in range(copy_nos.max() + 1):
        score_mask = np.where(copy_nos == copy_no, 0.0, -np.inf)
        scores = None
        for _ in range(np.count_nonzero(copy_nos == copy_no)):
            doc = int((score_mask if scores is None else scores).argmax())
            score_mask[doc], start, is_seed = -np.inf, 0, scores is None
            while start < lengths[doc]:
                is_seed |= remaining == sequence_length
                size = min(remaining, lengths[doc] - start)
                yield doc, start, size
                start = start + size
                remaining = remaining - size or sequence_length
            if is_seed:
                scores = index.scores(doc) + score_mask
            scores[doc] = -np.inf
