"""Text selection, word splitting and hashing. Words are delimited by ASCII whitespace and compared in lowercase."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, xxhash64

from offerlens.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    from_binary,
    list_sums,
    mix64,
    concat_ranges,
)
from offerlens.operators.groups import first_per_key

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
    a about all also an and are as at be been but by can for from had has have he her his i if in into is it its
    more not of on one or our she so than that the their there they this to was we were when which who will with
    would you your
    à au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas
    plus pour que qui sa se ses son sont sur un une vous
    aber als am an auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat ich im
    in ist mit nach nicht noch oder sich sie sind um und von war wie wir wird zu zum zur
    al como con de del el en es esta este ha la las le lo los más no o para pero por que se si sin su sus un una y
""".split())


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` (null as empty). Drop rows with a null id, as results cannot reference them."""
    valid_docs = docs.filter(col("doc_id").isNotNull())
    return valid_docs.select(
        col("doc_id").cast("BIGINT"), coalesce("text", lit("")).alias("text")
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep the full row with the lowest hash per non-null ``doc_id``. Texts are shuffled only if duplicates exist."""
    valid_docs = docs.filter(col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return valid_docs
    packed = valid_docs.select("doc_id", struct("*").alias("row"))
    return first_per_key(
        packed, ["doc_id"], [xxhash64("row.text"), xxhash64(to_json("row"))]
    ).select("row.*")


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. Text ``i`` has the words from ``bounds[i]`` to ``bounds[i + 1]``."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Find the word boundaries in the UTF-8 bytes of the lowercased texts."""
        data, text_offsets = from_binary(pc.utf8_lower(texts))
        in_word = (data != 32) & (data - np.uint8(9) > 4)
        is_mid_word = np.zeros(len(data) + 1, bool)
        is_mid_word[1:-1] = in_word[1:] & in_word[:-1]
        is_mid_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~is_mid_word[:-1])
        ends = np.flatnonzero(in_word & ~is_mid_word[1:]) + 1
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def code_points(
        self, byte_offsets: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Places in ``data`` as code points from the start of the given texts."""
        continuation_bytes = np.flatnonzero(self.data >> 6 == 2)
        text_starts = self.text_bounds - np.searchsorted(
            continuation_bytes, self.text_bounds
        )
        return (
            byte_offsets
            - np.searchsorted(continuation_bytes, byte_offsets)
            - text_starts[text_indices]
        )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each non-empty byte span, reading it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_blocks(offsets: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        n_remaining = n_remaining.astype(np.uint64)
        return mix64(
            (blocks[offsets] << (64 - 8 * np.minimum(n_remaining, 8)))
            + n_remaining * GOLDEN_GAMMA
        )

    hashes = hash_blocks(starts, ends - starts)
    long_spans = np.flatnonzero(ends - starts > 8)
    n_extra = (ends[long_spans] - starts[long_spans] - 1) // 8
    offsets = np.repeat(starts[long_spans], n_extra) + 8 * concat_ranges(
        np.ones_like(n_extra), n_extra
    )
    hashes[long_spans] += list_sums(
        hash_blocks(offsets, np.repeat(ends[long_spans], n_extra) - offsets),
        lengths_to_offsets(n_extra),
    )
    return hashes


def hash_ngrams(word_hashes: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each word, truncating it at the end of its text."""
    ngram_hashes = word_hashes.copy()
    for shift in range(1, n):
        shifted_hashes = np.roll(word_hashes, -shift)
        n_past_end = np.minimum(np.diff(offsets), shift)
        shifted_hashes[concat_ranges(offsets[1:] - n_past_end, n_past_end)] = 0
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += shifted_hashes
    return mix64(ngram_hashes)


def hash_shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ``n``-word shingle hashes (with duplicates) and per-text offsets. Shorter non-empty texts get one hash."""
    words = Words.of(texts)
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - n + 1, np.minimum(n_words, 1))
    return hash_ngrams(words.hashes(), words.bounds, n)[
        concat_ranges(words.bounds[:-1], n_shingles)
    ], lengths_to_offsets(n_shingles)
