"""Encodes texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from offerlens.llm.arrays import lengths_to_offsets, from_binary, to_binary
from offerlens.llm.tasks import Columns, map_batches
from offerlens.llm.words import select_texts

TEXT_BATCH_BYTES = 12 << 20
CACHED_PIECES = 1_000_000

_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x41, 0x7B), *range(0xC0, 0x100)]))
)
_PUNCTUATION = '!"#$%&()*,-.:;?'
_PROBE_TEXT = (
    f"Plain  words,\tÉté\nGRÜSSE!! it's (x) 12.5% {_LETTERS} Tail{_PUNCTUATION} "
)
_PROBE_TEXT += " ".join(_LETTERS + _PUNCTUATION)

# Byte-level vocabularies map the unprintable bytes, in order, to code points starting at U+0100.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte <= 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_CODEPOINT = {
    byte: 0x100 + index for index, byte in enumerate(_UNPRINTABLE_BYTES)
}


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition, its end-of-document token id, and the smallest dtype that fits all ids."""

    definition: str
    end_id: int
    dtype: np.dtype

    @classmethod
    def load(cls, name: str, end_id: int, folder: str | None = None) -> "Vocabulary":
        """Load a tokenizer JSON file from ``folder`` (default: TOKENIZER_DIR). Executors do not need the file."""
        definition = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
            encoding="utf-8"
        )
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(definition, end_id, np.dtype("<u2" if max_id < 1 << 16 else "<u4"))


def tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and binary token ``ids`` (including ``end_id``) for rows with a non-null id."""
    definition_broadcast = docs.sparkSession.sparkContext.broadcast(
        vocabulary.definition
    )
    end_id = vocabulary.end_id
    dtype = vocabulary.dtype

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = _get_worker_encoder(definition_broadcast.value, dtype).encode(
            batch["text"]
        )
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        return batch["doc_id"], np.diff(offsets), to_binary(ids, offsets)

    return map_batches(
        select_texts(docs),
        encode_batch,
        "doc_id BIGINT, n_tokens BIGINT, ids BINARY",
        TEXT_BATCH_BYTES,
    )


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str, dtype: np.dtype) -> "_Encoder":
    return _Encoder(definition, dtype)


class _Encoder:
    """Produces the same ids as the tokenizer, but caches them per word to avoid re-encoding repeated words.

    This is valid for tokenizers that ignore case and whitespace and split punctuation from words. A probe text
    checks for that behavior; other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str, dtype: np.dtype):
        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = dtype
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.pieces = pa.array([], pa.string())
        self.piece_ids = pa.array([], pa.large_binary())
        self.by_words = self._encode_words(pa.array([_PROBE_TEXT]))[
            0
        ].tolist() == self._text_ids(_PROBE_TEXT)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self.by_words:
            return self._encode_words(texts.cast(pa.string()))
        return from_binary(
            self._packed(map(self._text_ids, texts.to_pylist())), self.dtype
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts)
        occurrences = word_lists.values.dictionary_encode()
        words = occurrences.dictionary
        stems = pc.utf8_rtrim(words, _PUNCTUATION)
        suffixes = pc.utf8_ltrim(words, _LETTERS)
        is_splittable = pc.equal(
            pc.add(pc.binary_length(stems), pc.binary_length(suffixes)),
            pc.binary_length(words),
        )
        pieces = [
            pc.if_else(is_splittable, pc.utf8_lower(stems), words),
            pc.if_else(is_splittable, suffixes, ""),
        ]
        piece_ids = self._look_up(pa.concat_arrays(pieces))
        separator = pa.scalar(b"", pa.large_binary())
        word_ids = pc.binary_join_element_wise(
            piece_ids[: len(words)], piece_ids[len(words) :], separator
        )
        ids, word_offsets = from_binary(word_ids.take(occurrences.indices), self.dtype)
        return ids, word_offsets[word_lists.offsets.to_numpy()]

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids. The cache keeps the first pieces seen, which include the frequent ones."""
        requested = pieces.dictionary_encode()
        request_indices = (
            pc.index_in(self.pieces, requested.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(requested.dictionary), -1)
        cache_indices[request_indices[request_indices >= 0]] = np.flatnonzero(
            request_indices >= 0
        )
        misses = requested.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.pieces) + np.arange(len(misses))

        is_alphabetic = pc.equal(pc.utf8_ltrim(misses, _LETTERS), "").to_numpy(
            zero_copy_only=False
        )
        new_ids = (
            self._stem_ids(piece) if is_stem else self._text_ids(piece)
            for piece, is_stem in zip(
                misses.to_numpy(zero_copy_only=False), is_alphabetic
            )
        )
        piece_ids = pa.concat_arrays([self.piece_ids, self._packed(new_ids)])
        self.pieces, self.piece_ids = (
            pa.concat_arrays([self.pieces, misses])[:CACHED_PIECES],
            piece_ids[:CACHED_PIECES],
        )
        return piece_ids.take(cache_indices[requested.indices.to_numpy()])

    def _text_ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _stem_ids(self, stem: str) -> list[int]:
        """Encode a stem directly with the model, as lowercase letters need no normalization or pre-tokenization."""
        byte_level_stem = (
            stem
            if stem.isascii()
            else stem.encode().decode("latin-1").translate(_BYTE_TO_CODEPOINT)
        )
        return [token.id for token in self.model.tokenize(byte_level_stem)]

    def _packed(self, id_lists) -> pa.Array:
        id_lists = list(map(tuple, id_lists))
        ids = np.fromiter(chain.from_iterable(id_lists), self.dtype)
        return to_binary(
            ids, lengths_to_offsets(np.fromiter(map(len, id_lists), np.int64))
        )
