"""Language-agnostic document statistics for distinguishing prose from low-quality text."""

import string
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offerlens.llm.arrays import from_binary, list_sums, parent_indices
from offerlens.llm.tasks import run_bounds
from offerlens.llm.words import STOP_WORDS, Words, hash_ngrams

_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    b"\n",
    bytes(range(128, 256)),
)
_SENTENCE_TERMINATORS = list(b'.!?"')
_HASH_BITS = 40

N_STATISTICS = len(_BYTE_CLASSES) + 13


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return ``N_STATISTICS`` features per text, all 0 if empty. Ratios are square-rooted to spread small values."""
    data, text_offsets = from_binary(texts)
    byte_counts = np.array(
        [
            np.bincount(text, minlength=256)
            for text in np.split(data, text_offsets[1:-1])
        ]
    )
    n_bytes = np.maximum(np.diff(text_offsets), 1)

    words = Words.of(texts)
    hashes = words.hashes()
    word_to_text = parent_indices(words.bounds)
    lengths = words.ends - words.starts
    line_offsets = np.union1d(
        np.searchsorted(words.starts, np.flatnonzero(words.data == 10)), words.bounds
    )
    line_to_text = word_to_text[line_offsets[:-1]]
    n_words = np.diff(words.bounds)
    n_lines = np.bincount(line_to_text, minlength=len(texts))

    def word_mean(values: np.ndarray) -> np.ndarray:
        return list_sums(values, words.bounds) / np.maximum(n_words, 1)

    ends_sentence = np.isin(words.data[words.ends - 1], _SENTENCE_TERMINATORS)
    n_terminated_lines = np.bincount(
        line_to_text, ends_sentence[line_offsets[1:] - 1], len(texts)
    )
    ratios = [
        *(
            byte_counts[:, list(byte_class)].sum(axis=1) / n_bytes
            for byte_class in _BYTE_CLASSES
        ),
        word_mean(pc.is_in(hashes, _stop_word_hashes()).to_numpy(zero_copy_only=False)),
        word_mean(lengths <= 3),
        word_mean(ends_sentence),
        n_terminated_lines / np.maximum(n_lines, 1),
        *_compute_repetition_ratios(hashes, word_to_text, n_words),
        _compute_repetition_ratios(
            hash_ngrams(hashes, words.bounds, 3), word_to_text, n_words
        )[0],
        _compute_repetition_ratios(
            list_sums(hashes, line_offsets), line_to_text, n_lines
        )[0],
    ]
    mean_length = word_mean(lengths)
    sizes = [
        n_words,
        n_words / np.maximum(n_lines, 1),
        mean_length,
        np.abs(word_mean(lengths**2) - mean_length**2),
    ]
    byte_probs = byte_counts / n_bytes[:, None]
    entropy = -(byte_probs * np.log(np.maximum(byte_probs, 1e-12))).sum(axis=1)
    return np.column_stack([*np.sqrt(ratios), *np.log1p(sizes), entropy])


@cache
def _stop_word_hashes() -> pa.Array:
    return pa.array(Words.of(pa.array(sorted(STOP_WORDS))).hashes())


def _compute_repetition_ratios(
    hashes: np.ndarray, text_indices: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fractions of items that repeat any earlier item and that repeat the most frequent one."""
    keys = np.sort(
        (text_indices.astype(np.uint64) << _HASH_BITS) | (hashes >> (64 - _HASH_BITS))
    )
    run_offsets = run_bounds(keys)
    n_repeats = np.diff(run_offsets) - 1
    run_to_text = text_indices[run_offsets[:-1][n_repeats > 0]]
    n_repeats = n_repeats[n_repeats > 0]
    max_repeats = np.zeros(len(totals), np.int64)
    np.maximum.at(max_repeats, run_to_text, n_repeats)
    return np.bincount(run_to_text, n_repeats, len(totals)) / np.maximum(
        totals, 1
    ), max_repeats / np.maximum(totals, 1)
