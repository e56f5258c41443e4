"""Tests for word hashing, tokenization and batching against reference implementations."""

import re
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from offerlens.llm import tasks, tokens
from offerlens.llm.arrays import parent_indices
from offerlens.llm.tokens import Vocabulary
from offerlens.llm.words import WORD_PATTERN, Words

TEXT_FRAGMENTS = [
    " ",
    "\n",
    "\t",
    " ",
    "\x1c",
    "the",
    "The",
    "ÉTÉ",
    "ß",
    "İ",
    "ΟΔΟΣ",
    "J̌",
    "é",
    "́",
    "語",
    "😀",
    "'s",
    "'",
    ".",
    "!!",
    "-",
    "12",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "abcdefgh",
    "\0",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
    min_size=1,
    max_size=5,
)


@given(TEXTS)
@settings(deadline=None)
def test_word_code_point_offsets_match_regex_spans(texts):
    words = Words.of(pa.array(["sliced off", *texts])[1:])
    text_indices = parent_indices(words.bounds)
    spans = zip(
        text_indices,
        words.code_points(words.starts, text_indices),
        words.code_points(words.ends, text_indices),
    )
    assert list(spans) == [
        (i, *word.span())
        for i, text in enumerate(texts)
        for word in re.finditer(WORD_PATTERN, text)
    ]


def test_word_hashes_are_distinct_and_case_insensitive():
    distinct_words = [
        "a",
        "a\0",
        "\0a",
        "ab",
        "ba",
        "abcdefgh",
        "abcdefghi",
        "abcdefghj",
        "x" * 5000,
        "x" * 4999 + "y",
    ]
    hashes = (
        Words.of(
            pa.array([" ".join(distinct_words), "\n".join(distinct_words).upper()])
        )
        .hashes()
        .reshape(2, -1)
    )
    assert len(set(hashes[0])) == len(distinct_words) and (hashes[0] == hashes[1]).all()


@pytest.mark.parametrize(
    "name, by_words", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_reference_tokenizer_when_cache_is_full(
    vocabulary, monkeypatch, name, by_words
):
    monkeypatch.setattr(tokens, "CACHED_PIECES", 150)
    loaded_vocab = Vocabulary.load(name, vocabulary.end_id)
    encoder = tokens._Encoder(loaded_vocab.definition, loaded_vocab.dtype)
    tokenizer = Tokenizer.from_str(loaded_vocab.definition)
    assert encoder.by_words == by_words

    @given(TEXTS | st.lists(st.text(), min_size=1))
    @settings(deadline=None, max_examples=300)
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array(["sliced off", *texts])[1:])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_matches_tokenizer()


@given(st.lists(st.integers(0, 4), min_size=1).map(sorted), st.integers(1, 4))
def test_aligned_batches_never_split_a_group(keys, batch_size):
    rows = pa.record_batch({"key": keys})
    batches = tasks._align_batches_to_groups(
        [rows[start : start + batch_size] for start in range(0, len(keys), batch_size)],
        ["key"],
    )
    groups = [
        list(group)
        for batch in batches
        for _, group in groupby(batch["key"].to_pylist())
    ]
    assert groups == [list(group) for _, group in groupby(keys)]
