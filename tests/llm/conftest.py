"""Fixtures for the corpus operators. TOKENIZER_DIR must point to the directory containing the vocabulary files."""

import os

import pytest
from tokenizers import Tokenizer

from offerlens.llm.queries import END_ID, TOKENIZER_FILE
from offerlens.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return Vocabulary.load(TOKENIZER_FILE, END_ID)


@pytest.fixture(scope="session")
def ids_of(vocabulary):
    """Return a function that encodes a document directly with the tokenizer and appends ``END_ID``."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]
