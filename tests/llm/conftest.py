"""Fixtures for vocabulary files and a small corpus with edge cases."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from tabassay.llm.queries import BYTE_BPE_FILE, get_vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose


@pytest.fixture
def generator() -> np.random.Generator:
    return np.random.default_rng(7)


@pytest.fixture
def texts(generator) -> list[str | None]:
    """Return typical texts of varying length, one very long text, duplicates and edge cases."""
    typical_texts = [
        generate_prose(generator, int(length))
        for length in generator.lognormal(4.5, 1, 60)
    ]
    return [
        *typical_texts,
        generate_prose(generator, 60_000),
        *typical_texts[:3],
        *EDGE_CASE_TEXTS,
    ]


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return get_vocabulary_path(BYTE_BPE_FILE)


@pytest.fixture(scope="session")
def library_ids(tokenizer_file):
    """Return a reference encoder that maps a whole text to token ids using the tokenizers library."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
