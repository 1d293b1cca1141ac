"""Synthetic test data and pure Python reference implementations of the shared text functions."""

import re
import string
from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

WORD_PARTS = (
    ["th", "k", "br", "s", "m", "l"],
    "aeioué",
    ["n", "rt", "d", "sh"],
    ["", "er", "ing"],
)
VOCABULARY = ["".join(parts) for parts in product(*WORD_PARTS)]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\x0b\x0c\r ",
    "one",
    "One",
    "two words",
    "a a a a",
    "ÉCOLE école",
    "no\xa0break wide",
    "x" * 3000,
    "tail \n",
    "\r\nwindows\r\nlines\r\n",
    "nul\0byte",
    "😀 #*$%&|<> 漢字",
    "it's <|endoftext|> we'll  see",
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "document",
    "kept",
    "score",
    "n_words",
    "host",
    "text_hash",
    "block",
    "lines",
    "shard",
    "label",
    "a.b",
]

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_prose(rng: np.random.Generator, n_words: int) -> str:
    weights = 1 / np.arange(3, len(VOCABULARY) + 3)
    words = rng.choice(VOCABULARY, n_words, p=weights / weights.sum())
    separators = rng.choice(
        [" ", ", ", ". ", ".\n"], n_words, p=[0.87, 0.05, 0.06, 0.02]
    )
    text = "".join(
        word + separator for word, separator in zip(words, separators)
    ).rstrip()
    return re.sub(r"(^|\.\s)(\w)", lambda match: match[0].upper(), text)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
    sources: Sequence[str | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame with three partitions and extra columns that collide with internal names."""
    table = pa.table(
        {
            "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            "lang": pa.nulls(len(texts), pa.string()),
            "source": pa.array(sources or [None] * len(texts), pa.string()),
            "n_chars": pa.array(
                [None if text is None else len(text) for text in texts], pa.int64()
            ),
            **{
                name: pa.array(["extra"] * len(texts), pa.string())
                for name in CONFLICTING_COLUMN_NAMES
            },
        }
    )
    return spark.createDataFrame(table).repartition(3)


def generate_labelled_texts(
    rng: np.random.Generator, n_texts: int
) -> tuple[list[str], np.ndarray]:
    """Generate clean texts (label 1) and corrupt about a quarter of them in one of three ways (label 0)."""
    corruptions = [
        lambda text: text.replace(" ", "$$$ "),
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: "| ".join(text.split()),
    ]
    labels = (rng.random(n_texts) > 0.25).astype(np.int32)
    texts = [generate_prose(rng, length) for length in rng.integers(60, 400, n_texts)]
    return [
        text if labels[i] else corruptions[i % 3](text) for i, text in enumerate(texts)
    ], labels
