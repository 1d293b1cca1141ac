"""A text quality classifier using regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over transformed text features. Its covariance is shrunk towards the pooled
covariance and then towards a diagonal, and is factorised once. Scoring takes two triangular products per document.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from tabassay.functions.frames import aggregate
from tabassay.functions.joins import lookup_join
from tabassay.functions.sql import quoted
from tabassay.llm.batches import (
    id_as_long,
    split_text_batches,
    text_bytes,
    slice_texts_by_bytes,
    text_or_empty,
)
from tabassay.llm.words import SortedKeys, split_words

# Characters are classified by the first byte of their UTF-8 encoding.
CHARACTER_CLASSES = {
    "capital": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "stop": b".,;:?'\"()-",
    "symbol": b"!#$%&*+/<=>@[\\]^_`{|}~",
    "line_break": b"\n",
    "space": b" \t\v\f\r",
    "not_first_byte": bytes(range(0x80, 0xC0)),
}
FEATURE_NAMES = (
    "words",
    "word_length",
    "line_length",
    "capitals",
    "digits",
    "stops",
    "symbols",
    "repeated_words",
    "word_concentration",
    "repeated_triples",
)
# Pseudocounts added to each text's word and character totals, so that short texts don't get extreme ratios.
PADDING_WORDS, PADDING_CHARACTERS = 8, 40
MIN_VARIANCE = 1e-4


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURE_NAMES` per text.

    Lengths are log-transformed and ratios are arcsine square root transformed to make them closer to Gaussian.
    """
    data, sizes = text_bytes(texts)
    histograms = np.array(
        [
            np.bincount(segment, minlength=256)
            for segment in np.split(data, np.cumsum(sizes)[:-1])
        ]
    )
    char_counts = {
        name: histograms[:, list(byte_values)].sum(axis=1)
        for name, byte_values in CHARACTER_CLASSES.items()
    }
    n_chars = (
        sizes
        - char_counts["not_first_byte"]
        - char_counts["space"]
        - char_counts["line_break"]
        + PADDING_CHARACTERS
    )

    words = split_words(texts)
    n_words = words.per_text + PADDING_WORDS
    term_counts = words.repeats(SortedKeys.of(words.hashes))
    lengths = [n_words, n_chars / n_words, n_words / (char_counts["line_break"] + 1)]
    ratios = [
        *(
            char_counts[name] / n_chars
            for name in ("capital", "digit", "stop", "symbol")
        ),
        words.sums(1 - 1 / term_counts) / n_words,
        words.sums(term_counts - 1) / n_words**2,
        words.sums(words.repeats(SortedKeys.of(words.ngrams(3))) > 1) / n_words,
    ]
    return np.column_stack([*np.log(lengths), *np.arcsin(np.sqrt(ratios))])


@dataclass(frozen=True)
class ClassDensity:
    """A Gaussian density weighted by the class prior. `whitener` is the inverse of the covariance's Cholesky factor."""

    mean: np.ndarray
    whitener: np.ndarray
    log_scale: float

    @classmethod
    def of(
        cls, mean: np.ndarray, covariance: np.ndarray, prior: float
    ) -> "ClassDensity":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the prior-weighted log density, up to an additive constant shared by all classes."""
        return (
            self.log_scale
            - np.square((features - self.mean) @ self.whitener.T).sum(axis=1) / 2
        )


@dataclass(frozen=True)
class QualityModel:
    poor: ClassDensity
    good: ClassDensity

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, ridge: float
    ) -> "QualityModel":
        """Fit from each class's Gram matrix of (1, features). An empty class falls back to the pooled Gaussian."""
        counts = moments[:, 0, 0]
        sums = moments[:, 0, 1:]
        products = moments[:, 1:, 1:]
        total = max(counts.sum(), 1)
        global_mean = sums.sum(axis=0) / total
        means = [
            class_sum / count if count else global_mean
            for class_sum, count in zip(sums, counts)
        ]
        scatters = [
            gram - count * np.outer(mean, mean)
            for gram, count, mean in zip(products, counts, means)
        ]
        pooled_cov = sum(scatters) / total
        variances = np.maximum(
            np.diag(products.sum(axis=0)) / total - global_mean**2, MIN_VARIANCE
        )

        def fit_density(label: int) -> ClassDensity:
            class_cov = scatters[label] / counts[label] if counts[label] else pooled_cov
            shrunk_cov = (1 - ridge) * (
                (1 - pooling) * class_cov + pooling * pooled_cov
            ) + ridge * np.diag(variances)
            return ClassDensity.of(
                means[label], shrunk_cov, (counts[label] + 1) / (counts.sum() + 2)
            )

        return cls(fit_density(0), fit_density(1))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        log_odds = self.good.log_density(features) - self.poor.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, text: str = "text") -> Column:
        """Return the probability that each text in the column is good quality. Null texts are scored as empty."""

        @arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            scores = [
                self.probabilities(extract_text_features(texts[span]))
                for span in slice_texts_by_bytes(texts)
            ]
            return pa.array(np.concatenate([np.zeros(0), *scores]))

        return predict_quality(text_or_empty(text))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    pooling: float = 0.75,
    ridge: float = 0.05,
) -> QualityModel:
    """Fit on documents labelled 0 (poor) or 1 (good) in `labels`, joined on `doc_id`. Features use only the text.

    `pooling` is the shrinkage towards the pooled covariance, and `ridge` (above 0) the shrinkage towards the diagonal.
    Null ids and other labels are ignored, an id with both labels is treated as poor, and duplicate documents each
    count. With only one class, every score equals the smoothed prior. With no labels, every score is 0.5.
    """
    raw_labels = labels.select(
        id_as_long(), col(quoted(label)).cast("int").alias("label")
    )
    doc_labels = aggregate(
        raw_labels.where("doc_id IS NOT NULL AND label IN (0, 1)"),
        ["doc_id"],
        label="min(label)",
    )
    examples = lookup_join(
        documents.select(id_as_long(), text_or_empty()), doc_labels, ["doc_id"]
    )
    shape = (2, len(FEATURE_NAMES) + 1, len(FEATURE_NAMES) + 1)

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in split_text_batches(batches):
            design_matrix = np.insert(
                extract_text_features(batch["text"]), 0, 1, axis=1
            )
            for class_label in (0, 1):
                class_rows = design_matrix[batch["label"].to_numpy() == class_label]
                sums[class_label] += class_rows.T @ class_rows
        yield pa.record_batch({"entry": np.arange(sums.size), "value": sums.ravel()})

    moments = np.zeros(shape)
    partial_moments = examples.mapInArrow(
        compute_partial_moments, "entry long, value double"
    )
    for flat_idx, value in aggregate(
        partial_moments, ["entry"], value="sum(value)"
    ).collect():
        moments.flat[flat_idx] = value
    return QualityModel.from_moments(moments, pooling, ridge)
