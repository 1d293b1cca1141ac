"""Tests for the interpolated n-gram model, using in-memory counts as the reference."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tabassay.llm.language_model import (
    BUCKETS_PER_ORDER,
    fit_language_model,
    fit_mixture_weights,
)
from tests.helpers import to_pandas
from tests.llm.corpus import ascii_lower, documents, split_words

START, END = 0, 1


def extract_trigrams(text: str | None) -> list[tuple]:
    tokens = [START, START, *split_words(ascii_lower(text)), END]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def count_ngrams(texts: list) -> tuple[Counter, Counter]:
    ngrams = [
        trigram[start:]
        for text in texts
        for trigram in extract_trigrams(text)
        for start in range(3)
    ]
    return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)


def compute_estimates_and_bucket(
    trigram: tuple, ngram_counts: Counter, context_counts: Counter
) -> tuple[list[float], int]:
    suffixes = [
        trigram[start:] for start in (2, 1, 0) if context_counts[trigram[start:-1]]
    ]
    bucket = (
        len(suffixes) * BUCKETS_PER_ORDER
        + context_counts[suffixes[-1][:-1]].bit_length()
        - 1
    )
    return [
        ngram_counts[ngram] / context_counts[ngram[:-1]] for ngram in suffixes
    ], bucket


def generate_markov_texts(rng, n_texts: int) -> list[str]:
    """Generate texts from a Markov chain, so each word is largely predictable from the previous one."""
    steps = rng.choice([1, 2, 7, 19], size=(n_texts, 80), p=[0.7, 0.2, 0.05, 0.05])
    steps[:, 0] = rng.integers(200, size=n_texts)
    return [
        " ".join(f"w{state}" for state in row) for row in steps.cumsum(axis=1) % 200
    ]


@pytest.mark.parametrize("fan_out_bits", [10, 2])
def test_scores_match_reference_regardless_of_fan_out(spark, texts, fan_out_bits):
    model = fit_language_model(
        documents(spark, texts),
        col("doc_id") % 7 == 2,
        block_bytes=3000,
        fan_out_bits=fan_out_bits,
    )
    assert model.counted.count() > 16
    np.testing.assert_allclose(model.weights.sum(axis=1), 1)
    ngram_counts, context_counts = count_ngrams(
        [text for i, text in enumerate(texts) if i % 7 != 2]
    )
    n_tokens = context_counts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)

    def compute_probability(trigram: tuple) -> float:
        estimates, bucket = compute_estimates_and_bucket(
            trigram, ngram_counts, context_counts
        )
        return sum(
            weight * estimate
            for weight, estimate in zip(
                model.weights[bucket], [1 / (vocab_size + 1), *estimates]
            )
        )

    for row in model.scores().collect():
        trigrams = extract_trigrams(texts[row.doc_id])
        counts = [ngram_counts[trigram[2:]] for trigram in trigrams]
        assert row[1:5] == (
            row.doc_id % 7 == 2,
            len(trigrams),
            sum(map(bool, counts)),
            n_tokens,
        )
        assert row.base_score == pytest.approx(
            sum(
                math.log10((count + 1) / (n_tokens + vocab_size + 1))
                for count in counts
            ),
            rel=1e-9,
        )
        assert row.score == pytest.approx(
            sum(math.log10(compute_probability(trigram)) for trigram in trigrams),
            rel=1e-9,
        )
    assert model.scores().count() == len(texts)

    vocabulary = [ngram[0] for ngram in ngram_counts if len(ngram) == 1] + ["unknown"]
    for context in [
        (START, START),
        extract_trigrams(texts[0])[5][:2],
        ("unknown", "than"),
        ("than", "unknown"),
    ]:
        assert sum(
            compute_probability((*context, token)) for token in vocabulary
        ) == pytest.approx(1)


def test_weights_maximize_leave_one_document_out_likelihood(spark, generator):
    texts = generate_markov_texts(generator, 70)
    model = fit_language_model(documents(spark, texts), col("doc_id") >= 60)
    ngram_counts, context_counts = count_ngrams(texts[:60])
    estimates_by_bucket = {}
    for text in texts[:60]:
        doc_ngram_counts, doc_context_counts = count_ngrams([text])
        remaining_counts = (
            ngram_counts - doc_ngram_counts,
            context_counts - doc_context_counts,
        )
        for estimates, bucket in (
            compute_estimates_and_bucket(trigram, *remaining_counts)
            for trigram in extract_trigrams(text)
        ):
            estimates_by_bucket.setdefault(bucket, []).append(
                [model.size.uniform, *estimates]
            )
    for bucket, rows in estimates_by_bucket.items():
        exact_weights = fit_mixture_weights(np.array(rows), np.ones(len(rows)))
        assert (
            np.log(rows @ model.weights[bucket, : len(exact_weights)]).mean()
            > np.log(rows @ exact_weights).mean() - 0.01
        )

    held_out = to_pandas(model.scores().where("held_out"))
    assert (held_out["score"] > held_out["base_score"] / 2).all()


def test_expectation_maximization_recovers_known_weights(generator):
    components = generator.dirichlet(np.ones(30), 3).T
    np.testing.assert_allclose(
        fit_mixture_weights(components, 1e7 * components @ [0.2, 0.5, 0.3]),
        [0.2, 0.5, 0.3],
        atol=1e-3,
    )


def test_handles_duplicate_rows_empty_training_set_and_empty_input(spark):
    df = documents(spark, ["a b", "a b", None], ids=[1, 1, None])
    scores = fit_language_model(df, col("doc_id") > 5, order=2).scores().collect()
    assert Counter(row[:5] for row in scores) == {
        (1, False, 3, 3, 7): 2,
        (None, False, 1, 1, 7): 1,
    }
    untrained_scores = fit_language_model(df, lit(True), order=2).scores().collect()
    assert [row[3:] for row in untrained_scores] == [(0, 0, 0.0, 0.0)] * 3
    assert fit_language_model(df.limit(0), lit(False)).scores().collect() == []
