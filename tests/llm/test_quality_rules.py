"""Tests for quality rule statistics, checked against a pure Python reference, and for host-level filtering."""

from collections import Counter

import pytest

from tabassay.llm.quality_rules import (
    MOST_PRIOR_STRENGTH,
    fit_beta_prior,
    evaluate_documents,
)
from tests.helpers import to_spark
from tests.llm.corpus import documents, generate_prose, split_words


def expected_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
        not failed,
    )


def test_statistics_match_reference(spark, texts):
    unique_words = [f"w{i}" for i in range(100)]
    half_repeated, over_half_repeated = (
        " ".join(unique_words[:n] + unique_words[:25]) for n in (75, 74)
    )
    texts += [
        half_repeated,
        over_half_repeated,
        " ".join(unique_words[:49]),
        " ".join(unique_words[:50]),
        "a\n \na\n \na \nA",
        "a b c A b c",
    ]
    result_df = evaluate_documents(documents(spark, texts)).orderBy("document.doc_id")
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    assert [tuple(row) for row in result_df.select(columns).collect()] == [
        expected_statistics(text) for text in texts
    ]


def test_drops_passing_documents_of_high_failure_host_but_not_of_small_host(
    spark, generator
):
    counts_by_source = {f"good{i}.example": (19, 1) for i in range(12)} | {
        "https://WWW.Spam.example/page?id=1": (4, 36),
        "tiny.example": (1, 2),
        None: (1, 9),
    }
    rows = [
        (source, generate_prose(generator, 80 if i < n_passing else 5))
        for source, (n_passing, n_failing) in counts_by_source.items()
        for i in range(n_passing + n_failing)
    ]
    sources, texts = zip(*rows)
    passing_rows = (
        evaluate_documents(documents(spark, texts, sources=sources))
        .where("NOT base_failed")
        .collect()
    )
    assert {row.host for row in passing_rows if not row.kept} == {"spam.example"}
    failure_rates = {row.host: row.host_rate for row in passing_rows}
    assert (
        0.05 < failure_rates["good0.example"] < failure_rates["tiny.example"] < 0.5
        and 0.8 < failure_rates["spam.example"] < 0.9
    )
    assert failure_rates[None] is None


def test_beta_prior_recovers_host_failure_rate_distribution(spark, generator):
    doc_counts = generator.integers(1, 80, 20_000)
    prior = fit_beta_prior(
        to_spark(
            spark,
            documents=doc_counts,
            failures=generator.binomial(doc_counts, generator.beta(2, 8, 20_000)),
        )
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.1)
    zero_variance_prior = fit_beta_prior(
        to_spark(spark, documents=[10, 20], failures=[10, 20])
    )
    assert (zero_variance_prior.mean, zero_variance_prior.strength) == (
        1,
        MOST_PRIOR_STRENGTH,
    )


def test_preserves_all_rows_and_passthrough_columns(spark):
    df = documents(
        spark, ["same", "same", None], ids=[1, 1, None], sources=["a", "a", ""]
    )
    assert Counter(
        evaluate_documents(df, df.columns).select("document.*").collect()
    ) == Counter(df.collect())
    assert evaluate_documents(documents(spark, [])).collect() == []
