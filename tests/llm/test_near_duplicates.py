"""Tests for near-duplicate grouping, using an all-pairs comparison as the reference."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tabassay.llm import bucket_links
from tabassay.llm.minhash import MinHash
from tabassay.llm.near_duplicates import drop_near_duplicates, find_duplicate_groups
from tabassay.llm.star_components import find_connected_components
from tests.helpers import to_spark
from tests.llm.corpus import ascii_lower, documents, generate_prose, split_words


def extract_shingles(text: str | None, shingle_size: int) -> set:
    words = split_words(ascii_lower(text))
    return (
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size, 0) + 1)
        }
        if words
        else set()
    )


def expected_groups(texts: list, shingle_size: int) -> list[tuple]:
    shingle_sets = [extract_shingles(text, shingle_size) for text in texts]
    labels = np.arange(len(texts))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        n_common = len(left & right)
        if n_common and 100 * n_common >= 80 * (len(left) + len(right) - n_common):
            labels[labels == max(labels[i], labels[j])] = min(labels[i], labels[j])
    return [
        (i, len(shingle_sets[i]), label, i == label)
        for i, label in enumerate(labels.tolist())
    ]


def collect_duplicate_groups(spark, texts: list, **options) -> list[tuple]:
    groups_df = find_duplicate_groups(
        documents(spark, texts), MinHash(shingle_words=4), **options
    )
    return sorted(map(tuple, groups_df.drop("text_hash").collect()))


def apply_random_edits(rng, text: str, n_edits: int) -> str:
    words = text.split()
    for position in rng.choice(len(words), n_edits, replace=False):
        words[position] = f"edit{rng.integers(10**9)}"
    return " ".join(words)


def test_groups_match_all_pairs_comparison(spark, generator, texts, many_partitions):
    base_text = generate_prose(generator, 150)
    shared_prefix = generate_prose(generator, 100)
    words = [f"w{i}" for i in range(600)]
    texts += [
        apply_random_edits(generator, base_text, n_edits)
        for n_edits in generator.integers(1, 8, 150)
    ]
    texts += [
        f"{shared_prefix} {generate_prose(generator, length)}"
        for length in generator.integers(3, 60, 60)
    ]
    # Add a chain where only adjacent texts match, a pair exactly at the Jaccard threshold, and a pair just below it.
    texts += [" ".join(words[start : start + 100]) for start in range(0, 200, 10)]
    texts += [
        " ".join(words[400:413]),
        " ".join(words[400:411]),
        " ".join(words[500:532]),
        " ".join(words[500:526]),
    ]
    texts += [texts[0].upper(), *[texts[1]] * 100]
    texts = [texts[i] for i in generator.permutation(len(texts))]
    assert collect_duplicate_groups(
        spark, texts, shingles_per_block=10_000
    ) == expected_groups(texts, 4)


def test_resolves_large_near_duplicate_group_without_tiled_comparison(
    spark, generator, monkeypatch
):
    base_text = generate_prose(generator, 150)
    shared_prefix = generate_prose(generator, 100)
    texts = [
        apply_random_edits(generator, base_text, n_edits)
        for n_edits in generator.integers(1, 10, 400)
    ] + [base_text]
    texts += [f"{shared_prefix} {generate_prose(generator, 50)}" for _ in range(100)]
    unresolved_star_counts = []
    original_fn = bucket_links._links_across_stars

    def spy(df, *args):
        unresolved_star_counts.append(df.select("star").distinct().count())
        return original_fn(df, *args)

    monkeypatch.setattr(bucket_links, "_links_across_stars", spy)
    assert collect_duplicate_groups(spark, texts) == expected_groups(texts, 4)
    assert unresolved_star_counts[0] <= 5


def test_minhash_jaccard_estimate_is_unbiased_with_expected_variance():
    minhash = MinHash(shingle_words=1)
    texts = [
        " ".join(f"{pair}-{i}" for i in range(start, start + 90))
        for pair in range(2000)
        for start in (0, 10)
    ]
    signatures = minhash.signatures(*minhash.shingle_sets(pa.array(texts)))
    matches = signatures[0::2] == signatures[1::2]
    assert matches.mean() == pytest.approx(0.8, abs=0.003)
    assert matches.mean(axis=1).var() == pytest.approx(
        0.16 / minhash.n_hashes, rel=0.15
    )
    assert matches.reshape(-1, minhash.rows_per_band).all(
        axis=1
    ).mean() == pytest.approx(0.8**5, abs=0.01)


def test_finds_connected_components_of_chains_and_hubs(spark, generator):
    chain = generator.permutation(60).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((5000, spoke) for spoke in range(1000, 1300)),
        (-3, 70),
        (70, -3),
        (80, 80),
    ]
    components = dict(
        find_connected_components(
            to_spark(spark, a=[a for a, _ in edges], b=[b for _, b in edges])
        ).collect()
    )
    assert components == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(1001, 1300), 5000], 1000
    ) | {70: -3}


def test_drop_near_duplicates_keeps_one_unmodified_row_per_group(spark, generator):
    text = generate_prose(generator, 200)
    df = documents(
        spark,
        [text, text, f"{text} more", text, None, "", "other"],
        ids=[5, 5, 9, None, 1, 2, 3],
    )
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns and set(deduped_df.collect()) <= set(
        df.collect()
    )
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [5, None, 1, 2, 3]
    )
