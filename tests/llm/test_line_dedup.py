"""Tests for line deduplication and its perfect hash, using in-memory line counts as the reference."""

from collections import Counter

import numpy as np
import pytest

from tabassay.llm.line_dedup import LineIndex, drop_duplicate_lines, build_line_probes
from tabassay.llm.perfect_hash import PerfectHash
from tests.llm.corpus import ascii_lower, documents


def key_of(line: str) -> str:
    return ascii_lower(line.strip(" \t\n\v\f\r"))


@pytest.mark.parametrize("n_keys", [0, 1, 2, 100_000])
def test_perfect_hash_is_minimal_and_compact(generator, n_keys):
    keys = generator.integers(2**64, size=n_keys, dtype=np.uint64)
    perfect_hash = PerfectHash.build(np.append(keys, keys[:5]))
    assert np.array_equal(np.sort(perfect_hash.slots(keys)), np.arange(n_keys))
    assert 8 * len(perfect_hash.bits) <= 3.1 * n_keys + 256


def test_drop_duplicate_lines_matches_reference(spark, texts, many_partitions):
    texts += [f"Hot line\nown {i}\n\n hot LINE\r" for i in range(300)]
    texts += [f"{i}\nexactly ten" for i in range(10)] + [
        f"only nine\n{i} \nonly nine" for i in range(9)
    ]
    texts += (
        ["École"] * 5
        + ["école"] * 5
        + ["all of it"] * 10
        + ["\xa0hot line", "hot line\nkeep\n" * 20_000]
    )
    ids = [None, None, *range(len(texts) - 14), *[7] * 12]
    lines_by_doc = [(text or "").split("\n") for text in texts]
    doc_frequencies = Counter(
        key for lines in lines_by_doc for key in set(map(key_of, lines)) if key
    )
    retained_by_doc = [
        [line for line in lines if doc_frequencies[key_of(line)] < 10]
        for lines in lines_by_doc
    ]
    result_df = drop_duplicate_lines(documents(spark, texts, ids)).select(
        "document.doc_id", "n_lines", "n_dropped", "kept_text"
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        (doc_id, len(lines), len(lines) - len(retained), "\n".join(retained))
        for doc_id, lines, retained in zip(ids, lines_by_doc, retained_by_doc)
    )


def test_filter_on_kept_text_handles_document_with_many_lines(spark):
    unique_lines = [f"line {i}" for i in range(100_000)]
    long_text = "\n".join(
        ["shared", *unique_lines[:500], "shared", "shared", *unique_lines[500:]]
    )
    deduped_df = drop_duplicate_lines(documents(spark, [long_text, *["shared"] * 9]))
    assert deduped_df.where("kept_text != ''").select(
        "n_dropped", "kept_text"
    ).collect() == [(3, "\n".join(unique_lines))]


def test_prebuilt_index_deduplicates_another_corpus(spark):
    index = LineIndex.build(
        build_line_probes(documents(spark, [f"notice {i % 200}" for i in range(600)]))
    )
    assert index.shards.selectExpr("sum(length(counts)) / 2").first()[0] == 200
    new_docs_df = documents(spark, [f"Notice 7\nunseen {i}" for i in range(200)])
    deduped_texts = [
        row.kept_text for row in drop_duplicate_lines(new_docs_df, 3, index).collect()
    ]
    assert sorted(deduped_texts) == sorted(f"unseen {i}" for i in range(200))


def test_handles_empty_input_and_null_texts(spark):
    assert drop_duplicate_lines(documents(spark, [])).collect() == []
    assert [
        row[1:] for row in drop_duplicate_lines(documents(spark, [None] * 12)).collect()
    ] == [(1, 0, "")] * 12
