"""Tests that check token ids against the tokenizers library and wavelet matrix shards against NumPy arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tabassay.llm.batches import text_bytes
from tabassay.llm.bit_vector import BitVector, pack_bits
from tabassay.llm.byte_bpe import TextEncoder
from tabassay.llm.chunk_memo import ChunkCache
from tabassay.llm.queries import get_vocabulary_path
from tabassay.llm.token_shards import TokenShards, write_token_shards
from tabassay.llm.wavelet_matrix import WaveletMatrix
from tests.llm.corpus import documents

EDGE_CASE_FRAGMENTS = [
    *"aZé×漢1.,'\0\x1c\x7f \t\n\r\x85\xa0 　́😀",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder(tokenizer_file) -> TextEncoder:
    with open(tokenizer_file, "rb") as file:
        return TextEncoder(file.read())


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
        | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_chunked_encoding_matches_whole_text_encoding(encoder, library_ids, batch):
    ids, lengths = encoder.encode(pa.array(batch), end_id=3)
    assert [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(lengths)[:-1])
    ] == [library_ids(text) + [3] for text in batch]


def test_other_tokenizer_types_fall_back_to_whole_text_encoding():
    tokenizer = Tokenizer.from_file(get_vocabulary_path("word_bpe_49k.json"))
    ids, _ = TextEncoder(tokenizer.to_str().encode()).encode(
        pa.array(["Some  Words, here"]), end_id=0
    )
    assert ids.tolist() == tokenizer.encode(
        "Some  Words, here", add_special_tokens=False
    ).ids + [0]


def test_full_cache_resets_without_changing_results():
    cache = ChunkCache(text_bytes, max_chunks=2)
    for text in ["a b c d", "d c e", "a a a"]:
        data, sizes = text_bytes(pa.array([text]))
        assert (
            bytes(cache.encode(data, sizes, data == ord(" "))[0].tolist())
            == text.encode()
        )


@pytest.mark.parametrize("length", [0, 1, 64, 511, 512, 513, 70_000])
@pytest.mark.parametrize("density", [0, 0.002, 0.5, 1])
def test_bit_vector_rank_and_select(generator, length, density):
    bits = generator.random(length) < density
    vector = BitVector(pack_bits(bits))
    assert np.array_equal(vector.get(np.arange(length)), bits)
    assert np.array_equal(
        vector.rank(np.arange(length + 1)), np.append(0, np.cumsum(bits))
    )
    for bit in (False, True):
        assert np.array_equal(
            vector.select(bit, np.arange(np.sum(bits == bit))),
            np.flatnonzero(bits == bit),
        )


@pytest.mark.parametrize(
    ("length", "limit"), [(0, 5), (1, 1), (999, 2), (70_001, 50_257), (3000, 2**32)]
)
def test_wavelet_matrix_queries_match_numpy(generator, length, limit):
    ids = (generator.random(length) ** 4 * limit).astype(np.uint32)
    matrix = WaveletMatrix.build(ids)
    assert np.array_equal(matrix.to_array(), ids) and np.array_equal(
        matrix.access(np.arange(length)), ids
    )
    for token_id in [*ids[:5].tolist(), 0, limit - 1, limit + 7, -1]:
        assert np.array_equal(
            matrix.occurrences(token_id), np.flatnonzero(ids == token_id)
        )
        assert matrix.count(token_id, length // 3, length // 2) == np.sum(
            ids[length // 3 : length // 2] == token_id
        )


def test_shards_round_trip_and_support_token_counts_and_lookups(
    spark, generator, texts, tokenizer_file, library_ids, tmp_path, many_partitions
):
    ids = [None, 4, 4, *(generator.permutation(len(texts) - 3) * 10 - 55).tolist()]
    path = str(tmp_path / "shards")
    write_token_shards(
        documents(spark, texts, ids),
        path,
        tokenizer_file,
        end_id=0,
        tokens_per_shard=1000,
    )
    files = list((tmp_path / "shards").glob("part-*.zstd.parquet"))
    assert len(files) > 8 and all(
        pq.read_metadata(file).num_rows == 1 for file in files
    )

    rows = sorted(
        zip(ids, texts), key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    expected = [library_ids(text) + [0] for _, text in rows]
    stream = np.concatenate(expected)
    starts = np.cumsum([0, *map(len, expected)]).tolist()
    shards = TokenShards(spark, path)
    actual = [
        (*row[:3], np.frombuffer(row.ids, "<u4").tolist())
        for row in shards.documents().orderBy("start").collect()
    ]
    assert actual == [
        (doc_id, start, len(token_ids), token_ids)
        for (doc_id, _), start, token_ids in zip(rows, starts, expected)
    ]

    positions = [0, 77, len(stream) // 2, len(stream) - 1]
    assert dict(shards.tokens_at([*positions, 77, -1, len(stream)]).collect()) == {
        position: stream[position] for position in positions
    }
    assert dict(shards.counts([0, 13, 49_999]).collect()) == {
        token: np.sum(stream == token) for token in (0, 13, 49_999)
    }
    assert sorted(map(tuple, shards.occurrences(13).collect())) == [
        (start + offset, doc_id, offset)
        for doc_id, start, _, token_ids in actual
        for offset, token in enumerate(token_ids)
        if token == 13
    ]


def test_empty_corpus_round_trips_and_existing_output_is_not_overwritten(
    spark, tokenizer_file, tmp_path
):
    path = str(tmp_path / "shards")
    shards = write_token_shards(documents(spark, []), path, tokenizer_file, end_id=0)
    assert (
        shards.n_tokens == 0
        and shards.documents().isEmpty()
        and shards.tokens_at([0]).isEmpty()
    )
    with pytest.raises(AnalysisException):
        write_token_shards(documents(spark, ["text"]), path, tokenizer_file, end_id=0)
