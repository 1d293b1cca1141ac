"""Tests for collision-counting nearest neighbor search, using brute force as the reference."""

import numpy as np
import pyarrow as pa
import pytest

from tabassay.llm.collision_search import (
    CollisionIndex,
    SearchSettings,
    find_nearest_neighbors,
)
from tests.helpers import pairwise_distances, to_pandas, to_spark

SMALL_SHARD_SETTINGS = SearchSettings(rows_per_shard=700, queries_per_block=8)


def make_embeddings_df(spark, vectors, ids=None):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    return to_spark(
        spark,
        vec_id=ids,
        embedding=pa.array(vectors, pa.list_(pa.float32())),
        id=ids,
        shard=ids,
        score=ids,
    )


@pytest.mark.parametrize("scale", [1e-12, 1, 1e12])
def test_recall_on_random_vectors(spark, generator, scale):
    vectors = (generator.normal(size=(3000, 64)) * scale).astype(np.float32)
    df = make_embeddings_df(spark, list(vectors))
    result = to_pandas(
        find_nearest_neighbors(
            df, df.where("vec_id % 100 = 0"), 10, settings=SMALL_SHARD_SETTINGS
        ),
        "query_id",
        "rank",
    )
    distances = pairwise_distances(vectors[::100].astype(float), vectors.astype(float))
    assert result["rank"].tolist() == list(range(1, 11)) * 30
    np.testing.assert_allclose(
        result["score"],
        distances[result["query_id"] // 100, result["vec_id"]],
        rtol=1e-12,
    )
    assert (result.groupby("query_id")["score"].diff().dropna() >= 0).all()
    ground_truth = np.argsort(distances, axis=1)[:, 1:11]
    assert (
        np.mean(
            [
                np.isin(actual, expected)
                for actual, expected in zip(
                    result["vec_id"].to_numpy().reshape(30, 10), ground_truth
                )
            ]
        )
        >= 0.95
    )


def test_search_verifies_small_fraction_of_vectors(generator):
    vectors = generator.normal(size=(8000, 64))
    index = CollisionIndex(np.arange(8000), vectors)
    assert len(list(index.search(np.arange(20), vectors[:20], 10))) == 20
    assert index.verified < 0.2 * 20 * 8000


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark, generator):
    vectors = generator.normal(size=(1500, 8))
    vectors[::3] = vectors[0]
    df = make_embeddings_df(spark, vectors.tolist())
    result = (
        find_nearest_neighbors(
            df, df.where("vec_id = 6"), 4, settings=SMALL_SHARD_SETTINGS
        )
        .orderBy("rank")
        .collect()
    )
    assert [(row.vec_id, row.score) for row in result] == [
        (0, 0),
        (3, 0),
        (9, 0),
        (12, 0),
    ]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    vectors = [
        [1, 0],
        [4, 4],
        [1e30, 0],
        None,
        [],
        [0, 0],
        [1, None],
        [np.nan, 1],
        [np.inf, 1],
        [1, 0, 0],
        [4, 4],
        [1, 1],
    ]
    df = make_embeddings_df(spark, vectors, ids=[0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 1, None])
    result = find_nearest_neighbors(df, df, 10).orderBy("query_id", "rank").collect()
    assert [(row.query_id, row.vec_id) for row in result] == [
        (0, 1),
        (0, 2),
        (1, 0),
        (1, 2),
        (2, 0),
        (2, 1),
    ]
    assert result[0].score == 5
    assert (
        find_nearest_neighbors(df.limit(0), df, 10).isEmpty()
        and find_nearest_neighbors(df, df.limit(0), 10).isEmpty()
    )
