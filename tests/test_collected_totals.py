"""Test that each pass collects only a few aggregates to the driver, regardless of the input partition count."""

import numpy as np
import pytest
from pyspark import RDD
from tabassay.models import adaboost
from tabassay.models.adaboost import fit_adaboost_regressor
from tabassay.models.examples import Examples
from tests.helpers import to_spark


def test_adaboost_uses_few_tasks_and_fit_does_not_depend_on_task_count(
    spark, monkeypatch
):
    values = np.random.default_rng(0).normal(size=(600, 2))
    original_partition_by = RDD.partitionBy
    partition_counts = []
    df = to_spark(
        spark, row_id=np.arange(600), features=values.tolist(), label=values.sum(axis=1)
    )

    def spy_partition_by(rdd, *args):
        partition_counts.append(rdd.getNumPartitions())
        return original_partition_by(rdd, *args)

    monkeypatch.setattr(RDD, "partitionBy", spy_partition_by)
    with Examples(df.repartition(12, "row_id"), 600, ["a", "b"]) as examples:
        single_task_model = fit_adaboost_regressor(examples, n_trees=2)
        assert set(partition_counts) == {1}
        monkeypatch.setattr(adaboost, "MOST_BINS_PER_TASK", 240)
        multi_task_model = fit_adaboost_regressor(examples, n_trees=2)
    assert set(partition_counts) == {1, 5}
    np.testing.assert_equal(single_task_model, multi_task_model)
