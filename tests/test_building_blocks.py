"""Test exact statistics, ordering, joins and other core utilities, forcing the code paths for large inputs."""

import operator
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException

from tabassay.functions import joins, statistics
from tabassay.functions.blocks import Blocks
from tabassay.functions.concurrent import try_run_concurrently
from tabassay.functions.frames import collect_bounded
from tabassay.functions.ordered import with_row_ids, with_exclusive_cumsum
from tabassay.functions.sql import literal, quoted
from tests.helpers import to_points, to_pandas, to_spark


@pytest.mark.parametrize(
    "value",
    [
        "it's",
        "back\\slash\\",
        "${env:HOME}",
        "two\nlines",
        "",
        -0.1,
        1e-300,
        -7,
        float("inf"),
    ],
)
def test_sql_literals_round_trip(spark, value):
    assert spark.range(1).selectExpr(literal(value)).first()[0] == value


def test_quoted_escapes_special_characters_in_column_names(spark):
    assert (
        to_spark(spark, **{"a.b `c`": [4]}).selectExpr(quoted("a.b `c`")).first()[0]
        == 4
    )


@pytest.mark.parametrize("bins", [16, statistics.MAX_BINS_PER_RANGE])
def test_quantiles_are_exact(spark, monkeypatch, bins):
    monkeypatch.setattr(statistics, "MAX_BINS_PER_RANGE", bins)
    rng = np.random.default_rng(0)
    columns = {
        "skewed": rng.lognormal(0, 4, 3000),
        "piled": np.where(rng.random(3000) < 0.4, 0.25, rng.random(3000)),
        "adjacent": 1 + np.finfo(float).eps * rng.integers(0, 9, 3000),
        "extreme": np.append(
            rng.normal(size=2996), [1.7e308, -1.7e308, np.nan, np.inf]
        ),
        "constant": np.full(3000, 0.1),
    }
    probabilities = [0, 0.25, 0.5, 0.999, 1]
    df = to_spark(spark, **columns, empty=np.full(3000, np.nan)).repartition(3)
    summaries = statistics.summarize(df, df.columns, probabilities)
    for name, values in columns.items():
        expected = np.quantile(values[np.isfinite(values)], probabilities)
        np.testing.assert_allclose(
            list(summaries[name].quantiles.values()), expected, rtol=1e-14
        )
    assert (summaries["constant"].mean, summaries["constant"].variance) == (0.1, 0)
    assert summaries["empty"] == statistics.Summary(rows=3000)


def test_exclusive_cumsum_carries_across_partitions(spark, many_partitions):
    rng = np.random.default_rng(1)
    input_pdf = pd.DataFrame(
        {
            "key": rng.choice(4, 500, p=[0.1, 0.7, 0.1, 0.1]),
            "at": rng.permutation(500),
            "n": rng.integers(0, 5, 500),
        }
    )
    totals = to_pandas(
        with_exclusive_cumsum(
            spark.createDataFrame(input_pdf), ["key"], ["at"], "n", "before"
        ),
        "at",
    )
    assert (totals["before"] == totals.groupby("key")["n"].cumsum() - totals["n"]).all()
    assert len(totals) == 500


def test_row_ids_do_not_depend_on_partitioning(spark, many_partitions):
    df = spark.range(300).selectExpr(
        "IF(id < 100, 0, id) AS a", "IF(id % 7 = 0, NULL, 'x') AS b"
    )
    first, second = (
        to_pandas(with_row_ids(df.repartition(n), "id"), "id") for n in (1, 5)
    )
    assert first["id"].tolist() == list(range(300))
    pd.testing.assert_frame_equal(first, second)


def test_large_lookup_table_is_not_broadcast(spark, monkeypatch, capsys):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    joined_df = joins.lookup_join(
        spark.range(80), spark.range(50).selectExpr("id", "-id AS v"), ["id"], "left"
    )
    joined_df.explain(extended=True)
    assert "strategy=broadcast" not in capsys.readouterr().out
    assert (
        to_pandas(joined_df)["v"].fillna(1).tolist()
        == [-i for i in range(50)] + [1] * 30
    )


def test_blocks_tree_reduce_handles_empty_partitions(spark, monkeypatch):
    monkeypatch.setattr("tabassay.functions.blocks.FAN_IN", 3)
    blocks = Blocks.of(spark.range(1000, numPartitions=12).where("id < 700"))
    assert blocks.reduce(lambda ids: (len(ids), ids.sum())) == [700, sum(range(700))]
    assert Blocks.of(spark.range(0)).reduce(len) is None


def test_collect_bounded_raises_when_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_bounded(spark.range(4), 3, "things")


def test_concurrent_step_failure_does_not_stop_other_steps(spark):
    outcomes = try_run_concurrently(
        spark, {"bad": lambda: 1 / 0, "good": spark.range(3).count}
    )
    assert outcomes["bad"].error_text.startswith("ZeroDivisionError")
    assert outcomes["good"].value == 3


def test_save_creates_new_version_and_preserves_existing_files(outputs):
    outputs.save_report("report", {"run": 1})
    Path(outputs.path("report/notes")).write_text("kept")
    existing_files = {
        path: path.read_bytes()
        for path in Path(outputs.root).rglob("*")
        if path.is_file()
    }
    outputs.save_report("report", {"run": 2})
    assert outputs.load_report("report") == {"run": 2}
    assert {path: path.read_bytes() for path in existing_files} == existing_files


def test_failed_save_keeps_last_successful_version_current(spark, outputs):
    with pytest.raises(FileNotFoundError):
        outputs.current("numbers")
    Path(outputs.path("numbers/v8")).mkdir(parents=True)
    outputs.save_parquet("numbers", spark.range(3))
    with pytest.raises(PySparkException, match="stopped"):
        outputs.save_parquet(
            "numbers",
            spark.range(8).selectExpr("if(id < 7, id, raise_error('stopped')) AS id"),
        )
    assert outputs.current("numbers") == outputs.path("numbers/v9")
    outputs.save_parquet("numbers", spark.range(5))
    assert spark.read.parquet(outputs.current("numbers")).count() == 5


def test_evicted_blocks_are_recomputed_deterministically(spark):
    with to_points(spark, np.random.default_rng(3).normal(size=(9000, 2))) as points:
        original_ids = points.blocks.reduce(
            lambda ids, *_: ids.tolist(), operator.concat
        )
        points.blocks.release()
        assert (
            points.blocks.reduce(lambda ids, *_: ids.tolist(), operator.concat)
            == original_ids
        )
