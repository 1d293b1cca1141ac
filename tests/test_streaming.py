"""Tests that streaming queries match batch results regardless of arrival order and resume after a restart."""

from datetime import date

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tabassay.queries import streams
from tabassay.queries.inputs import SHIPMENT_FEATURES
from tabassay.streaming import sinks
from tests.helpers import (
    Tables,
    assert_same_rows,
    drop_incomplete_rows,
    is_held_out,
    fit_ridge,
)


@pytest.fixture
def inbox(tables, tmp_path) -> Tables:
    """Return an empty streaming source directory for `write_input_batch` to populate."""
    return Tables(tables.spark, tmp_path / "inbox", tables.output_dir)


def write_input_batch(tables: Tables, inbox: Tables, name: str, row_indices) -> None:
    """Sort a sample table by its first column and write the rows at `row_indices` to a new Parquet file in `inbox`."""
    table_dir = inbox.folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pq.read_table(tables.folder / f"{name}.parquet")
    batch = table.sort_by(table.column_names[0]).take(
        np.arange(len(table))[row_indices]
    )
    pq.write_table(batch, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


def test_upsert_keeps_latest_readable_file_regardless_of_arrival_order(tables, inbox):
    write_input_batch(tables, inbox, "uploads", [13, 17])
    assert inbox.run(streams.stream_csv_upsert)["station"].tolist() == ["Old"] * 3
    write_input_batch(tables, inbox, "uploads", [0, 14, 15, 16, 18, 19])
    current = inbox.run(streams.stream_csv_upsert, "file_name", "record_no")
    assert current.astype(object).where(current.notna(), None).values.tolist() == [
        ["fuel_a.csv", 1, 29, "V1", None, "New", None, None],
        ["fuel_c.csv", 1, 37, "V5", date(2024, 2, 29), None, None, -5],
        ["fuel_c.csv", 2, 37, None, None, None, None, None],
    ]
    assert sorted(
        inbox.saved_csv(streams.stream_csv_upsert, "skipped_files")["upload_id"]
    ) == [31, 39]


def test_batch_replayed_after_failure_is_counted_exactly_once(
    tables, inbox, monkeypatch
):
    write_input_batch(tables, inbox, "meter_readings", slice(0, None, 2))
    inbox.run(streams.stream_resample)
    write_input_batch(tables, inbox, "meter_readings", slice(1, None, 2))
    original_append = sinks.ChangeLog.append
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            sinks.ChangeLog, "append", lambda *args: original_append(*args) or 1 / 0
        )
        inbox.run(streams.stream_resample)

    readings = drop_incomplete_rows(tables.read("meter_readings"), ["kwh"]).dropna(
        subset="read_at"
    )
    daily_kwh = readings.groupby(
        ["meter_id", readings["read_at"].dt.date.rename("read_on")]
    )["kwh"]
    assert_same_rows(
        inbox.run(streams.stream_resample),
        daily_kwh.agg(n_readings="size", mean_kwh="mean").reset_index(),
    )


def test_rows_are_scored_once_with_parameters_fitted_on_first_run(tables, inbox):
    write_input_batch(tables, inbox, "shipments", slice(900))
    inbox.run(streams.stream_clean_and_score)
    write_input_batch(tables, inbox, "shipments", slice(900, None))
    scored = inbox.run(streams.stream_clean_and_score)

    shipments = tables.read("shipments").replace([np.inf, -np.inf], np.nan)
    is_train = (
        (shipments.index < 900)
        & ~is_held_out(shipments["shipment_id"])
        & shipments["charge"].notna()
    )
    raw = shipments[SHIPMENT_FEATURES]
    imputed = raw.fillna(raw[is_train].mean())
    q1 = imputed[is_train].quantile(0.25)
    q3 = imputed[is_train].quantile(0.75)
    clipped = imputed.clip(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1), axis=1)
    x = (
        (clipped - clipped[is_train].mean()) / clipped[is_train].std(ddof=0)
    ).to_numpy()
    coefs, intercept = fit_ridge(
        x[is_train], shipments["charge"][is_train].to_numpy(), 1
    )
    expected = [
        raw.isna().sum(axis=1),
        ((clipped - imputed).abs() > 1e-9).sum(axis=1),
        x @ coefs + intercept,
    ]
    np.testing.assert_allclose(
        scored[["n_filled", "n_clipped", "prediction"]].T, expected
    )


def test_no_alerts_without_baseline_profile(tables, inbox):
    write_input_batch(tables, inbox, "engine_checks", slice(-200, None))
    assert inbox.run(streams.stream_anomaly_flags).empty


def test_alerts_reuse_baseline_profile_after_restart(tables, inbox):
    write_input_batch(tables, inbox, "engine_checks", slice(None))
    alerts = inbox.run(streams.stream_anomaly_flags)
    write_input_batch(
        tables,
        inbox,
        "engine_checks",
        np.isin(tables.read("engine_checks")["check_id"], alerts["check_id"]),
    )
    assert_same_rows(
        inbox.run(streams.stream_anomaly_flags), pd.concat([alerts, alerts])
    )


def test_small_batch_writes_small_delta_and_compaction_preserves_rows(
    spark, outputs, monkeypatch
):
    def make_batch(n_keys: int):
        return spark.range(n_keys, numPartitions=1).selectExpr(
            "xxhash64(id) AS key", "1L AS n"
        )

    monkeypatch.setattr(sinks, "LEAST_BATCHES_TO_COMPACT", 2)
    changelog = sinks.ChangeLog(
        outputs,
        make_batch(0).schema,
        lambda df: df.groupBy("key").sum("n").toDF("key", "n"),
    )
    for batch_id, n_keys in [(0, 20_000), (1, 5), (1, 5), (2, 5), (3, 5)]:
        changelog.append(make_batch(n_keys), batch_id)
    assert outputs.folder("snapshots").subfolders() == ["1"]
    assert outputs.stored_bytes("changes/3") < outputs.stored_bytes("snapshots/1") / 50
    assert dict(changelog.read().groupBy("n").count().collect()) == {4: 5, 1: 19_995}


def test_uncommitted_batch_is_ignored_and_rewritten_on_retry(spark, outputs):
    changelog = sinks.ChangeLog(outputs, spark.range(0).schema, lambda df: df)
    changelog.append(spark.range(2), 0)
    writer_without_marker = spark.range(2, 3).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer_without_marker.parquet(outputs.path("changes/1/v1"))
    assert changelog.read().count() == 2
    changelog.append(spark.range(2, 5), 1)
    assert sorted(row.id for row in changelog.read().collect()) == [0, 1, 2, 3, 4]
