"""Tests for raw file ingestion and column profiling. All input files, including malformed ones, are synthetic."""

import csv
import io
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from tabassay.operators.roles import infer_roles
from tabassay.queries import ingestion
from tabassay.sources.tables import load_tables, read_csv
from tests.helpers import to_pandas


def to_records(table: pd.DataFrame) -> list[tuple]:
    return [
        tuple(None if pd.isna(value) else value for value in row)
        for row in table.itertuples(index=False)
    ]


def test_load_report_assigns_status_to_every_upload(tables):
    report = tables.run(ingestion.csv_load_report).set_index("upload_id")
    assert report[report["status"] != "loaded"]["status"].to_dict() == {
        5: "failed",
        11: "failed",
        15: "failed",
        17: "failed",
        19: "not_found",
        21: "unsupported",
        31: "failed",
        39: "unsupported",
    }
    assert report[report["is_current"]].index.tolist() == [
        3,
        7,
        9,
        13,
        23,
        25,
        29,
        35,
        37,
    ]
    assert to_records(report.loc[[3, 5, 7, 13, 25], ["n_rows", "n_columns"]]) == [
        (3, 6),
        (None, None),
        (2, 4),
        (0, 6),
        (2, 1),
    ]
    reasons = tables.saved_csv(ingestion.csv_load_report, "skipped_files").set_index(
        "upload_id"
    )["reason"]
    assert reasons[[5, 11, 17]].tolist() == [
        "a quote is never closed",
        "more fields than the header",
        "no header",
    ]


def test_ingest_casts_latest_readable_version_and_is_idempotent(tables):
    tables.run(ingestion.csv_ingest_table)
    assert to_records(
        tables.run(ingestion.csv_ingest_table, "upload_id", "record_no")
    ) == [
        (
            3,
            1,
            1,
            datetime(2023, 1, 1, 9, 51, 9),
            "Dock, 1",
            2.5,
            False,
            'say "hi"\r\n\nagain',
            0,
        ),
        (3, 2, 2, None, None, None, None, None, 0),
        (3, 3, 2, None, None, None, None, None, 0),
        (7, 1, 7, None, None, 1000.0, None, " x ", 0),
        (7, 2, None, None, None, 0.5, None, '5" pipe', 1),
        (9, 1, None, None, None, None, None, None, 4),
        (9, 2, None, None, None, None, None, None, 4),
        (23, 1, None, None, None, None, None, 'long, "text"\n' * 5000, 1),
        (23, 2, None, None, None, None, None, "12\n", 1),
        (23, 3, None, None, None, None, None, None, 0),
    ]


def test_schema_inference_uses_all_values(tables):
    schemas = tables.run(
        ingestion.csv_schema_inference, "upload_id", "column_no"
    ).set_index("upload_id")
    actual = {
        upload: to_records(schemas.loc[[upload], ["inferred_type", "n_missing"]])
        for upload in (3, 7, 13, 25)
    }
    assert actual == {
        3: [
            ("integer", 0),
            ("string", 2),
            ("string", 2),
            ("double", 2),
            ("boolean", 2),
            ("string", 2),
        ],
        7: [("string", 0), ("double", 0), ("double", 0), ("integer", 1)],
        13: [("empty", 0)] * 6,
        25: [("string", 1)],
    }
    assert schemas.loc[7, "column_name"].tolist() == [
        "remark",
        "weight_kg",
        "scan_no",
        "scan_no",
    ]


def test_unreadable_inputs_are_skipped(spark, tmp_path):
    contents = {
        "good.csv": 'n,x,ok,a.b\n1,NA,true,"two\nlines"\n2,2.5,FALSE\n',
        "wide.csv": "a\n1,2\n",
        "empty.csv": "",
        "book.xlsx": "?",
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    (df,) = load_tables(
        spark, [str(tmp_path / name) for name in [*contents, "absent.csv"]]
    ).values()
    assert df.dtypes == [
        ("n", "bigint"),
        ("x", "double"),
        ("ok", "boolean"),
        ("a.b", "string"),
    ]
    assert sorted(map(tuple, df.collect())) == [
        (1, None, True, "two\nlines"),
        (2, 2.5, False, None),
    ]


def test_csv_dates_are_parsed_with_format_matching_all_values(spark, tmp_path):
    (tmp_path / "dates.csv").write_text(
        'us,eu,words,mixed\n1/2/2024 7:30,1/2/2024,"Jan 5, 2024",1/2/2024\n1/13/2024,13/1/2024,NA,soon\n'
    )
    assert tuple(read_csv(spark, str(tmp_path / "dates.csv")).first()) == (
        datetime(2024, 1, 2, 7, 30),
        datetime(2024, 2, 1),
        datetime(2024, 1, 5),
        "1/2/2024",
    )


def test_timestamps_are_inferred_from_first_values_without_timezone_shift(
    spark, tmp_path
):
    timestamps = (
        "2024-03-10T02:30:00Z,2024-03-10 02:30,2024-03-10 02:30:00.123,3/10/2024 2:30"
    )
    lines = [
        "99,junk,2024-02-30 10:00, 2024-03-10 02:30,2024-03-10",
        *(f"{i},{timestamps}" for i in range(20)),
    ]
    (tmp_path / "times.csv").write_text(
        "\n".join(["id,zulu,minutes,millis,us", *lines])
    )
    # 02:30 on this date falls in this time zone's daylight saving time gap.
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = sorted(
            map(tuple, read_csv(spark, str(tmp_path / "times.csv"), "id").collect())
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    expected = datetime(2024, 3, 10, 2, 30)
    assert (rows[0], rows[-1]) == (
        (0, expected, expected, expected.replace(microsecond=123_000), expected),
        (99, *[None] * 4),
    )
    assert [
        dtype for _, dtype in read_csv(spark, str(tmp_path / "times.csv")).dtypes
    ] == ["bigint", *["string"] * 4]


def test_auto_run_setup_profiles_each_merge_choice(tables):
    shipments, accounts, depots = map(tables.read, ingestion.RELATED_TABLES)
    expected = {
        "declined": accounts,
        "named_keys": shipments.merge(accounts, "left", "account_id"),
        "named_pair": accounts.merge(depots, "outer"),
    }
    for choice, profile in (
        tables.run(ingestion.auto_run_setup).set_index("column_name").groupby("choice")
    ):
        table = expected.pop(choice).replace([np.inf, -np.inf], np.nan)
        assert set(profile["n_rows"]) == {len(table)}
        assert profile["missing_count"].to_dict() == table.isna().sum().to_dict()
        assert profile["n_unique"].to_dict() == table.nunique().to_dict()
        saved = tables.saved_report(ingestion.auto_run_setup, f"{choice}/metadata")[
            "target_candidates"
        ]
        assert all(
            set(names) == set(profile.index[profile[f"{task}_candidate"]])
            for task, names in saved.items()
        )
    shared = tables.saved_report(ingestion.auto_run_setup, "declined/inputs")[
        "shared_columns"
    ]
    assert not expected and [pair["columns"] for pair in shared] == [
        ["account_id", "market"],
        [],
        ["depot_id"],
    ]


def test_infers_shipment_column_roles(tables):
    roles = tables.run(ingestion.column_roles).set_index("column_name")
    assert (
        roles["n_unique"].to_dict()
        == tables.read("shipments")
        .replace([np.inf, -np.inf], np.nan)
        .nunique()
        .to_dict()
    )
    assert to_records(
        roles.loc[
            ["insured", "promised_on", "lane", "tariff", "remarks", "charge"]
        ].drop(columns="n_unique")
    ) == [
        ("boolean", False, True, "classification"),
        ("datetime", False, False, "unknown"),
        ("categorical", False, True, "classification"),
        ("categorical", False, True, "classification"),
        ("text", False, False, "unknown"),
        ("numeric", True, False, "regression"),
    ]


def test_role_inference_at_threshold_boundaries(spark):
    df = spark.range(1000).selectExpr(
        "id",
        "id % 20 AS twenty",
        "id % 21 AS more",
        "'t' || id % 50 AS fifty",
        "'t' || id % 51 AS many",
        "IF(id = 20, '2024-02-30', '2024-01-01') AS late_junk",
        "IF(id = 19, '2024-02-30', '2024-01-01') AS early_junk",
        "array(id) AS nested",
    )
    profile = infer_roles(df.repartition(3), "id")
    assert [column.role for column in profile.columns.values()] == [
        "numeric",
        "categorical",
        "numeric",
        "categorical",
        "text",
        "datetime",
        "categorical",
        "unknown",
    ]


def test_metadata_describes_the_merged_table(tables):
    merged = (
        tables.read("shipments")
        .merge(tables.read("accounts"))
        .replace([np.inf, -np.inf], np.nan)
    )
    profile = tables.run(ingestion.metadata_report).set_index("column_name")
    assert profile["unique_count"].to_dict() == merged.nunique().to_dict()
    assert profile["missing_count"].to_dict() == merged.isna().sum().to_dict()
    assert profile["std"].dropna().to_dict() == pytest.approx(
        merged.select_dtypes("number").std().to_dict()
    )
    report = tables.saved_report(ingestion.metadata_report, "metadata")
    assert report["shape"] == {"rows": len(merged), "columns": merged.shape[1]}
    assert (
        list(report["columns"]["lane"]["top_values"].values())
        == merged["lane"].value_counts().head(5).tolist()
    )
    assert next(iter(report["most_missing"])) == "claim_amount"


def test_approximate_profile_is_within_tolerance(tables):
    shipments = tables.read("shipments").replace([np.inf, -np.inf], np.nan)
    profile = tables.run(ingestion.approximate_profile).set_index("column_name")
    assert profile["n"].to_dict() == shipments.count().to_dict()
    assert profile["approx_unique"].to_dict() == pytest.approx(
        shipments.nunique().to_dict(), rel=0.04
    )
    for name, values in shipments.select_dtypes("number").items():
        assert (
            values.quantile(0.248, "lower")
            <= profile.loc[name, "approx_q25"]
            <= values.quantile(0.252, "higher")
        )
