"""Small sample tables in the carrier's schema. All test data is synthetic, including the malformed files.

The tables deliberately cover edge cases: null, NaN and infinity, many duplicate rows, skewed keys that hold a third
of a table, shuffled non-contiguous ids, constant columns, and text that differs only in case, spacing or Unicode form.
"""

from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

ENSEMBLE_MEMBERS = [
    "random_forest",
    "gradient_boosting",
    "extra_trees",
    "knn_5",
    "decision_tree",
]
START_TIME = datetime(2023, 1, 1)


def write_samples(output_dir: Path) -> Path:
    generators = (
        shipments,
        accounts,
        depots,
        uploads,
        battery_tests,
        engine_checks,
        meter_readings,
        basket_lines,
        booking_addons,
        holdout_values,
        holdout_classes,
        model_results,
    )
    for seed, generate in enumerate(generators):
        rng = np.random.default_rng(seed)
        table = generate(rng)
        pq.write_table(
            table.take(rng.permutation(len(table))),
            output_dir / f"{generate.__name__}.parquet",
        )
    return output_dir


def inject_missing_values(rng, values, missing_rate=0.02, kind=None) -> pa.Array:
    """Replace a random fraction of the values with null and, for doubles, also with NaN or infinity."""
    values = np.array(values)
    if values.dtype.kind == "f":
        values = np.where(
            rng.random(len(values)) < missing_rate / 2,
            rng.choice([np.nan, np.inf, -np.inf], len(values)),
            values,
        )
    return pa.array(
        values.tolist(), kind, mask=rng.random(len(values)) < missing_rate / 2
    )


def shipments(rng, n=1500) -> pa.Table:
    x = np.round(np.exp(rng.normal([1.5, 3, 5.5, 4, 2.3, 2.5], 0.45, (n, 6))), 2)
    x[:, 5] -= 12
    x[100:140] = x[99]
    x[-30:] = x[200:230]
    # Cap the tariff inputs so that tree models never have to extrapolate to predict a held-out charge.
    weight = np.minimum(x[:, 0], 12)
    distance = np.minimum(x[:, 2], 650)
    charge = np.round(
        5
        + 1.5 * weight
        + 0.04 * distance
        + 0.002 * weight * distance
        + rng.normal(0, 1.5, n),
        2,
    )
    charge[::211] *= 3
    risk = 0.5 * (x[:, 4] - 13) + 0.01 * (x[:, 2] - 270) + rng.logistic(size=n)
    outcome_scores = np.column_stack(
        [np.full(n, 2.0), risk / 2, (x[:, 3] - 80) / 12, 1.2 * (x[:, 0] - 7)]
    ) + rng.gumbel(size=(n, 4))
    booked_at = [START_TIME + timedelta(hours=11 * i, minutes=i % 60) for i in range(n)]
    promised_on = [
        str(ts.date()) if i % 50 != 49 else ("pending", "2024-02-30", "")[i % 3]
        for i, ts in enumerate(booked_at)
    ]
    account_ids = np.where(rng.random(n) < 1 / 3, 1, rng.integers(1, 45, n))
    feature_names = [
        "weight_kg",
        "volume_l",
        "distance_km",
        "declared_value",
        "hub_hours",
        "temp_c",
    ]
    return pa.table(
        {
            "shipment_id": 3 * np.arange(n) - 20,
            "account_id": inject_missing_values(rng, account_ids),
            "tracking_code": [f"QX-{i}" for i in range(n)],
            "booked_at": [
                None if i < 3 or 400 <= i < 640 or i % 97 < 2 else ts
                for i, ts in enumerate(booked_at)
            ],
            "promised_on": inject_missing_values(rng, promised_on),
            "market": inject_missing_values(
                rng, np.array(["north", "south", "îles", "îles"])[account_ids % 4]
            ),
            "service": inject_missing_values(
                rng,
                rng.choice(
                    [
                        "express",
                        "Express",
                        "express ",
                        "it's a.b `c` \\ ${env:HOME}",
                        "",
                    ],
                    n,
                ),
            ),
            "lane": inject_missing_values(
                rng,
                rng.choice(
                    ["nan", "\U0001f69a", "Ａ", *(f"L-{i}" for i in range(17))], n
                ),
            ),
            "pieces": inject_missing_values(
                rng, rng.choice([1, 2, 3, 10], n), kind=pa.int32()
            ),
            "tariff": inject_missing_values(rng, np.full(n, 3), kind=pa.int32()),
            "fragile": inject_missing_values(rng, rng.random(n) < 0.3),
            "insured": inject_missing_values(
                rng, rng.choice(["True", "False", "true", "false", "0", "1"], n)
            ),
            **{
                name: inject_missing_values(rng, column)
                for name, column in zip(feature_names, x.T)
            },
            "discount_pct": inject_missing_values(
                rng,
                np.where(
                    rng.random(n) < 0.85,
                    rng.choice([0.0, -0.0], n),
                    rng.integers(1, 26, n),
                ),
            ),
            "claim_amount": pa.array(
                np.round(rng.exponential(60, n), 2), mask=rng.random(n) < 0.9
            ),
            "remarks": pa.array(
                [f'note "{i}",\nsecond line' for i in range(n)],
                mask=rng.random(n) < 0.6,
            ),
            "charge": inject_missing_values(rng, charge),
            "is_late": inject_missing_values(
                rng, (risk > 0).astype(int), kind=pa.int32()
            ),
            "outcome": inject_missing_values(
                rng,
                np.array(["delivered", "redirected", "Lost", "dégât"])[
                    outcome_scores.argmax(axis=1)
                ],
            ),
        }
    )


def accounts(rng) -> pa.Table:
    ids = [1, 1, 2, 2, *range(3, 40), 90, 91, None, None]
    n = len(ids)
    table = pa.table(
        {
            "account_id": ids,
            "market": [
                None if i == 7 else ["north", "south", "îles", "îles"][(i or 1) % 4]
                for i in ids
            ],
            "depot_id": inject_missing_values(rng, rng.integers(1, 7, n), 0.3),
            "account_name": [f"Firm {i}, Ltd " for i in range(n)],
            "segment": inject_missing_values(
                rng, rng.choice(["retail", "Retail", "trade"], n), 0.2
            ),
            "opened_on": [
                None if i % 9 == 8 else date(2020, 1, 1) + timedelta(days=17 * i)
                for i in range(n)
            ],
            "credit_limit": inject_missing_values(
                rng, np.round(rng.exponential(5000, n)), 0.2
            ),
            "paperless": inject_missing_values(rng, rng.random(n) < 0.5, 0.2),
        }
    )
    return pa.concat_tables([table, table.slice(5, 1)])


def depots(_) -> pa.Table:
    return pa.table(
        {
            "depot_id": [1, 2, 3, 4],
            "depot_name": ["A", "B", None, "D"],
            "docks": pa.array([4, None, 9, 2], pa.int32()),
            "floor_m2": [900.5, 1200.0, None, float("nan")],
        }
    )


def uploads(_) -> pa.Table:
    scans_header = "scan_no,scanned_at,station,weight_kg,damaged,remark\n"
    fuel_header = "van,filled_on,station,litres,odometer\n"
    files = [
        ("scans_a.csv", scans_header + "1,2023-01-01 09:00:00,Old,1.0,true,replaced\n"),
        (
            "scans_a.csv",
            scans_header
            + '1,2023-01-01 09:51:09,"Dock, 1",2.5,FALSE,"say ""hi""\r\n\nagain"\n\n2,NA,N/A\n2,NA,N/A',
        ),
        ("scans_a.csv", scans_header + '3,2023-01-01 09:00:00,"never closed\n'),
        (
            "scans_b.CSV",
            '﻿\r\nremark,weight_kg,scan_no,scan_no\r\n x ,1e3,+7,8\r\n5" pipe,.5,9223372036854775808,\r\n',
        ),
        (
            "scans_c.csv",
            scans_header
            + '1.0,2023-02-30 00:00:00,None, 2,yes,\n 1,2023-01-01T00:00:00,"",inf,True ,"NA"\n',
        ),
        ("scans_d.csv", scans_header + "1,,,,,,\n"),
        ("scans_e.csv", scans_header),
        ("scans_f.csv", ""),
        ("scans_g.csv", "\n\r\n"),
        ("scans_h.csv", None),
        ("scans_i.txt", scans_header + "1\n"),
        (
            "scans_j.csv",
            'remark,scan_no\n"' + 'long, ""text""\n' * 5000 + '",١\n"12\n","12\n"\n,\n',
        ),
        ("Scans_k.csv", 'only\n""\n"a"b\n'),
        (
            "fuel_a.csv",
            fuel_header
            + "V1,2023-01-01,Old,10,100\nV2,2023-01-02,Old,20,200\nV3,2023-01-03,Old,30,300\n",
        ),
        ("fuel_a.csv", fuel_header + 'V1,2023-1-1,New,"9,5",1.5\n'),
        ("fuel_a.csv", fuel_header + "V1,2023-01-01,Broken,1,2,3\n"),
        ("fuel_b.csv", fuel_header + "V4,2023-01-04,Gone,40,400\n"),
        ("fuel_b.csv", fuel_header),
        (
            "fuel_c.csv",
            "odometer,van,filled_on\n-5,V5,2024-02-29\nnull,nan,2023-02-29\n",
        ),
        ("fuel_d.json", '{"ready": false}'),
    ]
    return pa.table(
        {
            "upload_id": [2 * i + 1 for i in range(len(files))],
            "file_path": [
                f"inbox/scans_{i}/{name}" for i, (name, _) in enumerate(files)
            ],
            "received_at": [START_TIME + timedelta(days=i) for i in range(len(files))],
            "body": [body for _, body in files],
        }
    )


def battery_tests(rng, n=700) -> pa.Table:
    z = rng.normal(size=(n, 32))
    z[:, 5] = z[:, 0] + 0.05 * z[:, 5]
    capacity = 90 + 5 * z[:, 0] - 3 * z[:, 1] + 2 * z[:, 2] ** 2 + rng.normal(size=n)
    x = np.round(z * rng.uniform(0.5, 20, 32) + rng.uniform(-50, 50, 32), 2)
    x[:, 9] += 1e6
    x[:, 14], x[:, 23], x[:, 30] = rng.poisson(1.2, n), rng.random(n) < 0.008, 0.1
    x[-12:], capacity[-12:] = x[0], capacity[0]
    return pa.table(
        {
            "test_id": 2 * np.arange(n) + 1,
            **{
                f"x{i + 1:02}": inject_missing_values(rng, x[:, i], 0.002)
                for i in range(32)
            },
            "capacity": inject_missing_values(rng, np.round(capacity, 2)),
            "grade": inject_missing_values(
                rng, np.array(["C", "b", "A"])[np.digitize(capacity, [86, 96])]
            ),
        }
    )


def engine_checks(rng, n=1500) -> pa.Table:
    centers = np.array(
        [
            [800, 70, 1, 12.5, 2],
            [2000, 90, 2, 14, 3],
            [3400, 105, 5, 13.5, 4.5],
            [1400, 45, 4, 12, 5],
        ]
    )
    labels = rng.choice(4, n, p=[0.4, 0.3, 0.2, 0.1])
    noise_scale = np.where(rng.random(n) < 0.03, 9, np.array([1, 1.5, 0.7, 2])[labels])
    x = np.round(
        centers[labels]
        + rng.normal(size=(n, 5)) * [70, 2, 0.15, 0.08, 0.1] * noise_scale[:, None],
        2,
    )
    x[::4], labels[::4] = centers[1], 1
    x[[9, 13, 21]] = x[5]
    x[30:33] = np.nan
    x[33:36, 1:] = np.nan
    return pa.table(
        {
            "check_id": 5 * np.arange(n) - 100,
            "checked_at": [
                None if i % 100 == 7 else START_TIME + timedelta(hours=11 * i)
                for i in range(n)
            ],
            "van_type": inject_missing_values(
                rng, np.array(["city", "City", "hauler", "cooler"])[labels], 0.06
            ),
            **{
                name: inject_missing_values(rng, column)
                for name, column in zip(
                    ["rpm", "oil_c", "vibration", "voltage", "pressure"], x.T
                )
            },
        }
    )


def meter_readings(rng) -> pa.Table:
    def make_seasonal(n, period, level):
        return np.round(
            level
            + 0.05 * np.arange(n)
            + 3 * np.sin(2 * np.pi * np.arange(n) / period)
            + rng.normal(0, 0.3, n),
            2,
        )

    # Each series is a pair of (offsets from START_TIME in minutes, values).
    series = [
        (np.sort(rng.uniform(0, 5 * 1440, 400)), rng.normal(5, 1, 400)),
        (60 * np.arange(130) + rng.integers(0, 9, 130), make_seasonal(130, 24, 20)),
        (1440 * np.delete(np.arange(95), [20, 21, 50]), make_seasonal(92, 7, 0)),
        (44640 * np.arange(-50, 0), make_seasonal(50, 12, 100)),
        (527040 * np.arange(-16, 0), make_seasonal(16, 5, 40)),
        (1440 * np.repeat(np.arange(40), [3] + [1] * 39), np.full(42, 0.1)),
        (1440 * np.arange(30), np.zeros(30)),
        (1440 * np.arange(25), 1.5 ** np.arange(25)),
        *((1440 * np.arange(n), make_seasonal(n, 7, 9)) for n in (1, 2, 3, 4, 12, 14)),
        # The median sampling interval is the midpoint of one interval under an hour and one of up to four hours.
        ([0, 10, 50, 245, 600], np.ones(5)),
        ([0, 2, 50, 245, 600], np.ones(5)),
        ([0, 0, 240], np.ones(3)),
    ]
    rows = [
        (meter_id, START_TIME + timedelta(minutes=float(offset)), float(value))
        for meter_id, (offsets, values) in enumerate(series, 1)
        for offset, value in zip(offsets, values)
    ]
    rows += [
        *rows[410:414],
        (2, None, 1.0),
        (3, START_TIME, None),
        (3, START_TIME, np.nan),
        (4, START_TIME, np.inf),
        (99, None, None),
    ]
    meter_ids, timestamps, values = zip(*rows)
    return pa.table(
        {
            "meter_id": meter_ids,
            "read_at": timestamps,
            "kwh": values,
            "received_at": [START_TIME] * len(rows),
        }
    )


def basket_lines(rng, n=1200) -> pa.Table:
    products = np.where(
        rng.random(n) < 0.7,
        rng.choice(["tape", "Tape", "box", "box, big", "pen", ""], n),
        rng.integers(0, 400, n),
    )
    basket_ids = np.where(rng.random(n) < 1 / 3, 0, rng.integers(1, 180, n))
    lines = pa.table(
        {
            "basket_id": basket_ids,
            "product": inject_missing_values(rng, products),
            "quantity": inject_missing_values(rng, rng.integers(1, 4, n)),
        }
    )
    return pa.concat_tables(
        [lines, pa.Table.from_pylist([{"basket_id": 999}], lines.schema)]
    )


def booking_addons(rng, n=400) -> pa.Table:
    prefers_addons = rng.random(n) < 0.4
    flags = {
        name: rng.random(n) < np.where(prefers_addons, 0.8, 0.1)
        for name in ("signature", "id_check", "insurance", "sms_alert")
    }
    return pa.table(
        {
            "booking_id": np.arange(n),
            "parcels": inject_missing_values(
                rng, rng.integers(0, 3, n), kind=pa.int32()
            ),
            **{
                name: inject_missing_values(rng, values.astype(int), kind=pa.int32())
                for name, values in flags.items()
            },
            "locker": pa.nulls(n, pa.int32()),
            "gift_wrap": inject_missing_values(rng, rng.random(n) < 0.3),
            "cold_chain": np.full(n, True),
        }
    )


def holdout_values(rng) -> pa.Table:
    actuals_by_run = {
        1: np.round(rng.normal(3, 2, 120)),
        2: rng.normal(1e6, 5, 40),
        3: np.full(9, 0.1),
        4: np.array([7.0]),
    }
    prediction_tables = [
        pa.table(
            {
                "run_id": np.full(len(actual), run_id),
                "model": [model] * len(actual),
                "row_id": np.arange(len(actual)),
                "actual": actual,
                "predicted": inject_missing_values(
                    rng, actual + rng.normal(0, noise_std, len(actual)), 0.06
                ),
            }
        )
        for run_id, actual in actuals_by_run.items()
        for model, noise_std in zip([*ENSEMBLE_MEMBERS, "linear"], [0.5, 1, 0, 2, 9, 0])
    ]
    return _drop_and_duplicate_rows(rng, pa.concat_tables(prediction_tables))


def holdout_classes(rng) -> pa.Table:
    rows = []
    for run_id, (n, n_actual, n_classes) in enumerate(
        [(120, 2, 2), (60, 4, 4), (15, 1, 2), (30, 2, 3), (1, 1, 1)]
    ):
        for row_id, actual in enumerate(rng.integers(n_actual, size=n).tolist()):
            for model in [*ENSEMBLE_MEMBERS, "nearest_centroid"]:
                probs = np.round(
                    rng.dirichlet(1 + np.eye(n_classes)[actual]), 1
                ).tolist()
                logged_probs = [
                    None,
                    probs[:-1],
                    [np.nan, *probs[1:]],
                    [*probs[:-1], None],
                    *[probs] * 16,
                ][rng.integers(20)]
                predicted = None if rng.random() < 0.04 else int(np.argmax(probs))
                rows.append(
                    (
                        run_id,
                        model,
                        row_id,
                        actual,
                        predicted,
                        None if model == "nearest_centroid" else logged_probs,
                    )
                )
    column_types = {
        "run_id": pa.int64(),
        "model": pa.string(),
        "row_id": pa.int64(),
        "actual": pa.int32(),
        "predicted": pa.int32(),
        "probs": pa.list_(pa.float64()),
    }
    return _drop_and_duplicate_rows(
        rng, pa.table(list(map(list, zip(*rows))), schema=pa.schema(column_types))
    )


def model_results(rng) -> pa.Table:
    rows = [
        {
            "run_id": run_id,
            "problem_type": problem_type,
            "phase": phase,
            "model": f"m{model_id}",
            "logged_at": START_TIME + timedelta(hours=attempt),
        }
        for run_id, problem_type in enumerate(
            [
                "regression",
                "classification",
                "regression",
                "Regression",
                "classification",
            ]
        )
        for phase in (problem_type, "ensemble")
        for attempt in range(1 + run_id % 2)
        for model_id in rng.permutation(60)[: 40 if run_id == 0 else rng.integers(1, 9)]
    ]
    table = pa.Table.from_pylist(rows)
    for metric in (
        "r2",
        "rmse",
        "mae",
        "accuracy",
        "precision_score",
        "recall_score",
        "f1_score",
        "auc_roc",
        "train_time_sec",
    ):
        table = table.append_column(
            metric,
            inject_missing_values(
                rng, np.round(rng.uniform(-0.2, 1, len(rows)), 1), 0.2
            ),
        )
    return _drop_and_duplicate_rows(
        rng, table.append_column("error_text", pa.nulls(len(rows), pa.string()))
    )


def _drop_and_duplicate_rows(rng, table: pa.Table) -> pa.Table:
    return table.take(
        np.repeat(
            np.arange(len(table)),
            rng.choice([0, 1, 2], len(table), p=[0.03, 0.92, 0.05]),
        )
    )
