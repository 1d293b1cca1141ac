"""Test metrics, ensemble voting and leaderboards on small logs with hand-computed expected values."""

from dataclasses import replace
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabassay.queries import evaluation

NAN = float("nan")


@pytest.fixture
def with_log(tables, tmp_path):
    """Return a function that replaces a log table with the given rows, each written twice.

    `run_id` defaults to 1, and all other unspecified columns are null.
    """

    def write_log(table_name: str, columns: str, rows: list[tuple]):
        records = [{"run_id": 1, **dict(zip(columns.split(), row))} for row in rows]
        schema = pq.read_schema(tables.folder / f"{table_name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(records * 2, schema),
            tmp_path / f"{table_name}.parquet",
        )
        return replace(tables, folder=tmp_path)

    return write_log


def assert_numeric_columns_close(actual, expected: list[list]) -> None:
    np.testing.assert_allclose(
        actual.select_dtypes("number").drop(columns="run_id"), expected
    )


def test_regression_metrics_and_ensemble_averages(with_log):
    predictions = {
        "random_forest": [1, 2, 5, 4],
        "knn_5": [2, 1, 5, 3],
        "linear": [3, None, NAN, None],
    }
    log = with_log(
        "holdout_values",
        "model row_id actual predicted",
        [
            (model, row_id, actual, preds[row_id])
            for model, preds in predictions.items()
            for row_id, actual in enumerate([1, 2, 4, 5])
        ],
    )
    assert_numeric_columns_close(
        log.run(evaluation.regression_metrics, "rank"),
        [
            [4, 0.8, 0.4, 0.5, 0.5, 0.5**0.5, 0.1125, 1],
            [4, 0.3, -1.1, 1.25, 1.75, 1.75**0.5, 0.5375, 2],
            [1, NAN, NAN, 2, 4, 2, 2, 3],
        ],
    )
    assert_numeric_columns_close(
        log.run(evaluation.average_regressors, "row_id"),
        [
            [0, 2, 1.5, 1, 14 / 11],
            [1, 2, 1.5, 2, 19 / 11],
            [2, 2, 5, 5, 5],
            [3, 2, 3.5, 4, 41 / 11],
        ],
    )


def test_classification_metrics_reports_and_ensemble_votes(with_log):
    positive_probs = {
        "random_forest": [0.1, 0.6, 0.6, 0.9, 0.7],
        "knn_5": [0.8, 0.2, 0.3, 0.4, 0.6],
    }
    log = with_log(
        "holdout_classes",
        "model row_id actual predicted probs",
        [
            (
                model,
                row_id,
                actual,
                int(probs[row_id] > 0.5),
                [1 - probs[row_id], probs[row_id]],
            )
            for model, probs in positive_probs.items()
            for row_id, actual in enumerate([0, 0, 1, 1, 1])
        ],
    )
    assert_numeric_columns_close(
        log.run(evaluation.classification_metrics, "model"),
        [[5, 0.4, 0.5, 1 / 3, 0.4, 0.5], [5, 0.8, 0.75, 1, 6 / 7, 5.5 / 6]],
    )
    assert log.run(evaluation.confusion_matrix, "model", "actual", "predicted")[
        "n"
    ].tolist() == [1, 1, 2, 1, 1, 1, 0, 3]
    assert_numeric_columns_close(
        log.run(evaluation.per_class_report, "entry").query("model == 'random_forest'"),
        [
            [1, 0.5, 2 / 3, 2, 0.8],
            [0.75, 1, 6 / 7, 3, 0.8],
            [0.875, 0.75, 16 / 21, 5, 0.8],
            [0.85, 0.8, 82 / 105, 5, 0.8],
        ],
    )
    assert_numeric_columns_close(
        log.run(evaluation.vote_classes, "row_id"),
        [
            [0, 2, 0, 0, 0, 0],
            [1, 2, 0, 0, 1, 1],
            [2, 2, 0, 0, 1, 1],
            [3, 2, 0, 1, 1, 1],
            [4, 2, 1, 1, 1, 1],
        ],
    )


def test_rankings_use_only_latest_results_per_phase(with_log):
    results = [
        ("regression", "stale", 1, 0.99),
        ("regression", "b", 2, 0.5),
        ("regression", "a", 2, 0.5),
        ("regression", "worst", 2, -0.3),
        ("regression", "failed", 2, None),
        ("ensemble", "vote", 1, 0.7),
    ]
    log = with_log(
        "model_results",
        "problem_type phase model logged_at r2",
        [
            ("regression", phase, model, datetime(2024, 1, day), score)
            for phase, model, day, score in results
        ],
    )
    assert log.run(evaluation.grand_ranking, "rank")["model"].tolist() == [
        "vote",
        "a",
        "b",
        "worst",
    ]
    saved_ranking = log.saved_csv(evaluation.grand_ranking, "grand_ranking")
    assert dict(zip(saved_ranking["rank"], saved_ranking["model"])) == {
        1: "vote",
        2: "a",
        3: "b",
        4: "worst",
    }
    report = log.saved_report(evaluation.grand_ranking, "final_report")
    assert (report["best_model"]["model"], report["models_per_phase"]) == (
        "vote",
        {"ensemble": 1, "regression": 3},
    )

    summary = log.run(evaluation.phase_summary, "phase")
    assert_numeric_columns_close(
        summary, [[1, 0, 0.7, 0.7, 0.7, 0.7, 0.7], [4, 1, 0.5, -0.3, 0.1, 0.5, 0.5]]
    )
    assert summary[["best_model", "is_winner"]].values.tolist() == [
        ["vote", True],
        ["a", False],
    ]
