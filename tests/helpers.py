"""Test helpers for running queries and rebuilding their inputs independently with pandas."""

import hashlib
import json
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tabassay.models.examples import Examples, make_unlabeled_examples
from tabassay.queries.inputs import BATTERY_FEATURES, ENGINE_MEASURES, SHIPMENT_FEATURES


class Split(NamedTuple):
    """Standardized features `x` and targets `y`, row-aligned with the ids."""

    train_ids: np.ndarray
    train_x: np.ndarray
    train_y: np.ndarray
    test_ids: np.ndarray
    test_x: np.ndarray
    test_y: np.ndarray


@dataclass(frozen=True)
class Tables:
    spark: SparkSession
    folder: Path
    output_dir: Path

    def read(self, name: str) -> pd.DataFrame:
        pdf = pd.read_parquet(self.folder / f"{name}.parquet")
        return pdf.sort_values(pdf.columns[0], kind="stable", ignore_index=True)

    def finite(self, name: str) -> pd.DataFrame:
        """Read a table, replacing infinite values with NaN."""
        return self.read(name).replace([np.inf, -np.inf], np.nan)

    def run(self, query, *sort_cols: str) -> pd.DataFrame:
        return to_pandas(query(self.spark, str(self.folder)), *sort_cols)

    def saved_csv(self, query, name: str) -> pd.DataFrame:
        return read_csv(self.output_dir / query.__name__ / name)

    def saved_parquet(self, query, name: str) -> pd.DataFrame:
        return pd.read_parquet(
            list_latest_part_files(self.output_dir / query.__name__ / name)
        )

    def saved_report(self, query, name: str) -> dict:
        return read_report(self.output_dir / query.__name__ / name)

    def shipments(self, target: str) -> Split:
        return _make_train_test_split(self.read("shipments"), SHIPMENT_FEATURES, target)

    def batteries(self) -> Split:
        return _make_train_test_split(
            self.read("battery_tests"), BATTERY_FEATURES, "capacity"
        )

    def engines(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and standardized measures of engine checks with no missing or infinite measures."""
        checks = drop_incomplete_rows(self.read("engine_checks"), ENGINE_MEASURES)
        return checks["check_id"].to_numpy(), standardize(
            checks[ENGINE_MEASURES].to_numpy()
        )


def to_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    return (
        df.toArrow()
        .to_pandas()
        .sort_values(list(sort_cols or df.columns[:1]), ignore_index=True)
    )


def to_spark(spark: SparkSession, **columns) -> DataFrame:
    """Create a Spark DataFrame, preserving NaN and converting None to null."""
    return spark.createDataFrame(pa.table(columns))


def to_points(spark: SparkSession, values: np.ndarray) -> Examples:
    columns = {f"m{i}": column for i, column in enumerate(values.T)}
    return make_unlabeled_examples(
        to_spark(spark, id=np.arange(len(values)), **columns), "id", list(columns)
    )


def list_latest_part_files(path: str | Path) -> list[Path]:
    """List the part files of the latest committed version of each output in or below `path`."""
    versions = sorted(
        (marker.parent for marker in Path(path).glob("**/_SUCCESS")),
        key=lambda v: int(v.name[1:]),
    )
    latest_versions = {version.parent: version for version in versions}
    return sorted(
        part for version in latest_versions.values() for part in version.glob("part-*")
    )


def read_csv(path: str | Path) -> pd.DataFrame:
    parts = list_latest_part_files(path)
    return pd.concat(
        [pd.read_csv(part, keep_default_na=False, na_values=[""]) for part in parts],
        ignore_index=True,
    )


def read_report(path: str | Path) -> dict:
    (part,) = list_latest_part_files(path)
    return json.loads(part.read_text())


def drop_incomplete_rows(pdf: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    return pdf[~pdf[columns].isin([np.inf, -np.inf]).any(axis=1)].dropna(subset=columns)


def standardize(values: np.ndarray) -> np.ndarray:
    return (values - values.mean(axis=0)) / np.where(
        np.ptp(values, axis=0) > 0, values.std(axis=0), np.inf
    )


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.array([np.sqrt(((right - point) ** 2).sum(axis=1)) for point in left])


def fit_ridge(
    x: np.ndarray, y: np.ndarray, penalty: float = 0.0
) -> tuple[np.ndarray, float]:
    """Return the ridge coefficients and unpenalized intercept, solved by augmented least squares."""
    design = np.vstack([x - x.mean(axis=0), np.sqrt(penalty) * np.eye(x.shape[1])])
    coefficients = np.linalg.lstsq(
        design, np.append(y - y.mean(), np.zeros(x.shape[1])), rcond=1e-11
    )[0]
    return coefficients, y.mean() - x.mean(axis=0) @ coefficients


def predict_ridge(split: Split, penalty: float = 0.0) -> np.ndarray:
    coefficients, intercept = fit_ridge(split.train_x, split.train_y, penalty)
    return split.test_x @ coefficients + intercept


def r2(actual, predicted) -> float:
    return 1 - np.mean((np.asarray(actual) - np.asarray(predicted)) ** 2) / np.var(
        np.asarray(actual)
    )


def is_held_out(ids) -> np.ndarray:
    return np.array(
        [
            int(hashlib.md5(str(row_id).encode()).hexdigest()[:8], 16) % 100 < 20
            for row_id in ids
        ]
    )


def assert_same_rows(
    actual: pd.DataFrame, expected: pd.DataFrame, tolerance: float = 1e-8
) -> None:
    """Assert that two DataFrames have the same rows in any order, comparing numbers within `tolerance`."""

    def normalize(pdf: pd.DataFrame) -> pd.DataFrame:
        sort_cols = sorted(pdf.columns, key=lambda name: actual[name].dtype.kind == "f")
        pdf = pdf.sort_values(
            sort_cols,
            key=lambda c: c.round(6) if c.dtype.kind == "f" else c,
            ignore_index=True,
        )
        return pdf.astype(object).where(pdf.notna(), np.nan)

    assert list(actual.columns) == list(expected.columns)
    pd.testing.assert_frame_equal(
        normalize(actual),
        normalize(expected),
        check_dtype=False,
        check_exact=False,
        rtol=tolerance,
        atol=tolerance,
    )


def _make_train_test_split(
    pdf: pd.DataFrame, features: list[str], target: str
) -> Split:
    complete_pdf = drop_incomplete_rows(pdf, [*features, target])
    arrays = (
        complete_pdf.iloc[:, 0].to_numpy(),
        standardize(complete_pdf[features].to_numpy()),
        complete_pdf[target].to_numpy(),
    )
    is_test = is_held_out(arrays[0])
    return Split(*(array[mask] for mask in (~is_test, is_test) for array in arrays))
