"""Tests for output directory resolution when jobs run on a cluster."""

import pytest

from tabassay.queries import (
    anomalies,
)
from tabassay.session import get_app_checkpoint_dir
from tabassay.sources.outputs import OutputFolder


def test_cluster_output_defaults_to_checkpoint_subdirectory(
    spark, sample_dir, monkeypatch
):
    checkpoint_dir = get_app_checkpoint_dir(spark)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    first, second = (OutputFolder.for_job(spark, "job").root for _ in range(2))
    assert first != second
    assert first.startswith(f"{checkpoint_dir}/") and second.startswith(
        f"{checkpoint_dir}/"
    )
    assert anomalies.anomaly_consensus_report(spark, str(sample_dir)).count() > 0


class OutputDirResolved(Exception):
    """Raised to stop a job as soon as its output directory is resolved."""
