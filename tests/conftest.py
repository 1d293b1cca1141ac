"""Shared pytest fixtures for the Spark session and test tables."""

import os
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tabassay.session import build_session
from tabassay.sources.outputs import OUTPUT_DIR_KEY, OutputFolder
from tests.helpers import Tables
from tests.samples import shipments, write_samples


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="other tables for the tests that do not rely on what the samples have planted",
    )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the generated tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the generated tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(request, tmp_path_factory) -> Path:
    custom_dir = request.config.getoption("--tables", None)
    return (
        Path(custom_dir)
        if custom_dir
        else write_samples(tmp_path_factory.mktemp("tables"))
    )


@pytest.fixture
def tables(spark, sample_dir, tmp_path):
    """Provide the sample tables, with job outputs redirected to the test's temp directory."""
    spark.conf.set(OUTPUT_DIR_KEY, str(tmp_path))
    yield Tables(spark, sample_dir, tmp_path)
    spark.conf.unset(OUTPUT_DIR_KEY)


@pytest.fixture
def many_shipments(tables, tmp_path):
    """Provide a table of messy sample shipments that is large enough to compare model accuracy."""
    pq.write_table(
        shipments(np.random.default_rng(0), 8000), tmp_path / "shipments.parquet"
    )
    return replace(tables, folder=tmp_path)


@pytest.fixture
def outputs(spark, tmp_path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path / "outputs"))


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles span several tasks, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
