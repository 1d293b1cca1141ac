"""Spark session setup and checkpointing of intermediate results to shared storage."""

import tempfile
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Wide tables generate methods too large for the JVM to JIT-compile. This limit makes Spark split them instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Speeds up each pass of an iterative fit. Local only: a cluster's temp directory can exceed the socket path limit.
LOCAL_DEFAULTS = {"spark.python.unix.domain.socket.enabled": "true"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the library's defaults, which `settings` override. Any other session works as well."""
    defaults = SESSION_DEFAULTS | (
        LOCAL_DEFAULTS if master and master.startswith("local") else {}
    )
    builder = SparkSession.builder.appName("tabassay").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_app_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's checkpoint directory under `spark.checkpoint.dir`, setting it on first use.

    Only a local session may omit the setting, because the fallback temp directory is not accessible to other nodes.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tabassay-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_app_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
