"""Checkpointing of intermediate tables to a directory shared by all executors."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tabassay.session import get_app_checkpoint_dir

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows can be several megabytes, so keep row groups small and check their size from the first row.
# Dictionary encoding is disabled because hash values do not benefit from it.
PARQUET_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under `spark.checkpoint.dir`."""
    return f"{get_app_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to Parquet so that it survives executor loss, and clean up its shuffle files.

    Also used to materialize an aggregate before joining it on a skewed key. Both sides of the join then read directly
    from a shuffle, which adaptive query execution (AQE) requires to split a hot key across several tasks.
    """
    spark = df.sparkSession
    path = new_checkpoint_path(spark, "table")
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.options(**PARQUET_OPTIONS).parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
