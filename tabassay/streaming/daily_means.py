"""Incremental aggregation of streaming readings into daily means per time series."""

from pyspark.sql import DataFrame

from tabassay.functions.frames import aggregate
from tabassay.sources.outputs import OutputFolder
from tabassay.streaming.sinks import ChangeLog, RunningJob, start


def start_daily_means_stream(
    readings: DataFrame, outputs: OutputFolder, trigger_interval: str | None = None
) -> RunningJob:
    """Maintain a (series_id, day, n, mean) table from a stream of (series_id, at, value).

    Counts and sums are kept in the sink table rather than Spark's state store, so there is no watermark to drop late
    data and no unbounded state growth. Each micro-batch writes only the partial aggregates of its own readings.
    """

    def sum_by_series_and_day(df: DataFrame) -> DataFrame:
        return aggregate(df, ["series_id", "day"], n="sum(n)", total="sum(total)")

    increments_df = readings.selectExpr(
        "series_id", "date(at) AS day", "1L AS n", "value AS total"
    )
    changelog = ChangeLog(outputs, increments_df.schema, sum_by_series_and_day)
    writer = increments_df.writeStream.foreachBatch(
        lambda df, batch_id: changelog.append(sum_by_series_and_day(df), batch_id)
    )
    return RunningJob(
        start(writer, outputs, trigger_interval),
        lambda: changelog.read().selectExpr(
            "series_id", "day", "n", "total / n AS mean"
        ),
    )
