"""Streaming outlier alerts based on a fixed baseline profile of historical data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tabassay.functions.frames import unpivot_columns
from tabassay.functions.sql import all_not_missing, as_number, quoted
from tabassay.functions.statistics import QUARTILES, summarize
from tabassay.operators.outliers import Bounds, quartile_bounds
from tabassay.operators.scaling import ScalerParams, compute_scaler_params
from tabassay.sources.outputs import OutputFolder
from tabassay.streaming.sinks import RunningJob, start_append_sink

Z_SCORE_THRESHOLD = 3.0


def start_alert_stream(
    history_df: DataFrame,
    stream_df: DataFrame,
    id_column: str,
    measures: Sequence[str],
    outputs: OutputFolder,
    trigger_interval: str | None = None,
) -> RunningJob:
    """Start a stream that appends alerts to the sink table. A restarted job reuses the profile from its first run."""
    profile = outputs.keep_report("profile", lambda: fit_profile(history_df, measures))
    return start_append_sink(
        find_alerts(stream_df, id_column, profile), outputs, trigger_interval
    )


def fit_profile(history_df: DataFrame, measures: Sequence[str]) -> dict[str, dict]:
    """Compute each measure's scaler parameters and IQR bounds from complete rows. Returns {} if there are none."""
    summaries = summarize(
        history_df.where(all_not_missing(history_df, measures)), measures, QUARTILES
    )
    return {
        name: {
            "scale": compute_scaler_params(summary)._asdict(),
            "bounds": quartile_bounds(summary)._asdict(),
        }
        for name, summary in summaries.items()
        if summary.n
    }


def find_alerts(
    df: DataFrame, id_column: str, profile: Mapping[str, dict]
) -> DataFrame:
    """Return (id, column_name, reading, z, by_iqr, by_zscore) for each IQR or z-score outlier in the complete rows."""
    readings = unpivot_columns(
        df.where(all_not_missing(df, profile)),
        list(profile),
        [quoted(id_column)],
        reading=as_number,
        z=lambda _, name: ScalerParams(**profile[name]["scale"]).scaled(quoted(name)),
        by_iqr=lambda _, name: Bounds(**profile[name]["bounds"]).is_outside(
            quoted(name)
        ),
    )
    return readings.selectExpr(
        quoted(id_column),
        "column_name",
        "double(reading) AS reading",
        "double(z) AS z",
        "boolean(by_iqr) AS by_iqr",
        f"abs(z) > {Z_SCORE_THRESHOLD} AS by_zscore",
    ).where("by_iqr OR by_zscore")
