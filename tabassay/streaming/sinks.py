"""Append and update sinks for streaming queries, with exactly-once semantics across restarts."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tabassay.functions.frames import create_local_df
from tabassay.sources.outputs import OutputFolder

TABLE_DIR = "table"
# Compact changes into a snapshot once they reach this many batches and this fraction of the last snapshot's size.
LEAST_BATCHES_TO_COMPACT = 32
LEAST_SHARE_TO_COMPACT = 0.5


@dataclass(frozen=True)
class RunningJob:
    """A started streaming query and a function that reads its sink table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return the sink table."""
        self.query.awaitTermination()
        return self.read()


def start(
    writer: DataStreamWriter, outputs: OutputFolder, trigger_interval: str | None
) -> StreamingQuery:
    """Start or resume a streaming query. Without a `trigger_interval`, it processes all available input and stops."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", outputs.path("progress"))
        .trigger(**trigger)
        .start()
    )


def start_append_sink(
    rows: DataFrame, outputs: OutputFolder, trigger_interval: str | None = None
) -> RunningJob:
    """Append a stream to a Parquet table, whose commit log hides files from uncommitted batches."""
    query = start(
        rows.writeStream.format("parquet").option("path", outputs.path(TABLE_DIR)),
        outputs,
        trigger_interval,
    )
    return RunningJob(query, lambda: read_sink_table(outputs, rows.schema))


def read_sink_table(outputs: OutputFolder, schema: StructType) -> DataFrame:
    if not outputs.exists(TABLE_DIR):
        return create_local_df(outputs.spark, [], schema.simpleString())
    return outputs.spark.read.schema(schema).parquet(outputs.path(TABLE_DIR))


@dataclass(frozen=True)
class ChangeLog:
    """A merge-on-read table stored as its latest snapshot plus the changes from later micro-batches.

    `resolve` merges any mix of snapshot and change rows into current rows with the same schema. Each batch writes only
    its own changes, keyed by batch ID, so replays after a restart are idempotent. Compaction is deferred until the
    changes are comparable in size to the snapshot, which bounds write amplification. Nothing is ever deleted; files
    superseded by the latest snapshot are no longer read and can be removed safely.
    """

    outputs: OutputFolder
    schema: StructType
    resolve: Callable[[DataFrame], DataFrame]

    def append(self, changes_df: DataFrame, batch_id: int) -> None:
        changes_dir = self.outputs.folder("changes")
        snapshots_dir = self.outputs.folder("snapshots")
        if not changes_dir.is_saved(str(batch_id)):
            changes_dir.save_parquet(str(batch_id), changes_df)
        base, deltas = self._parts()
        if deltas and len(deltas) % LEAST_BATCHES_TO_COMPACT == 0:
            base_bytes, delta_bytes = (
                sum(map(self.outputs.stored_bytes, names)) for names in (base, deltas)
            )
            if delta_bytes >= LEAST_SHARE_TO_COMPACT * base_bytes:
                snapshots_dir.save_parquet(str(batch_id), self.read())

    def read(self) -> DataFrame:
        paths = [
            self.outputs.current(name) for names in self._parts() for name in names
        ]
        if not paths:
            return create_local_df(self.outputs.spark, [], self.schema.simpleString())
        return self.resolve(self.outputs.spark.read.schema(self.schema).parquet(*paths))

    def _parts(self) -> tuple[list[str], list[str]]:
        """Return the output names of the latest snapshot, if any, and of the change batches committed after it."""
        snapshot_ids = self._finished("snapshots")[-1:]
        change_ids = self._finished("changes", after=max(snapshot_ids, default=-1))
        return [f"snapshots/{batch_id}" for batch_id in snapshot_ids], [
            f"changes/{batch_id}" for batch_id in change_ids
        ]

    def _finished(self, kind: str, after: int = -1) -> list[int]:
        folder = self.outputs.folder(kind)
        return sorted(
            batch_id
            for batch_id in map(int, folder.subfolders())
            if batch_id > after and folder.is_saved(str(batch_id))
        )
