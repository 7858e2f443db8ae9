"""Sinks, checkpoint locations and triggers for streaming jobs.

A job starts one streaming query per output table and returns the queries for ``await_all``.
"""

import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.conf import RuntimeConfig
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sensorloom.sources.versioned import Progress, VersionedTable
from sensorloom.storage import Files

_SHUFFLE_SETTING = "spark.sql.shuffle.partitions"
# Use RocksDB to keep state on executor disks instead of the heap, unless the session overrides these settings.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamOutput:
    """Manages a streaming job's output tables, checkpoints and trigger.

    ``every`` is the trigger interval, such as '1 minute'. If unset, the job processes the available data and stops.

    Checkpoints and tables share one folder because they must stay in sync. Each table records its last committed
    micro-batch, so a job restarted on the same folder resumes without data loss or duplicates.

    ``state_partitions`` defaults to the session's shuffle partition count. Each state partition costs a task and
    some files per micro-batch, and Spark fixes the count permanently on the first run.
    """

    spark: SparkSession
    folder: str
    every: str | None = None
    state_partitions: int | None = None

    def append(
        self, stream_df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> StreamingQuery:
        """Append the stream to a Parquet table through Spark's file sink."""
        files = Files(self.spark)
        if not files.exists(self._schema_path(name)):
            files.create(self._schema_path(name), stream_df.schema.toDDL())
        writer = (
            stream_df.writeStream.format("parquet")
            .option("path", self.path(name))
            .partitionBy(*partition_by)
        )
        return self._start(writer, name)

    def update(
        self,
        stream_df: DataFrame,
        name: str,
        write_fn: Callable[[DataFrame, VersionedTable, Progress], None],
    ) -> StreamingQuery:
        """Apply each micro-batch to a versioned table with ``write_fn``, which must forward the progress marker."""
        table = VersionedTable(self.spark, self.path(name))
        writer = stream_df.writeStream.foreachBatch(
            lambda df, batch_id: write_fn(df, table, ("stream", batch_id))
        )
        return self._start(writer, name)

    def keep_whole(self, aggregated_df: DataFrame, name: str) -> StreamingQuery:
        """Overwrite a versioned table with the complete result of a streaming aggregation after every micro-batch."""
        table = VersionedTable(self.spark, self.path(name))
        writer = aggregated_df.writeStream.outputMode("complete").foreachBatch(
            lambda df, _: table.replace(df)
        )
        return self._start(writer, name)

    def read(self, name: str) -> DataFrame:
        """Read the rows committed to an output table so far. The result may be empty."""
        files = Files(self.spark)
        if files.exists(self._schema_path(name)):
            return self.spark.read.schema(files.read(self._schema_path(name))).parquet(
                self.path(name)
            )
        return VersionedTable(self.spark, self.path(name)).read()

    def first_choice(self, name: str, value: str) -> str:
        """Return a persisted setting that must not change across restarts, storing ``value`` on the first run."""
        files = Files(self.spark)
        path = f"{self.folder}/choices/{name}"
        if not files.exists(path):
            files.create(path, value)
        return files.read(path)

    def path(self, name: str) -> str:
        return f"{self.folder}/tables/{name}"

    def _schema_path(self, name: str) -> str:
        return f"{self.path(name)}/_schema.ddl"

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/checkpoints/{name}"
        ).trigger(**trigger)
        # A query copies the session config when it starts, so the overrides are reverted immediately afterwards.
        with _QUERY_START_LOCK:
            conf = self.spark.conf
            overrides = {
                key: conf.get(key, value) for key, value in _STATE_SETTINGS.items()
            }
            if self.state_partitions:
                overrides[_SHUFFLE_SETTING] = self.state_partitions
            original_settings = {key: conf.get(key, None) for key in overrides}
            try:
                _apply_settings(conf, overrides)
                return writer.start()
            finally:
                _apply_settings(conf, original_settings)


def _apply_settings(
    conf: RuntimeConfig, settings: Mapping[str, str | int | None]
) -> None:
    for key, value in settings.items():
        if value is None:
            conf.unset(key)
        else:
            conf.set(key, value)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and propagate its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()
