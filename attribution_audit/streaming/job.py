"""Shared setup for streaming jobs: output directory, checkpointing and off-heap state."""

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from attribution_audit.session import session_options
from attribution_audit.sinks.files import FileSystemClient
from attribution_audit.sinks.tables import KeyedTable
from attribution_audit.sinks.workspace import new_temp_folder

# Rows can arrive weeks late and must not be dropped, so there is no watermark and state is unbounded.
# RocksDB keeps state on disk, and changelog checkpointing uploads only each micro-batch's changes.
STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Streaming deduplication has no partial aggregation before its shuffle, so a heavily duplicated row would skew
# one task. Jobs first deduplicate within this many salt buckets, leaving at most one copy per bucket.
DEDUP_SALT_BUCKETS = 256


class StreamJob(ABC):
    """A streaming query with its checkpoint and tables under ``path`` (default: a new shared temp directory)."""

    # Maps each streamed input table to its required columns, in argument order.
    inputs: ClassVar[Mapping[str, Sequence[str]]]

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = path or new_temp_folder(spark, "stream")
        self.checkpoint = f"{self.path}/checkpoint"

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the stream writer without starting the query."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result for all rows processed so far."""

    def rules(self) -> dict[str, Any]:
        """Return the settings that the job's state depends on, which must not change across restarts."""
        return {}

    def run(self, *streams: DataFrame, every: str | None = None) -> None:
        """Resume from the checkpoint, process all available data and stop.

        Pass a trigger interval such as ``every="5 minutes"`` to keep running instead.
        """
        self._keep_to_rules()
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        writer = (
            self.writer(*streams)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
        )
        unset_options = {
            name: value
            for name, value in STATE_OPTIONS.items()
            if self.spark.conf.get(name, None) is None
        }
        with session_options(self.spark, unset_options):
            query = writer.start()
            try:
                query.awaitTermination()
            finally:
                query.stop()

    def _keep_to_rules(self) -> None:
        fs = FileSystemClient(self.spark)
        path = f"{self.path}/rules.json"
        rules = json.dumps(self.rules(), default=str)
        if not fs.exists(path):
            fs.create_text(path, rules)
        elif (saved_rules := fs.read_text(path)) != rules:
            raise ValueError(
                f"the job under {self.path} was started with {saved_rules} and cannot resume with {rules}"
            )


def upsert_into(table: KeyedTable, aggregated_df: DataFrame) -> DataStreamWriter:
    """Return a writer that upserts the groups updated in each micro-batch. Retries are idempotent."""
    return aggregated_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
