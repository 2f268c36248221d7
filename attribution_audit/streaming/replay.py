"""Backfill a streaming job by replaying stored tables in multiple batches."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attribution_audit.sinks.files import FileSystemClient
from attribution_audit.sources.streams import read_stream
from attribution_audit.sources.tables import read_table
from attribution_audit.streaming.job import StreamJob

NUM_DELIVERIES = 3


def replay(
    job: StreamJob, data_dir: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Run ``job`` over all unprocessed rows of its input tables and return its result.

    Rows are written to the landing folders in ``deliveries`` batches. After each, the job resumes from its
    checkpoint, catches up and stops. The landing folders and checkpoint persist under the job's path, so
    calling this again completes a run interrupted at any point and ingests any rows added since.
    """
    landing_folders = [
        _LandingFolder(job.spark, f"{job.path}/inbox/{name}", data_dir, name, columns)
        for name, columns in job.inputs.items()
    ]
    for delivery_index in range(deliveries):
        for folder in landing_folders:
            folder.deliver(delivery_index, deliveries)
        job.run(*(folder.stream() for folder in landing_folders))
    return job.read()


class _LandingFolder:
    """A file source directory that streams the required ``columns`` of a table to a job.

    Delivery progress is derived from the files alone, so an interruption cannot leave progress and data out of sync.
    The table's first column is its unique key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        data_dir: str,
        table: str,
        columns: Sequence[str],
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._table = table
        self._columns = columns
        source_df = read_table(spark, data_dir, table)
        self._key = source_df.columns[0]
        self._waiting = source_df.select(*dict.fromkeys([self._key, *columns]))
        self._is_new = not FileSystemClient(spark).glob(f"{folder}/*/*.parquet")
        if not self._is_new:
            delivered_keys = spark.read.schema(
                source_df.select(self._key).schema
            ).parquet(f"{folder}/*")
            self._waiting = self._waiting.join(delivered_keys, self._key, "left_anti")

    def deliver(self, delivery_index: int, deliveries: int) -> None:
        batch_df = self._waiting.filter(
            F.pmod(F.xxhash64(self._key), deliveries) == delivery_index
        )
        # Always write a file to a new landing folder, so that an empty table still triggers a micro-batch.
        if self._is_new or not batch_df.isEmpty():
            batch_df.write.parquet(f"{self._folder}/{uuid.uuid4().hex}")

    def stream(self) -> DataFrame:
        return read_stream(self._spark, self._table, f"{self._folder}/*", self._columns)
