"""Temporary folders on storage shared by all executors.

Intermediate results are written as Parquet tables under ``spark.checkpoint.dir``. This truncates lineage,
tolerates executor loss, and gives the planner accurate size statistics for downstream joins.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from attribution_audit.sinks.files import FileSystemClient


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. If unset, create a temporary one in local mode and raise otherwise."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="attribution-audit-"))
    return sc.getCheckpointDir()


def new_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary folder path on shared storage."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def _write_and_read(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` as a temporary Parquet table that is deleted when the application exits."""
    folder = new_temp_folder(df.sparkSession, prefix)
    materialized = _write_and_read(df, folder)
    FileSystemClient(df.sparkSession).remove_folder_at_exit(folder)
    return materialized


class StagingArea:
    """A temporary folder for intermediate tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession) -> None:
        self._files = FileSystemClient(spark)
        self.folder = new_temp_folder(spark, "staging")

    def __enter__(self) -> StagingArea:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._files.remove_folder(self.folder)

    def new_table(self) -> str:
        """Return a unique table path inside the staging folder."""
        return f"{self.folder}/{uuid.uuid4().hex}"

    def save(self, df: DataFrame, path: str | None = None) -> DataFrame:
        """Materialize ``df`` as a staging table that is readable until the ``with`` block exits."""
        return _write_and_read(df, path or self.new_table())
