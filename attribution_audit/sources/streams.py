"""Streaming file sources for Parquet landing folders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from attribution_audit.schemas import to_ddl
from attribution_audit.sources.tables import TABLE_COLUMNS

MAX_FILES_PER_BATCH = 4096


def read_stream(
    spark: SparkSession,
    table: str,
    folder: str,
    columns: Sequence[str],
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream ``columns`` of an input table from ``folder``, using their declared types."""
    schema = to_ddl({name: TABLE_COLUMNS[table][name] for name in columns})
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )
