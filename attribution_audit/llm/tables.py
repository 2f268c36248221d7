"""Helpers for reading and sampling corpus tables and materializing intermediate results."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attribution_audit.session import session_options
from attribution_audit.sinks.workspace import materialize
from attribution_audit.sources.tables import table_path

_LOW_MEMORY_WRITE_CONF = {
    # Shuffle files can be as large as the corpus and are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # The JVM and the Python worker each retain an off-heap buffer sized for a full batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Rows can be several megabytes, and by default Parquet buffers 100 of them before checking the page size.
    "parquet.page.size.row.check.min": "1",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``embeddings`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def hash_sample(df: DataFrame, size: int, *columns: str) -> DataFrame:
    """Sample up to ``size`` rows with the lowest hash of ``columns``, independent of partitioning."""
    sample_hash = F.xxhash64(F.lit("sample"), *columns)
    # Prefilter to about 2 * ``size`` rows in total. With only a limit, every task would send ``size`` rows to one node.
    is_candidate = sample_hash / 2.0**64 + 0.5 <= (2 * size + 100) / max(df.count(), 1)
    return df.filter(is_candidate).orderBy(sample_hash).limit(size)


def low_memory_writes(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that enables small write buffers, zstd compression and shuffle file cleanup."""
    return session_options(spark, _LOW_MEMORY_WRITE_CONF)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` to shared storage so that it is computed once and survives executor loss."""
    with low_memory_writes(df.sparkSession):
        return materialize(df, purpose)
