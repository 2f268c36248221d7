"""Checks on the raw fraud downloads, since fraud in a bad file is reported as clean."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attribution_audit.settings import EXPORT_ROW_LIMIT
from attribution_audit.sources.downloads import validate_downloads, parse_downloads
from attribution_audit.sources.tables import Renames, read_downloads


def audit_download_files(
    downloads: DataFrame, row_limit: int = EXPORT_ROW_LIMIT, renames: Renames = None
) -> DataFrame:
    """Return each file's ``status``, ``missing`` required columns, record count and fraud reason count.

    A usable file can still have a warning status: ``no_records``, ``at_cap`` or ``short_records``.
    """
    is_record = F.col("record_no") > 0
    missing_columns = F.when(
        F.col("problem") == "missing_columns", F.array_join("missing", ",")
    )
    file_stats = (
        parse_downloads(downloads, ["fraud_reason"], renames)
        .rows.groupBy("file_id", "problem", missing_columns.alias("missing"))
        .agg(
            F.count_if(is_record).alias("record_count"),
            F.count("fraud_reason").alias("reason_count"),
            F.bool_or(is_record & F.col("is_short")).alias("has_short"),
        )
    )
    warning = (
        F.when(F.col("record_count") == 0, "no_records")
        .when(F.col("record_count") >= row_limit, "at_cap")
        .when(F.col("has_short"), "short_records")
    )
    status = F.coalesce("problem", warning, F.lit("ok")).alias("status")
    return file_stats.select(
        "file_id", status, "missing", "record_count", "reason_count"
    )


def profile_header_drift(downloads: DataFrame, renames: Renames = None) -> DataFrame:
    """Return export counts, header position range and first and last seen times per platform and column name.

    A response counts as an export if its header has ``device_id``.
    """
    header_columns = (
        validate_downloads(downloads, renames)
        .filter(F.array_contains("header", "device_id"))
        .withColumn("column_name", F.explode(F.array_distinct("header")))
        .withColumn("place", F.array_position("header", F.col("column_name")))
    )
    column_stats = header_columns.groupBy("os", "column_name").agg(
        F.count("*").alias("files_with"),
        F.min("place").alias("first_place"),
        F.max("place").alias("last_place"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
    # Every export has device_id, so the highest per-column count equals the number of exports.
    export_count = F.max("files_with").over(Window.partitionBy("os"))
    return column_stats.select(
        "os",
        "column_name",
        "files_with",
        (export_count - F.col("files_with")).alias("files_without"),
        "first_place",
        "last_place",
        "first_seen",
        "last_seen",
    )


def export_file_audit(
    spark: SparkSession, data_dir: str, renames: Renames = None
) -> DataFrame:
    """Find fraud downloads that failed, lost columns, were cut off or reached the row limit."""
    return audit_download_files(read_downloads(spark, data_dir), renames=renames)


def export_header_drift(
    spark: SparkSession, data_dir: str, renames: Renames = None
) -> DataFrame:
    """Show which columns came, went or moved across the fraud downloads."""
    return profile_header_drift(read_downloads(spark, data_dir), renames)
