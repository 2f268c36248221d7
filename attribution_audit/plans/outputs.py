"""Storage layouts for the report tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attribution_audit.schemas import PLATFORM_KEYS, SLICE_KEYS, VARIANT_KEYS
from attribution_audit.sinks.spreads import even_files, one_file_per_folder
from attribution_audit.sinks.tables import StoredTable

# Partition column derived from the partner name at write time. Not part of the report schema.
PARTNER_FOLDER = "partner_folder"


@dataclass(frozen=True)
class ReportTable:
    """A table's name, partition columns, repartitioning strategy and sort order within files."""

    name: str
    folders: tuple[str, ...]
    spread: Callable[[DataFrame, Sequence[str]], DataFrame]
    order: tuple[str, ...] = ()

    def under(self, spark: SparkSession, output: str) -> StoredTable:
        return StoredTable(spark, f"{output}/{self.name}", self.folders)

    def read(self, spark: SparkSession, output: str) -> DataFrame:
        return self.under(spark, output).read().drop(PARTNER_FOLDER)

    def write(self, df: DataFrame, output: str) -> StoredTable:
        """Overwrite the table under ``output`` with ``df``."""
        if PARTNER_FOLDER in self.folders:
            df = df.withColumn(PARTNER_FOLDER, partner_folder(F.col("partner")))
        table = self.under(df.sparkSession, output)
        table.replace(
            self.spread(df, self.folders).sortWithinPartitions(
                *self.folders, *self.order
            )
        )
        return table

    def per_variant(self) -> ReportTable:
        """Return this layout with any partition columns after the variant keys used as sort columns instead."""
        if self.folders[: len(VARIANT_KEYS)] != VARIANT_KEYS:
            return self
        return replace(
            self,
            folders=VARIANT_KEYS,
            order=(*self.folders[len(VARIANT_KEYS) :], *self.order),
        )


USER_EVENTS = ReportTable("user_events", SLICE_KEYS, even_files)
PARTNER_LIST = ReportTable(
    "partner_list", PLATFORM_KEYS, one_file_per_folder, ("partner",)
)
SEGMENTS = ReportTable(
    "partner_segments", (PARTNER_FOLDER,), even_files, (*SLICE_KEYS, "segment")
)
SUMMARY = ReportTable("partner_summary", SLICE_KEYS, one_file_per_folder, ("position",))
CHARTS = ReportTable(
    "partner_chart_series", SLICE_KEYS, one_file_per_folder, ("position", "series")
)
PIVOT = ReportTable(
    "partner_pivot", PLATFORM_KEYS, one_file_per_folder, ("is_total", "partner")
)

TABLES = {
    table.name: table
    for table in (USER_EVENTS, PARTNER_LIST, SEGMENTS, SUMMARY, CHARTS, PIVOT)
}


def partner_folder(partner: Column) -> Column:
    """Build a partner's directory name from a readable slug and a hash of the exact name.

    Raw names are unsafe as directory names. They may be empty or very long, or differ only in case or
    Unicode normalization form, which some file systems do not distinguish.
    """
    slug = F.substring(F.regexp_replace(partner, "[^A-Za-z0-9]+", "_"), 1, 40)
    return F.concat_ws("-", slug, F.substring(F.sha2(partner, 256), 1, 16))


def read_partner_segments(spark: SparkSession, output: str, partner: str) -> DataFrame:
    """Read one partner's published segments from its partition.

    Rows are sorted by variant, platform, event and segment, so filters on those benefit from data skipping.
    """
    segments = SEGMENTS.under(spark, output).read()
    matches_partner = (F.col(PARTNER_FOLDER) == partner_folder(F.lit(partner))) & (
        F.col("partner") == partner
    )
    return segments.filter(matches_partner).drop(PARTNER_FOLDER)
