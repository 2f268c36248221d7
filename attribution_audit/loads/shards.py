"""Load date-suffixed event shards into a single table partitioned by platform and date."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attribution_audit.functions.events import all_not_null, is_conversion
from attribution_audit.functions.periods import PeriodBounds
from attribution_audit.functions.shards import shard_date
from attribution_audit.schemas import EVENT_COLUMNS
from attribution_audit.settings import Period
from attribution_audit.sinks.concurrent import run_concurrently
from attribution_audit.sinks.spreads import even_files
from attribution_audit.sinks.tables import KeyedTable, StoredTable
from attribution_audit.sinks.workspace import new_temp_folder
from attribution_audit.sources.tables import EVENTS, require_columns, table_path

SHARD_KEY = ("os", "shard_date")


class LandedEvents:
    """The landing table under ``path``, plus a quarantine table for rows without a valid shard date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.dated = StoredTable(spark, f"{path}/events", SHARD_KEY)
        self.quarantine = KeyedTable(spark, f"{path}/quarantine", ["ingest_seq"])

    def load(self, events: DataFrame) -> None:
        """Write ``events`` unchanged, overwriting only the platform and date partitions they cover."""
        df = require_columns(events, EVENT_COLUMNS).withColumn(
            "shard_date", shard_date()
        )
        has_shard_date = all_not_null("shard_date")
        run_concurrently(
            events.sparkSession,
            [
                partial(
                    self.dated.replace_folders,
                    even_files(df.filter(has_shard_date), SHARD_KEY),
                ),
                partial(
                    self.quarantine.upsert,
                    even_files(df.filter(~has_shard_date), ["os"]),
                ),
            ],
        )

    def read(self, period: Period | None = None) -> DataFrame:
        """Read all landed rows, or only the shards for ``period`` using partition pruning."""
        dated = self.dated.read()
        quarantined = self.quarantine.read()
        if period is not None:
            bounds = PeriodBounds.of(period)
            dated = dated.filter(
                F.col("shard_date").between(bounds.start, bounds.day_after)
            )
            quarantined = quarantined.filter(bounds.hold_shard())
        return dated.unionByName(quarantined)

    def inventory(self) -> DataFrame:
        """Summarise the stored rows by platform and date. Quarantined rows have a null date."""
        return (
            self.read()
            .groupBy(*SHARD_KEY)
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(is_conversion()).alias("conversion_rows"),
                F.count_distinct("shard_suffix").alias("suffixes"),
                F.min("ingest_seq").alias("first_seq"),
                F.max("ingest_seq").alias("last_seq"),
            )
        )


def land_event_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all delivered events, partitioned by platform and date, and return a summary of the stored rows."""
    landed = LandedEvents(spark, output or new_temp_folder(spark, "landed"))
    # Read without the declared schema, which would silently fill a missing column with nulls.
    landed.load(spark.read.parquet(table_path(data_dir, EVENTS)))
    return landed.inventory()
