"""Streaming jobs that deduplicate conversions and maintain hourly conversion counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from attribution_audit.functions.events import (
    credited_partner,
    event_fingerprint,
    all_not_null,
    is_conversion,
    salt,
    within_window,
)
from attribution_audit.schemas import SOURCE_COLUMNS, to_ddl
from attribution_audit.settings import HOME_COUNTRY
from attribution_audit.sinks.tables import KeyedTable
from attribution_audit.sources.tables import EVENTS
from attribution_audit.streaming.job import DEDUP_SALT_BUCKETS, StreamJob, upsert_into
from attribution_audit.streaming.replay import replay


class DistinctConversions(StreamJob):
    """Appends each conversion event to a table exactly once. State holds only the events' fingerprints."""

    inputs = {EVENTS: ("ingest_seq", "os", *SOURCE_COLUMNS)}

    def writer(self, events: DataFrame) -> DataStreamWriter:
        deduplicated = (
            events.filter(is_conversion())
            .withColumns(
                {"fingerprint": event_fingerprint(), "salt": salt(DEDUP_SALT_BUCKETS)}
            )
            .dropDuplicates(["fingerprint", "salt"])
            .dropDuplicates(["fingerprint"])
            .select("os", *SOURCE_COLUMNS)
        )
        return deduplicated.writeStream.format("parquet").option(
            "path", f"{self.path}/conversions"
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(
            to_ddl({"os": "string", **SOURCE_COLUMNS})
        ).parquet(f"{self.path}/conversions")


class HourlyConversions(StreamJob):
    """Upserts conversion counts per hour, platform, event and partner. Late rows update their event-time window."""

    inputs = {
        EVENTS: (
            "os",
            "event_name",
            "install_time",
            "event_time",
            "partner",
            "media_source",
            "country_code",
        )
    }

    @property
    def hours(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.path}/hours",
            ["hour_start", "os", "event_name", "partner"],
        )

    def writer(self, events: DataFrame) -> DataStreamWriter:
        counts = (
            events.filter(is_conversion() & all_not_null("event_time"))
            .groupBy(
                F.window("event_time", "1 hour"), "os", "event_name", credited_partner()
            )
            .agg(
                F.count("*").alias("deliveries"),
                F.count_if(within_window()).alias("in_window"),
                F.count_if(F.col("country_code") == HOME_COUNTRY).alias("from_ru"),
            )
        )
        return upsert_into(
            self.hours,
            counts.select(F.col("window.start").alias("hour_start"), "*").drop(
                "window"
            ),
        )

    def read(self) -> DataFrame:
        return self.hours.read()


def stream_distinct_conversions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all events into a table of distinct conversions, dropping duplicates no matter how late they arrive."""
    return replay(DistinctConversions(spark, output), data_dir)


def stream_hourly_conversions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all events into hourly conversion counts, including the count within the conversion window."""
    return replay(HourlyConversions(spark, output), data_dir)
