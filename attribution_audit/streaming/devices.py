"""Per-device streaming jobs: sessionization and detection of stalled registrations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from attribution_audit.functions.events import (
    conversion_bit,
    credited_partner,
    all_not_null,
    has_event_name,
)
from attribution_audit.functions.measures import min_if
from attribution_audit.functions.times import (
    MINUTE,
    days,
    start_of_day,
    seconds,
    time_bucket_index,
)
from attribution_audit.operators.firsts import first_value_where
from attribution_audit.schemas import DEVICE_KEYS
from attribution_audit.settings import (
    CONVERSION_WINDOW_DAYS,
    DEFAULT_OBSERVED_UNTIL,
    FIRST_DEPOSIT,
    REGISTRATION,
)
from attribution_audit.sinks.tables import KeyedTable
from attribution_audit.sources.tables import EVENTS
from attribution_audit.streaming.job import StreamJob, upsert_into
from attribution_audit.streaming.replay import replay

# An inactivity gap longer than this ends a session.
SESSION_GAP_SECONDS = 30 * MINUTE


class DeviceSessions(StreamJob):
    """Groups each device's events into sessions.

    State is keyed by device and time slot. The slot length equals the session gap, so events in a slot
    always share a session, a late row updates only one slot, and a hot key is spread over many tasks.
    Adjacent slots are merged on read; a device has at most 48 slots per day.
    """

    inputs = {EVENTS: (*DEVICE_KEYS, "event_name", "event_time")}

    @property
    def slots(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.path}/slots", [*DEVICE_KEYS, "slot"])

    def writer(self, events: DataFrame) -> DataStreamWriter:
        slots = (
            events.filter(all_not_null("device_id", "event_time"))
            .groupBy(
                *DEVICE_KEYS,
                time_bucket_index(F.col("event_time"), SESSION_GAP_SECONDS).alias(
                    "slot"
                ),
            )
            .agg(
                F.min("event_time").alias("first_time"),
                F.max("event_time").alias("last_time"),
                F.count("*").alias("events"),
                F.bit_or(conversion_bit()).alias("conversions"),
            )
        )
        return upsert_into(self.slots, slots)

    def read(self) -> DataFrame:
        device_window = Window.partitionBy(*DEVICE_KEYS).orderBy("slot")
        exceeds_gap = F.col("first_time") > F.lag("last_time").over(
            device_window
        ) + seconds(SESSION_GAP_SECONDS)
        return (
            self.slots.read()
            .withColumn("after_gap", exceeds_gap)
            .withColumn("session_no", F.count_if("after_gap").over(device_window))
            .groupBy("os", "device_id", "session_no")
            .agg(
                F.min("first_time").alias("session_start"),
                F.max("last_time").alias("session_end"),
                F.sum("events").alias("event_count"),
                F.bit_count(F.bit_or("conversions"))
                .cast("bigint")
                .alias("conversion_kinds"),
            )
            .drop("session_no")
        )


class StalledRegistrations(StreamJob):
    """Tracks registered devices to find those with no first deposit within the conversion window."""

    inputs = {
        EVENTS: (
            "ingest_seq",
            *DEVICE_KEYS,
            "event_name",
            "install_time",
            "event_time",
            "partner",
            "media_source",
        )
    }

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        today: date = DEFAULT_OBSERVED_UNTIL,
    ) -> None:
        super().__init__(spark, path)
        self.today = today
        self.devices = KeyedTable(spark, f"{self.path}/devices", DEVICE_KEYS)

    def writer(self, events: DataFrame) -> DataStreamWriter:
        deadline = (F.col("install_time") + days(CONVERSION_WINDOW_DAYS)).alias(
            "deadline"
        )
        devices = (
            events.filter(
                all_not_null("device_id")
                & F.col("event_name").isin(REGISTRATION, FIRST_DEPOSIT)
            )
            .groupBy(*DEVICE_KEYS)
            .agg(
                first_value_where(
                    F.struct(credited_partner(), deadline), has_event_name(REGISTRATION)
                ).alias("registration"),
                min_if(has_event_name(FIRST_DEPOSIT), "event_time").alias(
                    "deposited_at"
                ),
            )
        )
        return upsert_into(
            self.devices, devices.select(*DEVICE_KEYS, "registration.*", "deposited_at")
        )

    def read(self) -> DataFrame:
        """Return the devices whose conversion window closed by the start of ``today`` with no deposit in it."""
        missed_deadline = F.col("deposited_at").isNull() | (
            F.col("deposited_at") >= F.col("deadline")
        )
        stalled = self.devices.read().filter(
            (F.col("deadline") <= start_of_day(self.today)) & missed_deadline
        )
        return stalled.select(
            "os",
            "device_id",
            "partner",
            "deadline",
            F.col("deposited_at").alias("late_ftd1_time"),
        )


def stream_device_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize the event stream, which helps detect entire funnels completed in one short session."""
    return replay(DeviceSessions(spark, output), data_dir)


def stream_stalled_registrations(
    spark: SparkSession,
    data_dir: str,
    observed_until: date = DEFAULT_OBSERVED_UNTIL,
    output: str | None = None,
) -> DataFrame:
    """Stream all events and return registered devices whose conversion window expired without a first deposit."""
    return replay(StalledRegistrations(spark, output, observed_until), data_dir)
