"""Streaming alerts for conversions that match a fraud verdict and for sites with bursts of fast registrations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from attribution_audit.functions.events import (
    credited_partner,
    all_not_null,
    is_placeholder_id,
    is_conversion,
    is_fast_registration,
    is_fraud,
    has_event_name,
    salt,
)
from attribution_audit.functions.times import HOUR, MINUTE, seconds, time_bucket_index
from attribution_audit.schemas import DEVICE_KEYS, DEVICE_EVENT_KEYS, to_ddl
from attribution_audit.settings import REGISTRATION
from attribution_audit.sinks.tables import KeyedTable, StoredTable
from attribution_audit.sinks.workspace import StagingArea
from attribution_audit.sources.tables import EVENTS, FRAUD
from attribution_audit.streaming.job import DEDUP_SALT_BUCKETS, StreamJob, upsert_into
from attribution_audit.streaming.replay import replay

# Maximum clock skew allowed between the two feeds.
MATCH_TOLERANCE_SECONDS = 5 * MINUTE
MATCH_SLOT_SECONDS = 2 * MATCH_TOLERANCE_SECONDS
MATCH_SALT_BUCKETS = 8

# A device is treated as a hot key from the first batch in which its conversion count exceeds this.
HOT_DEVICE_EVENT_THRESHOLD = 1_000

ALERT_COLUMNS = {
    "event_seq": "bigint",
    "fraud_seq": "bigint",
    "os": "string",
    "device_id": "string",
    "event_name": "string",
    "event_time": "timestamp_ntz",
    "partner": "string",
    "fraud_reason": "string",
}

BURST_WINDOW_SECONDS = HOUR
BURST_STEP_SECONDS = 15 * MINUTE
BURST_MIN_FAST_DEVICES = 3


class FraudMatches(StreamJob):
    """Appends an alert for each conversion and fraud verdict that match within the tolerance, in any arrival order.

    Candidate rows are stored in the ``seen`` state table, and each batch is joined to itself and to the
    stored rows in its time range. The join key includes a time slot, so only rows close in time are
    compared. To handle skew from heavily duplicated events, a hot device's events are also salted across
    ``salts`` buckets, with the verdict replicated to each. Increase ``salts`` if ten minutes of one device's
    events would overload that many tasks. The value is fixed once the job has first started.
    """

    inputs = {
        EVENTS: (
            "ingest_seq",
            *DEVICE_EVENT_KEYS,
            "event_time",
            "partner",
            "media_source",
        ),
        FRAUD: ("ingest_seq", *DEVICE_EVENT_KEYS, "event_time", "fraud_reason"),
    }

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        salts: int = MATCH_SALT_BUCKETS,
    ) -> None:
        super().__init__(spark, path)
        self.salts = salts
        self.seen = StoredTable(spark, f"{self.path}/seen", ["feed"])
        self.alerts = StoredTable(spark, f"{self.path}/alerts")

    def rules(self) -> dict[str, int | str]:
        return {
            "salts": self.salts,
            "slot_seconds": MATCH_SLOT_SECONDS,
            "state": "table",
        }

    def writer(self, events: DataFrame, fraud: DataFrame) -> DataStreamWriter:
        can_match = (
            is_conversion()
            & ~is_placeholder_id("device_id")
            & all_not_null("event_time")
        )
        slot = time_bucket_index(F.col("event_time"), MATCH_SLOT_SECONDS)
        common_columns = (
            "ingest_seq",
            *DEVICE_EVENT_KEYS,
            "event_time",
            slot.alias("slot"),
        )
        conversions = events.filter(can_match).select(
            F.lit(EVENTS).alias("feed"), *common_columns, credited_partner()
        )
        verdicts = fraud.filter(can_match & is_fraud()).select(
            F.lit(FRAUD).alias("feed"), *common_columns, "fraud_reason"
        )
        return conversions.unionByName(
            verdicts, allowMissingColumns=True
        ).writeStream.foreachBatch(self._take_batch)

    def read(self) -> DataFrame:
        return (
            self.alerts.read()
            if self.alerts.exists()
            else self.spark.createDataFrame([], to_ddl(ALERT_COLUMNS))
        )

    def _take_batch(self, batch: DataFrame, batch_id: int) -> None:
        with StagingArea(self.spark) as staging:
            # Read back in the job's session rather than the stream's, so the joins use adaptive query execution.
            batch.write.parquet(path := staging.new_table())
            incoming = self.spark.read.schema(batch.schema).parquet(path)
            hot_keys = staging.save(
                self._busy_devices(incoming).withColumn("is_busy", F.lit(True))
            )
            salt_expr = F.when(
                F.col("is_busy") & (F.col("feed") == EVENTS), salt(self.salts)
            ).otherwise(0)
            salted = (
                incoming.join(hot_keys, list(DEVICE_KEYS), "left")
                .withColumn("salt", salt_expr)
                .drop("is_busy")
            )
            state = (
                self._seen_around(incoming) if self.seen.exists() else salted.limit(0)
            )
            alerts = self._match(salted, salted.unionByName(state), hot_keys).union(
                self._match(state, salted, hot_keys)
            )
            # Write alerts first: they depend on the state of ``seen`` before this batch.
            self.alerts.append_batch(alerts, batch_id)
            self.seen.append_batch(salted, batch_id)

    def _busy_devices(self, incoming: DataFrame) -> DataFrame:
        """Return the hot device keys: those over the threshold in this batch or salted in an earlier one."""
        counts = incoming.filter(F.col("feed") == EVENTS).groupBy(*DEVICE_KEYS).count()
        hot_keys = counts.filter(F.col("count") > HOT_DEVICE_EVENT_THRESHOLD).select(
            *DEVICE_KEYS
        )
        if not self.seen.exists():
            return hot_keys
        return hot_keys.union(
            self.seen.read().filter(F.col("salt") > 0).select(*DEVICE_KEYS)
        ).distinct()

    def _seen_around(self, incoming: DataFrame) -> DataFrame:
        """Read state rows within one slot of the batch's slot range. Predicate pushdown skips other row groups."""
        min_slot, max_slot = incoming.agg(F.min("slot") - 1, F.max("slot") + 1).first()
        return self.seen.read().filter(F.col("slot").between(min_slot, max_slot))

    def _match(
        self, event_source: DataFrame, verdict_source: DataFrame, hot_keys: DataFrame
    ) -> DataFrame:
        """Join conversions in ``event_source`` to verdicts in ``verdict_source`` within the time tolerance."""
        time = F.col("event_time")
        tolerance = seconds(MATCH_TOLERANCE_SECONDS)
        conversions = event_source.filter(F.col("feed") == EVENTS).select(
            F.col("ingest_seq").alias("event_seq"),
            *DEVICE_EVENT_KEYS,
            "event_time",
            "partner",
            "slot",
            "salt",
        )
        # A verdict's tolerance interval is one slot wide, so its bounds identify the two slots it overlaps.
        slots = (
            time_bucket_index(bound, MATCH_SLOT_SECONDS)
            for bound in (time - tolerance, time + tolerance)
        )
        max_salt = F.when(F.col("is_busy"), self.salts - 1).otherwise(0).cast("bigint")
        verdicts = (
            verdict_source.filter(F.col("feed") == FRAUD)
            .join(hot_keys, list(DEVICE_KEYS), "left")
            .select(
                F.col("ingest_seq").alias("fraud_seq"),
                *DEVICE_EVENT_KEYS,
                time.alias("verdict_time"),
                "fraud_reason",
                F.explode(F.array(*slots)).alias("slot"),
                F.explode(F.sequence(F.lit(0), max_salt)).alias("salt"),
            )
        )
        return (
            conversions.join(verdicts, [*DEVICE_EVENT_KEYS, "slot", "salt"])
            .filter(F.col("verdict_time").between(time - tolerance, time + tolerance))
            .select(*ALERT_COLUMNS)
        )


class SiteBursts(StreamJob):
    """Counts each site's registering devices, and the implausibly fast ones, over one-hour sliding windows."""

    inputs = {
        EVENTS: (
            "ingest_seq",
            *DEVICE_KEYS,
            "site_id",
            "event_name",
            "install_time",
            "event_time",
        )
    }

    @property
    def windows(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.path}/windows", ["site_id", "window_start"]
        )

    def writer(self, events: DataFrame) -> DataStreamWriter:
        step = time_bucket_index(F.col("event_time"), BURST_STEP_SECONDS)
        registrations = (
            events.filter(
                has_event_name(REGISTRATION)
                & all_not_null("site_id", "device_id", "event_time")
            )
            .withColumns(
                {
                    "step": step,
                    "is_fast": is_fast_registration(),
                    "salt": salt(DEDUP_SALT_BUCKETS),
                }
            )
            .dropDuplicates([*DEVICE_KEYS, "site_id", "step", "is_fast", "salt"])
        )
        # Streaming lacks distinct counts, so deduplicate to one row per device and window, plus one if it was fast.
        window = F.window(
            "event_time",
            f"{BURST_WINDOW_SECONDS} seconds",
            f"{BURST_STEP_SECONDS} seconds",
        )
        fast_flags = F.when(F.col("is_fast"), F.lit([False, True])).otherwise(
            F.lit([False])
        )
        counts = (
            registrations.select(
                *DEVICE_KEYS,
                "site_id",
                "is_fast",
                window["start"].alias("window_start"),
            )
            .withColumn("as_fast", F.explode(fast_flags))
            .dropDuplicates([*DEVICE_KEYS, "site_id", "window_start", "as_fast"])
            .groupBy("site_id", "window_start")
            .agg(
                F.count_if(~F.col("as_fast")).alias("devices"),
                F.count_if("as_fast").alias("fast_devices"),
            )
        )
        return upsert_into(
            self.windows, counts.filter(F.col("fast_devices") >= BURST_MIN_FAST_DEVICES)
        )

    def read(self) -> DataFrame:
        """Return windows where fast devices meet the minimum count and make up more than half of all devices."""
        return self.windows.read().filter(F.col("fast_devices") * 2 > F.col("devices"))


def stream_fraud_match(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    salts: int = MATCH_SALT_BUCKETS,
) -> DataFrame:
    """Stream both feeds and alert on every conversion that matches a fraud verdict within five minutes."""
    return replay(FraudMatches(spark, output, salts), data_dir)


def stream_site_burst_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all events and alert on sites with bursts of fast registrations, without waiting for fraud verdicts."""
    return replay(SiteBursts(spark, output), data_dir)
