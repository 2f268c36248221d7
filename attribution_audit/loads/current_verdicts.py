"""Maintain a table of one fraud verdict per device and event, upserted from new downloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attribution_audit.functions.events import is_conversion
from attribution_audit.operators.firsts import keep_first
from attribution_audit.operators.lookup import lookup_join
from attribution_audit.plans.devices import OUTCOME_COLUMNS
from attribution_audit.schemas import DEVICE_EVENT_KEYS
from attribution_audit.sinks.tables import KeyedTable
from attribution_audit.sinks.workspace import StagingArea, new_temp_folder
from attribution_audit.sources.downloads import parse_download_records
from attribution_audit.sources.tables import Renames, read_downloads, read_fraud


class CurrentVerdicts:
    """The table of current verdicts stored at ``path``.

    Each row tracks its initial verdict and the file that last updated it. Only a later file can
    update it again, so merges are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, DEVICE_EVENT_KEYS)

    def start(self, fraud: DataFrame) -> None:
        """Initialize the table with the first ingested verdict per key, unless it already exists."""
        if self.table.exists():
            return
        first_verdicts = keep_first(
            fraud.filter(is_conversion()), DEVICE_EVENT_KEYS, OUTCOME_COLUMNS
        )
        lineage_columns = {
            "file_id": F.lit(None).cast("bigint"),
            "initial": F.struct(*OUTCOME_COLUMNS),
        }
        self.table.replace(first_verdicts.withColumns(lineage_columns))

    def merge(self, downloads: DataFrame, renames: Renames = None) -> None:
        """Upsert the first record from each key's latest file. Only changed keys are written."""
        records = parse_download_records(downloads, renames=renames).filter(
            is_conversion()
        )
        precedence = F.struct("file_id", -F.col("record_no"))
        changes = (
            records.groupBy(*DEVICE_EVENT_KEYS)
            .agg(
                F.max_by(F.struct(*OUTCOME_COLUMNS, "file_id"), precedence).alias(
                    "change"
                )
            )
            .select(*DEVICE_EVENT_KEYS, "change.*")
        )
        with StagingArea(downloads.sparkSession) as staging:
            changes = staging.save(changes)
            target = self.table.read_matching(changes.select(*DEVICE_EVENT_KEYS))
            target = target.select(
                *DEVICE_EVENT_KEYS, "initial", F.col("file_id").alias("stored_file")
            )
            is_newer = F.col("stored_file").isNull() | (
                F.col("file_id") > F.col("stored_file")
            )
            self.table.upsert(
                lookup_join(changes, target, DEVICE_EVENT_KEYS, "left")
                .filter(is_newer)
                .drop("stored_file")
            )

    def read(self) -> DataFrame:
        """Return the verdicts, with ``outcome`` giving the net effect of all merges relative to the initial table."""
        outcome = (
            F.when(F.col("file_id").isNull(), "untouched")
            .when(F.col("initial").isNull(), "inserted")
            .when(F.col("initial") == F.struct(*OUTCOME_COLUMNS), "confirmed")
            .otherwise("updated")
        )
        columns = ("os", "event_name", "device_id", *OUTCOME_COLUMNS, "file_id")
        return self.table.read().select(*columns, outcome.alias("outcome"))


def fraud_verdict_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    renames: Renames = None,
) -> DataFrame:
    """Merge the fraud downloads into the stored verdicts, and show what each key's verdict became."""
    verdicts = CurrentVerdicts(spark, output or new_temp_folder(spark, "verdicts"))
    verdicts.start(read_fraud(spark, data_dir))
    verdicts.merge(read_downloads(spark, data_dir), renames)
    return verdicts.read()
