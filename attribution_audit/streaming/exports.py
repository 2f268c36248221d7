"""Pick up fraud downloads as they land."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from attribution_audit.functions.events import all_not_null
from attribution_audit.schemas import DOWNLOAD_COLUMNS
from attribution_audit.sinks.concurrent import run_concurrently
from attribution_audit.sinks.tables import StoredTable
from attribution_audit.sinks.workspace import StagingArea
from attribution_audit.sources.downloads import parse_downloads
from attribution_audit.sources.tables import DOWNLOADS, Renames
from attribution_audit.streaming.job import StreamJob
from attribution_audit.streaming.replay import replay

REQUEST_KEYS = ("os", "export_region", "period_start")


class ExportIngest(StreamJob):
    """Appends each valid download to ``records`` exactly once and logs every download in ``files``.

    The log also serves as the quarantine table: it retains each rejected file's error and raw text.
    """

    inputs = {DOWNLOADS: tuple(DOWNLOAD_COLUMNS)}

    def __init__(
        self, spark: SparkSession, path: str | None = None, renames: Renames = None
    ) -> None:
        super().__init__(spark, path)
        self.renames = renames
        self.records = StoredTable(spark, f"{self.path}/records")
        self.files = StoredTable(spark, f"{self.path}/files")

    def writer(self, downloads: DataFrame) -> DataStreamWriter:
        return downloads.writeStream.foreachBatch(self.store_batch)

    def store_batch(self, downloads: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently, skipping any table that already contains it."""
        with StagingArea(self.spark) as staging:
            parsed = parse_downloads(downloads, renames=self.renames).saved(staging)
            rows_by_table = {self.records: parsed.records(), self.files: parsed.files()}
            run_concurrently(
                self.spark,
                [
                    partial(table.append_batch, df, batch_id)
                    for table, df in rows_by_table.items()
                ],
            )

    def rejected(self) -> DataFrame:
        return self.files.read().filter(all_not_null("problem"))

    def read(self) -> DataFrame:
        """Return per-request counts of accepted and rejected files and of ingested records, reasons and devices."""
        files = self.files.read().select(
            *REQUEST_KEYS, F.col("problem").isNull().alias("accepted")
        )
        records = self.records.read().select(
            *REQUEST_KEYS, "record_no", "fraud_reason", "device_id"
        )
        return (
            files.unionByName(records, allowMissingColumns=True)
            .groupBy(*REQUEST_KEYS)
            .agg(
                F.count_if("accepted").alias("accepted_files"),
                F.count_if(~F.col("accepted")).alias("rejected_files"),
                F.count("record_no").alias("record_count"),
                F.count("fraud_reason").alias("reason_count"),
                F.count_distinct("device_id").alias("devices"),
            )
        )


def stream_export_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    renames: Renames = None,
) -> DataFrame:
    """Stream all fraud downloads into a table of records, setting bad files aside, and return the ledger."""
    return replay(ExportIngest(spark, output, renames), data_dir)
