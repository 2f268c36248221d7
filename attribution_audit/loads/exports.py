"""Land raw fraud downloads as one table, setting aside what cannot be read."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from attribution_audit.functions.periods import PeriodBounds
from attribution_audit.schemas import TIME_COLUMNS
from attribution_audit.sinks.concurrent import run_concurrently
from attribution_audit.sinks.tables import StoredTable
from attribution_audit.sinks.workspace import StagingArea, materialize, new_temp_folder
from attribution_audit.sources.downloads import (
    REQUIRED_COLUMNS,
    parse_download_records,
    parse_downloads,
    parse_record_times,
)
from attribution_audit.sources.tables import Renames, read_downloads

log = logging.getLogger(__name__)

RECORD_KEY = ("file_id", "record_no")


def set_aside(unusable: DataFrame, output: str) -> None:
    """Store what is known of the files that give no records in ``unusable_downloads``, and warn if there are any."""
    table = StoredTable(unusable.sparkSession, f"{output}/unusable_downloads")
    observation = Observation()
    table.replace(unusable.observe(observation, F.count("*").alias("files")))
    if count := observation.get["files"]:
        log.warning(
            "%d downloads are unusable and their fraud is missing; see %s",
            count,
            table.versions.path,
        )


def land_downloads(
    downloads: DataFrame, output: str, renames: Renames = None
) -> DataFrame:
    """Store the ``records`` of all header layouts as one table, and the ``unusable_downloads`` beside it."""
    spark = downloads.sparkSession
    table = StoredTable(spark, f"{output}/records")
    with StagingArea(spark) as staging:
        parsed = parse_downloads(downloads, renames=renames).saved(staging)
        records = parsed.records().select(
            *RECORD_KEY, "os", "export_region", *REQUIRED_COLUMNS
        )
        run_concurrently(
            spark,
            [
                partial(table.replace, records),
                partial(set_aside, parsed.unusable(), output),
            ],
        )
    return table.read()


def localize_record_times(
    downloads: DataFrame, output: str, renames: Renames = None
) -> DataFrame:
    """Parse each record's timestamps into the reporting time zone and flag whether its event is ``in_period``.

    Records with a malformed value are also written to ``malformed_records`` with their raw text.
    """
    value_columns = (*TIME_COLUMNS, "detection_date", "malformed")
    requested_period = PeriodBounds(F.col("period_start"), F.col("period_end"))
    in_period = F.coalesce(requested_period.hold("event_time"), F.lit(False)).alias(
        "in_period"
    )
    is_malformed = F.col("malformed") > 0
    parsed = parse_record_times(parse_download_records(downloads, renames=renames))
    localized = materialize(
        parsed.select(
            *RECORD_KEY,
            *value_columns,
            in_period,
            "time_zone",
            F.when(is_malformed, F.col("raw")).alias("raw"),
        ),
        "record-times",
    )
    quarantine = StoredTable(downloads.sparkSession, f"{output}/malformed_records")
    quarantine.replace(
        localized.filter(is_malformed).select(
            *RECORD_KEY, "time_zone", "raw.*", "malformed"
        )
    )
    return localized.drop("time_zone", "raw")


def load_fraud_exports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    renames: Renames = None,
) -> DataFrame:
    """Load fraud downloads with drifting headers into one table, without their personal-data columns."""
    return land_downloads(
        read_downloads(spark, data_dir),
        output or new_temp_folder(spark, "exports"),
        renames,
    )


def fraud_times_to_moscow(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    renames: Renames = None,
) -> DataFrame:
    """Convert the timestamps of downloaded records to Moscow time and quarantine malformed records."""
    return localize_record_times(
        read_downloads(spark, data_dir),
        output or new_temp_folder(spark, "exports"),
        renames,
    )
