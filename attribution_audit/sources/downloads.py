"""Parse raw downloads of the tracker's fraud export into records.

A download is the tracker's raw response: usually CSV, with columns added, removed or reordered from
day to day, and sometimes an error page or a truncated response. Each file is therefore parsed
using its own header, and is accepted or rejected as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attribution_audit.functions import csv_text
from attribution_audit.functions.times import parse_date, parse_time
from attribution_audit.schemas import DOWNLOAD_COLUMNS, TIME_COLUMNS
from attribution_audit.settings import REPORT_TIME_ZONE
from attribution_audit.sinks.files import FileSystemClient
from attribution_audit.sinks.workspace import StagingArea
from attribution_audit.sources.tables import Renames, normalize_rename_keys

# A file missing any of these columns is invalid.
REQUIRED_COLUMNS = (
    "device_id",
    "attributed_touch_time",
    "install_time",
    "event_time",
    "event_name",
    "country_code",
    "fraud_reason",
    "detection_date",
    "rejected_reason_value",
)

# Strings that represent null in an export.
NULL_TOKENS = ("", "N/A", "n/a", "NA", "NULL", "null", "NaN", "nan", "None")

# <file_id>_<os>_<export_region>_<period_start>_<period_end>[_UTC].csv
_FILE_NAME_PATTERN = (
    r"/([0-9]+)_([^_/]+)_([^_/]+)_([0-9-]{10})_([0-9-]{10})(_UTC)?\.csv$"
)


def read_download_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of CSV files as a downloads table.

    File names encode the request parameters, as in ``17_iOS_ru_2024-03-01_2024-03-31.csv``, where 17
    is the file's sequence number in storage order. A ``_UTC`` suffix marks timestamps in UTC rather than
    the report time zone. A CSV file with an unexpected name fails the job instead of being skipped.
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder)
    )
    contents = files.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("content").cast("string").alias("csv_text"),
        F.col("modificationTime").cast("timestamp_ntz").alias("fetched_at"),
    )
    # Spark lists zero-byte files but does not scan them. Add them back so empty responses are reported.
    empty_files = [
        (path, "")
        for path in FileSystemClient(spark).empty_files(folder)
        if path.endswith(".csv")
    ]
    downloads = contents.unionByName(
        spark.createDataFrame(empty_files, "path string, csv_text string"), True
    )

    def extract_name_part(group: int) -> Column:
        name_error = F.raise_error(
            F.concat(F.lit("unexpected download name: "), "path")
        )
        return F.when(
            F.col("path").rlike(_FILE_NAME_PATTERN),
            F.regexp_extract("path", _FILE_NAME_PATTERN, group),
        ).otherwise(name_error)

    request_columns = ("file_id", "os", "export_region", "period_start", "period_end")
    return downloads.withColumns(
        {
            **{
                name: extract_name_part(i).cast(DOWNLOAD_COLUMNS[name])
                for i, name in enumerate(request_columns, 1)
            },
            "time_zone": F.when(extract_name_part(6) == "_UTC", "UTC").otherwise(
                REPORT_TIME_ZONE
            ),
        }
    ).select(*DOWNLOAD_COLUMNS)


def validate_downloads(downloads: DataFrame, renames: Renames = None) -> DataFrame:
    """Validate each file, adding its ``header``, a ``renamed`` flag, ``missing`` required columns and a ``problem``.

    ``renamed`` is true if ``renames`` changed the header. ``problem`` is null for a valid file, otherwise
    ``empty``, ``not_an_export``, ``missing_columns`` or ``broken_quotes``.
    """
    text = F.col("csv_text")
    missing_count = F.size("missing")
    problem = (
        F.when(F.col("header").isNull(), "empty")
        .when(missing_count == len(REQUIRED_COLUMNS), "not_an_export")
        .when(missing_count > 0, "missing_columns")
        .when(csv_text.ends_inside_quotes(text), "broken_quotes")
    )
    return (
        downloads.withColumn(
            "written",
            _evaluate_once(csv_text.column_names(csv_text.extract_header(text))),
        )
        .withColumn(
            "header",
            csv_text.rename_columns(F.col("written"), normalize_rename_keys(renames)),
        )
        .withColumn("renamed", ~F.col("header").eqNullSafe(F.col("written")))
        .withColumn(
            "missing",
            F.array_except(
                F.lit(sorted(REQUIRED_COLUMNS)), F.coalesce("header", F.array())
            ),
        )
        .withColumn("problem", problem)
        .drop("written")
    )


class ParsedDownloads:
    """File metadata and records from a single parse. Materialize ``rows`` before using both.

    ``rows`` has one row per file, with ``record_no`` 0, and one row per record of each valid file.
    """

    FILE_COLUMNS = ("csv_text", "renamed", "missing", "problem")

    def __init__(self, rows: DataFrame) -> None:
        self.rows = rows

    def saved(self, staging: StagingArea) -> ParsedDownloads:
        return ParsedDownloads(staging.save(self.rows))

    def files(self) -> DataFrame:
        """Return every file with its validation results. Only invalid files retain ``csv_text``."""
        return self.rows.filter("record_no = 0").select(
            *self.rows.columns[: self.rows.columns.index("record_no")]
        )

    def unusable(self) -> DataFrame:
        """Return the invalid files with their original content, ``missing`` columns and ``problem``."""
        return self.files().filter(F.col("problem").isNotNull()).drop("renamed")

    def records(self) -> DataFrame:
        """Return records with their file metadata, a 1-based ``record_no`` and ``is_short`` to flag missing fields."""
        return self.rows.filter("record_no > 0").drop(*self.FILE_COLUMNS)


def parse_downloads(
    downloads: DataFrame,
    columns: Sequence[str] = REQUIRED_COLUMNS,
    renames: Renames = None,
) -> ParsedDownloads:
    """Validate each file and split the valid ones into records, extracting ``columns`` by name as strings.

    All other CSV columns, including those with personal data, are dropped.
    """
    metadata_columns = downloads.drop("csv_text").columns
    is_valid = F.col("problem").isNull()
    lines = F.when(is_valid, csv_text.records(F.col("csv_text"))).otherwise(
        F.array("csv_text")
    )
    files = validate_downloads(downloads, renames).select(
        *metadata_columns,
        "renamed",
        "missing",
        "problem",
        lines.alias("lines"),
        F.size("header").alias("width"),
        *(
            (F.array_position("header", name) - 1).cast("int").alias(f"{name}_at")
            for name in columns
        ),
    )
    # Use an outer explode: a plain one makes Spark infer a non-empty filter that splits the text again.
    records = (
        files.select("*", F.posexplode_outer("lines").alias("record_no", "record"))
        .withColumn(
            "fields",
            _evaluate_once(
                F.when(F.col("record_no") > 0, csv_text.fields(F.col("record")))
            ),
        )
        .withColumns(
            {name: csv_text.unquote(F.get("fields", f"{name}_at")) for name in columns}
        )
    )
    return ParsedDownloads(
        records.withColumn("csv_text", F.when(~is_valid, F.col("record"))).select(
            *metadata_columns,
            *ParsedDownloads.FILE_COLUMNS,
            F.col("record_no").cast("bigint"),
            (F.size("fields") < F.col("width")).alias("is_short"),
            *(
                F.when(~F.col(name).isin(*NULL_TOKENS), F.col(name)).alias(name)
                for name in columns
            ),
        )
    )


def parse_download_records(
    downloads: DataFrame,
    columns: Sequence[str] = REQUIRED_COLUMNS,
    renames: Renames = None,
) -> DataFrame:
    """Return only the records from :func:`parse_downloads`, without file validation results."""
    return parse_downloads(downloads, columns, renames).records()


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a one-row explode so Spark does not inline it into every filter on it."""
    return F.explode(F.array(expr))


def parse_record_times(records: DataFrame) -> DataFrame:
    """Parse the three timestamps and the detection date, converting timestamps to the report time zone.

    Invalid values become null and are counted in ``malformed``. The four original strings are
    preserved in the ``raw`` struct.
    """
    parse_exprs = {name: parse_time(F.col(f"raw.{name}")) for name in TIME_COLUMNS}
    parse_exprs["detection_date"] = parse_date(F.col("raw.detection_date"))
    parsed = records.withColumn("raw", F.struct(*parse_exprs)).withColumns(parse_exprs)

    def to_report_zone(name: str) -> Column:
        converted = F.convert_timezone(F.lit("UTC"), F.lit(REPORT_TIME_ZONE), name)
        return F.when(F.col("time_zone") == "UTC", converted).otherwise(F.col(name))

    malformed = sum(
        (F.col(f"raw.{name}").isNotNull() & F.col(name).isNull()).cast("bigint")
        for name in parse_exprs
    )
    return parsed.withColumns(
        {
            **{name: to_report_zone(name) for name in TIME_COLUMNS},
            "malformed": malformed,
        }
    )
