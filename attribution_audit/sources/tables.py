"""Readers for the four input tables, each stored as ``<data_dir>/<name>.parquet`` (a file or a folder)."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from attribution_audit.schemas import (
    DOWNLOAD_COLUMNS,
    EVENT_COLUMNS,
    FRAUD_COLUMNS,
    OPTIONAL_FRAUD_COLUMNS,
    RUN_COLUMNS,
    to_ddl,
)

EVENTS = "inapp_events"
FRAUD = "fraud_records"
DOWNLOADS = "fraud_export_files"
RUNS = "report_runs"

TABLE_COLUMNS = {
    EVENTS: EVENT_COLUMNS,
    FRAUD: FRAUD_COLUMNS,
    DOWNLOADS: DOWNLOAD_COLUMNS,
    RUNS: RUN_COLUMNS,
}

# Maps the tracker's column names to canonical names: ``{"Tracker ID": "device_id"}``.
Renames = Mapping[str, str] | None


class MissingColumnsError(ValueError):
    """Raised for missing columns, which would otherwise be read as null and treated as "no fraud" or "no partner"."""

    def __init__(self, missing: Mapping[str, Sequence[str]]) -> None:
        super().__init__(
            "; ".join(
                f"{name} lacks {', '.join(columns)}"
                for name, columns in missing.items()
            )
        )


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Raise if a required column is missing."""
    path = table_path(data_dir, name)
    columns = TABLE_COLUMNS[name]
    df = spark.read.parquet(path)
    if missing := find_missing_columns(
        map(str.lower, df.columns), columns.keys() - OPTIONAL_FRAUD_COLUMNS
    ):
        raise MissingColumnsError({path: missing})
    # A second read repeats the file listing, so skip it when the stored schema already matches.
    return (
        df
        if df.dtypes == list(columns.items())
        else spark.read.schema(to_ddl(columns)).parquet(path)
    )


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivered in-app events for both platforms, including duplicates."""
    return read_table(spark, data_dir, EVENTS)


def read_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all ingested fraud verdicts, including duplicates."""
    return read_table(spark, data_dir, FRAUD)


def read_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw fraud export downloads, one row per file with its unvalidated text."""
    return read_table(spark, data_dir, DOWNLOADS)


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the schedule of report runs."""
    return read_table(spark, data_dir, RUNS)


def plain_name(name: str) -> str:
    """Normalize a tracker column name: ``Event Name`` becomes ``event_name``."""
    return name.lower().replace(" ", "_")


def normalize_rename_keys(renames: Renames) -> dict[str, str]:
    """Normalize the keys of ``renames``, which may be raw or already normalized column names."""
    return {plain_name(old): new for old, new in (renames or {}).items()}


def to_canonical_names(names: Iterable[str], renames: Renames = None) -> list[str]:
    """Normalize column names, then apply ``renames``."""
    rename_map = normalize_rename_keys(renames)
    return [rename_map.get(name, name) for name in map(plain_name, names)]


def find_missing_columns(present: Iterable[str], required: Iterable[str]) -> list[str]:
    return sorted(set(required).difference(present))


def require_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select ``columns``, or raise an error listing every missing column and type mismatch."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} should be {expected_type} but is {actual_types.get(name, 'absent')}"
        for name, expected_type in columns.items()
        if actual_types.get(name) != expected_type
    ]
    if errors:
        raise ValueError("unexpected columns: " + "; ".join(errors))
    return df.select(*columns)
