"""Builders for test rows and tables. All ids, names and addresses are synthetic."""

import csv
import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from attribution_audit.schemas import to_ddl
from attribution_audit.sources.downloads import REQUIRED_COLUMNS
from attribution_audit.sources.tables import (
    DOWNLOADS,
    EVENTS,
    FRAUD,
    RUNS,
    TABLE_COLUMNS,
    table_path,
)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
PARSERS = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}

SINGLE_VARIANT_FILTER = "region = 'ALL' AND model = 'NEW'"


def in_month(month: int) -> dict:
    """Return column overrides that place an :func:`event` in the given month of 2024."""
    day = date(2024, month, 10)
    return {
        "shard_suffix": f"{day:%Y%m%d}",
        "install_time": str(day),
        "event_time": str(day),
    }


def event(device_id: str | None = "d1", **columns) -> dict:
    """Build a first deposit counted by all four March 2024 variants; ``columns`` overrides the defaults."""
    defaults = {
        "os": "Android",
        "shard_suffix": "20240312",
        "event_name": "ftd1",
        "install_time": "2024-03-05",
        "event_time": "2024-03-12",
        "partner": "A",
        "media_source": "net",
        "country_code": "RU",
    }
    return {**defaults, "device_id": device_id, **columns}


def verdict(device_id: str | None = "d1", **columns) -> dict:
    """Build a fraud verdict matching the default :func:`event`; ``columns`` overrides the defaults."""
    defaults = {
        "os": "Android",
        "event_name": "ftd1",
        "event_time": "2024-03-12",
        "country_code": "RU",
    }
    return {**defaults, "fraud_reason": "bots", "device_id": device_id, **columns}


def download(csv_text: str, **columns) -> dict:
    """Build a March 2024 Android download for all countries; ``columns`` overrides the defaults."""
    defaults = {
        "os": "Android",
        "export_region": "all",
        "period_start": "2024-03-01",
        "period_end": "2024-03-31",
        "time_zone": "Europe/Moscow",
        "fetched_at": "2024-04-02",
    }
    return {**defaults, "csv_text": csv_text, **columns}


def build_export_csv(
    records: Iterable[Mapping], columns: Sequence[str] = REQUIRED_COLUMNS, **dialect
) -> str:
    """Serialize records in the tracker's CSV export format, with headers such as ``Fraud Reason``."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, **dialect)
    writer.writerow(name.replace("_", " ").title() for name in columns)
    writer.writerows([record.get(name) for name in columns] for record in records)
    return buffer.getvalue()


def build_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build the named input table. The key defaults to a 1-based row number; other missing columns are null."""
    columns = TABLE_COLUMNS[name]
    key_column = next(iter(columns))
    typed_rows = [
        {
            column: (
                PARSERS[columns[column]](value)
                if isinstance(value, str) and columns[column] in PARSERS
                else value
            )
            for column, value in {key_column: row_number, **row}.items()
        }
        for row_number, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(
        typed_rows,
        pa.schema({column: ARROW_TYPES[dtype] for column, dtype in columns.items()}),
    )


def write_tables(data_dir: Path, events=(), fraud=(), downloads=(), runs=()) -> str:
    """Write all four input tables to ``data_dir`` as Parquet."""
    for name, rows in {
        EVENTS: events,
        FRAUD: fraud,
        DOWNLOADS: downloads,
        RUNS: runs,
    }.items():
        pq.write_table(build_arrow_table(name, rows), table_path(str(data_dir), name))
    return str(data_dir)


class DataFrameFactory:
    """Builds the input tables as DataFrames."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    def table(self, name: str, rows: Iterable[Mapping]) -> DataFrame:
        return self.spark.createDataFrame(
            build_arrow_table(name, rows), to_ddl(TABLE_COLUMNS[name])
        )

    def events(self, *rows: Mapping) -> DataFrame:
        return self.table(EVENTS, rows)

    def fraud(self, *rows: Mapping) -> DataFrame:
        return self.table(FRAUD, rows)

    def downloads(self, *rows: Mapping) -> DataFrame:
        return self.table(DOWNLOADS, rows)

    def runs(self, *days: str) -> DataFrame:
        return self.table(RUNS, ({"as_of": day} for day in days))
