"""Versioned Parquet tables with atomic commits."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from attribution_audit.sinks.versions import VersionStore

MAX_ROWS_PER_FILE = 1_000_000

# Tiered compaction: this many appended directories are merged into one, and likewise at each higher tier.
MERGE_FAN_IN = 8


class StoredTable:
    """A table stored under ``path`` and partitioned by the ``folders`` columns, which must be non-null.

    Writes preserve the caller's partitioning and sort order. Each commit can include a ``progress``
    checkpoint, which is published with the data and tells a restarted job where to resume.
    """

    def __init__(
        self, spark: SparkSession, path: str, folders: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.folders = tuple(folders)
        self.versions = VersionStore(spark, path)

    def exists(self) -> bool:
        return self.versions.latest() is not None

    def progress(self, default: Any = None) -> Any:
        latest = self.versions.latest()
        return default if latest is None else latest["progress"]

    def read(self) -> DataFrame:
        """Read the current snapshot. Filters on the partition columns benefit from partition pruning."""
        return self._read_with_version().drop("version")

    def replace(self, df: DataFrame, progress: Any = None) -> None:
        """Overwrite the table with ``df``."""
        version = self._write(df)
        self._publish(version, [version], df, progress)
        self.versions.tidy()

    def append(self, df: DataFrame, progress: Any = None) -> None:
        """Append ``df``. Compaction keeps the live directory count and write amplification logarithmic."""
        append_count = self._add(df, progress)
        while append_count % MERGE_FAN_IN == 0:
            append_count //= MERGE_FAN_IN
            live = self._live()
            merged = (
                self._read_with_version(live[-MERGE_FAN_IN:])
                .drop("version")
                .hint("rebalance", *self.folders)
            )
            version = self._write(merged)
            self._publish(
                version, [*live[:-MERGE_FAN_IN], version], df, progress, self._appends()
            )
            self.versions.tidy()

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently, skipping it if an earlier attempt already committed it."""
        if not self.holds_batch(batch_id):
            self.append(df, progress=batch_id)

    def holds_batch(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` is already committed. Assumes ``progress`` stores a micro-batch ID."""
        return self.progress(default=-1) >= batch_id

    def replace_folders(self, df: DataFrame) -> None:
        """Overwrite only the leaf partitions present in ``df`` (dynamic partition overwrite)."""
        depth = len(self.folders)
        version = self._write(df)
        written_paths = self.versions.files.glob(
            f"{self.versions.path}/{version}" + "/*=*" * depth
        )
        new_dirs = ["/".join(path.split("/")[-depth - 1 :]) for path in written_paths]
        latest_by_partition = {
            directory.partition("/")[2]: directory
            for directory in [*self._live(), *new_dirs]
        }
        self._publish(version, list(latest_by_partition.values()), df, None)

    def _live(self) -> list[str]:
        return (self.versions.latest() or {}).get("live", [])

    def _appends(self) -> int:
        return (self.versions.latest() or {}).get("appends", 0)

    def _add(self, df: DataFrame, progress: Any) -> int:
        """Commit ``df`` as an additional live directory and return the number of appends since the last overwrite."""
        version = self._write(df)
        append_count = self._appends() + 1
        self._publish(version, [*self._live(), version], df, progress, append_count)
        return append_count

    def _write(self, df: DataFrame) -> str:
        version = self.versions.next_folder()
        writer = df.write.partitionBy(*self.folders).option(
            "maxRecordsPerFile", MAX_ROWS_PER_FILE
        )
        writer.parquet(f"{self.versions.path}/{version}")
        return version

    def _publish(
        self,
        version: str,
        live: list[str],
        df: DataFrame,
        progress: Any,
        appends: int = 0,
    ) -> None:
        schema = df.schema.jsonValue()
        self.versions.complete(
            version,
            live,
            schema=schema,
            folders=self.folders,
            progress=progress,
            appends=appends,
        )

    def _read_with_version(self, live: Sequence[str] | None = None) -> DataFrame:
        latest = self.versions.require_latest()
        schema = StructType.fromJson(latest["schema"]).add("version", "long")
        reader = self.spark.read.schema(schema).option("basePath", self.versions.path)
        stored_df = reader.parquet(
            *(
                f"{self.versions.path}/{directory}"
                for directory in live or latest["live"]
            )
        )
        # Spark reads empty-string partition values back as null.
        string_partition_cols = [
            name for name in latest["folders"] if schema[name].dataType == StringType()
        ]
        restored_df = stored_df.withColumns(
            {name: F.coalesce(name, F.lit("")) for name in string_partition_cols}
        )
        return restored_df.select(*(f"`{name}`" for name in schema.names))


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, updated by writing only changed rows.

    Reads select the latest row for each key. After ``max_changes`` upserts the table is fully
    compacted, which bounds the merge cost.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], max_changes: int = 16
    ) -> None:
        super().__init__(spark, path)
        self.keys = tuple(keys)
        self.max_changes = max_changes

    def upsert(self, df: DataFrame, progress: Any = None) -> None:
        """Insert or replace the rows in ``df``, which must have unique keys. The operation is idempotent."""
        self._add(df, progress)
        if len(self._live()) > self.max_changes:
            self.replace(self.read(), progress)

    def read(self) -> DataFrame:
        return self._newest(self._read_with_version())

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match a row in ``keys_df``, which must contain only key columns.

        The semi join runs before versions are deduplicated, so a small ``keys_df`` requires
        scanning the table but not shuffling it.
        """
        join_conditions = [
            F.col(f"stored.{key}").eqNullSafe(F.col(f"wanted.{key}"))
            for key in keys_df.columns
        ]
        stored_df = self._read_with_version().alias("stored")
        return self._newest(
            stored_df.join(keys_df.alias("wanted"), join_conditions, "left_semi")
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        columns = df.drop("version").columns
        if len(self._live()) > 1:
            values = F.struct(*(name for name in columns if name not in self.keys))
            latest_df = df.groupBy(*self.keys).agg(
                F.max_by(values, "version").alias("_newest")
            )
            df = latest_df.select(*self.keys, "_newest.*")
        return df.select(*columns)
