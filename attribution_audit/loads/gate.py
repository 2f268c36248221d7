"""Validate the schema of each shard and download, so missing columns cause a rejection instead of silent nulls."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attribution_audit.sinks.concurrent import run_concurrently
from attribution_audit.sinks.tables import StoredTable
from attribution_audit.sinks.workspace import StagingArea
from attribution_audit.sources.downloads import parse_downloads
from attribution_audit.sources.shards import Shard, read_shards
from attribution_audit.sources.tables import (
    MissingColumnsError,
    Renames,
    to_canonical_names,
)

INPUT_KEY = ("kind", "os", "input_name")

# Maximum number of inputs listed in a strict-mode error. The ``refused`` table has the full list.
MAX_INPUTS_IN_ERROR = 20


def _select_with_input_key(
    kind: str, name_column: str, df: DataFrame, *columns: str
) -> DataFrame:
    return df.select(
        F.lit(kind).alias("kind"),
        "os",
        F.col(name_column).cast("string").alias("input_name"),
        *columns,
    )


def _validate_shards(
    spark: SparkSession, shards: Sequence[Shard], renames: Renames
) -> DataFrame:
    results = []
    for shard in shards:
        missing = shard.missing(renames)
        column_names = shard.schema.names
        is_renamed = to_canonical_names(column_names, renames) != to_canonical_names(
            column_names
        )
        results.append(
            (
                "shard",
                shard.os,
                shard.suffix,
                missing,
                is_renamed,
                "missing_columns" if missing else None,
            )
        )
    schema = "kind string, os string, input_name string, missing array<string>, renamed boolean, problem string"
    return spark.createDataFrame(results, schema)


def validate_and_load_inputs(
    shards: Sequence[Shard],
    downloads: DataFrame,
    output: str,
    renames: Renames = None,
    strict: bool = False,
) -> DataFrame:
    """Load valid inputs into ``events`` and ``fraud`` under ``output``, and write validation failures to ``refused``.

    Returns one row per input with its ``missing`` columns, whether ``renames`` applied, and the loaded row and
    device counts. If ``strict``, any missing column raises an error, leaving ``events`` and ``fraud`` unchanged.
    """
    spark = downloads.sparkSession
    events, fraud, refused, ledger = (
        StoredTable(spark, f"{output}/{name}")
        for name in ("events", "fraud", "refused", "ledger")
    )
    with StagingArea(spark) as staging:
        parsed = parse_downloads(downloads, renames=renames).saved(staging)
        file_results = _select_with_input_key(
            "download", "file_id", parsed.files(), "missing", "renamed", "problem"
        )
        validation_results = staging.save(
            _validate_shards(spark, shards, renames).unionByName(file_results)
        )
        refused.replace(validation_results.filter(F.col("problem").isNotNull()))
        if strict and (
            invalid := refused.read()
            .filter("size(missing) > 0")
            .orderBy(*INPUT_KEY)
            .take(MAX_INPUTS_IN_ERROR)
        ):
            raise MissingColumnsError(
                {
                    f"{row.os} {row.kind} {row.input_name}": row.missing
                    for row in invalid
                }
            )

        valid_events = read_shards(
            spark, [shard for shard in shards if not shard.missing(renames)], renames
        )
        run_concurrently(
            spark,
            [
                partial(events.replace, valid_events),
                partial(fraud.replace, parsed.records()),
            ],
        )
        load_counts = (
            _select_with_input_key("shard", "shard_suffix", events.read(), "device_id")
            .unionByName(
                _select_with_input_key("download", "file_id", fraud.read(), "device_id")
            )
            .groupBy(*INPUT_KEY)
            .agg(
                F.count("*").alias("rows_loaded"),
                F.count_distinct("device_id").alias("devices"),
            )
        )
        missing = F.nullif(F.array_join("missing", ","), F.lit("")).alias("missing")
        summary = validation_results.select(*INPUT_KEY, missing, "renamed")
        ledger.replace(
            summary.join(load_counts, list(INPUT_KEY), "left").fillna(
                0, ["rows_loaded", "devices"]
            )
        )
    return ledger.read()
