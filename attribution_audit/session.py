"""Helpers for creating a Spark session, building literal DataFrames and temporarily overriding config."""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# Joins on skewed keys rely on adaptive execution to split the hot partition, even at the cost of a shuffle.
SESSION_OPTIONS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
    # The JVM does not JIT-compile larger methods, so such stages run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and directories come from ``spark-submit`` or ``options``."""
    builder = SparkSession.builder.appName("attribution-audit")
    return builder.config(map={**SESSION_OPTIONS, **(options or {})}).getOrCreate()


def create_literal_df(
    spark: SparkSession, records: Sequence[Mapping], schema: StructType
) -> DataFrame:
    """Embed a few records as a plan literal, so Spark knows the DataFrame is small and needs no Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(json.dumps(records)), ArrayType(schema)))
    )


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``options`` to the session, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
