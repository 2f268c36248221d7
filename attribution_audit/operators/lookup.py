"""A many-to-one join for nullable or skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Add the non-key columns of ``lookup_df`` to ``df`` using a null-safe join on ``keys``.

    Adaptive query execution splits a hot key only if both join inputs come directly from a shuffle,
    which is not the case when ``lookup_df`` was just grouped by the keys. A null-safe join hashes
    expressions of the keys rather than the keys themselves, so both sides are shuffled and the hot
    key is split. Spark's own size check still decides whether to broadcast a small side instead.
    """
    renamed = lookup_df.withColumnsRenamed({key: f"_lookup_{key}" for key in keys})
    join_conditions = [F.col(key).eqNullSafe(F.col(f"_lookup_{key}")) for key in keys]
    return df.join(renamed, join_conditions, how).drop(
        *(f"_lookup_{key}" for key in keys)
    )
