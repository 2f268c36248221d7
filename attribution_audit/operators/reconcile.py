"""Match each device's first conversion to its first fraud verdict, for all scopes in a single pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attribution_audit.operators.firsts import ARRIVAL_COLUMN
from attribution_audit.operators.scopes import ScopedRows, label_columns
from attribution_audit.schemas import DEVICE_EVENT_KEYS


def reconcile(
    conversions: ScopedRows,
    verdicts: ScopedRows,
    event_columns: Sequence[Column | str],
    verdict_columns: Sequence[Column | str],
    keys: Sequence[str] = DEVICE_EVENT_KEYS,
    verdict_order: Column | None = None,
) -> DataFrame:
    """Left-join the first conversion of each key to its first verdict.

    The result has one row per key and pair of compatible scopes in which the key has a conversion. It holds
    the labels, the keys, ``event_columns`` and ``verdict_columns`` (null if there is no verdict).
    "First" is by arrival order unless ``verdict_order`` overrides it, and null keys match each other.

    Both feeds go through one aggregation instead of two deduplications and a join. This needs a
    single shuffle, to which each task sends at most one row per key.
    """
    arrival_order = F.col(ARRIVAL_COLUMN)
    verdict_order = arrival_order if verdict_order is None else verdict_order
    candidates = _select_candidates(
        conversions, "event", keys, event_columns, arrival_order
    ).unionByName(
        _select_candidates(verdicts, "verdict", keys, verdict_columns, verdict_order),
        allowMissingColumns=True,
    )
    first_records = candidates.groupBy(*keys).agg(
        *_first_per_scope(conversions, "event"), *_first_per_scope(verdicts, "verdict")
    )

    scope_pairs = [
        F.struct(
            F.struct(
                *label_columns({**event_scope.labels, **verdict_scope.labels})
            ).alias("labels"),
            F.col(f"event_{i}").alias("event"),
            F.col(f"verdict_{j}").alias("verdict"),
        )
        for i, event_scope in enumerate(conversions.scopes)
        for j, verdict_scope in enumerate(verdicts.scopes)
        if event_scope.agrees_with(verdict_scope)
    ]
    exploded = first_records.select(*keys, F.inline(F.array(*scope_pairs)))
    return exploded.filter(F.col("event").isNotNull()).select(
        "labels.*", *keys, "event.*", "verdict.*"
    )


def _select_candidates(
    feed: ScopedRows,
    side: str,
    keys: Sequence[str],
    columns: Sequence[Column | str],
    order: Column,
) -> DataFrame:
    """Select the keys, a struct of ``columns`` and one sort key per scope (null if the row is out of scope)."""
    sort_keys = (
        F.when(scope.holds, order).alias(f"{side}_place_{i}")
        for i, scope in enumerate(feed.scopes)
    )
    return feed.in_any_scope().select(*keys, F.struct(*columns).alias(side), *sort_keys)


def _first_per_scope(feed: ScopedRows, side: str) -> list[Column]:
    return [
        F.min_by(side, f"{side}_place_{i}").alias(f"{side}_{i}")
        for i in range(len(feed.scopes))
    ]
