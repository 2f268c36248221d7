"""Count and rate expressions used in the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from attribution_audit.functions.events import is_fraud, is_organic

# Added to the denominator of every published rate, so 0/0 gives 0% and 1/1 gives 99.99%.
RATE_EPSILON = 0.0001


def fraud_counts(condition: Column | None = None) -> list[Column]:
    """Return ``fraud``, ``organic_fraud``, ``clean`` and ``total`` counts of devices matching ``condition``."""
    condition = F.lit(True) if condition is None else condition
    return [
        F.count_if(condition & is_fraud()).alias("fraud"),
        F.count_if(condition & is_organic()).alias("organic_fraud"),
        F.count_if(condition & ~is_fraud()).alias("clean"),
        F.count_if(condition).alias("total"),
    ]


def percent_of_total(count: str, total: str = "total") -> Column:
    """Return the published percentage for a count column, aliased as ``<count>_pct``."""
    return (F.round(F.col(count) / (F.col(total) + RATE_EPSILON), 4) * 100).alias(
        f"{count}_pct"
    )


def exact_product(left: str, right: str) -> Column:
    """Multiply two counts as decimals, so that ratios can be compared without rounding or overflow."""
    return F.col(left).cast("decimal(18,0)") * F.col(right).cast("decimal(18,0)")


def sum_if(condition: Column, column: str) -> Column:
    """Return the sum of ``column`` over rows matching ``condition``, or 0 if none match."""
    return F.sum(F.when(condition, F.col(column)).otherwise(0))


def min_if(condition: Column, column: str) -> Column:
    """Return the minimum of ``column`` over rows matching ``condition``, or null if none match."""
    return F.min(F.when(condition, F.col(column)))
