"""Apply the report rules to the full history rather than a single month."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attribution_audit.functions.events import all_not_null, is_conversion, is_fraud
from attribution_audit.operators.lookup import lookup_join
from attribution_audit.operators.reconcile import reconcile
from attribution_audit.operators.scopes import ScopedRows
from attribution_audit.schemas import DEVICE_KEYS


def judged_conversions(
    events: DataFrame,
    fraud: DataFrame,
    columns: Sequence[Column | str],
    verdict_columns: Sequence[str] = (),
) -> DataFrame:
    """Return ``columns`` of the first conversion per device and event name, with its first verdict's ``is_fraud``."""
    conversions, verdicts = (
        ScopedRows.whole(feed.filter(is_conversion())) for feed in (events, fraud)
    )
    reconciled = reconcile(
        conversions, verdicts, columns, [is_fraud().alias("is_fraud"), *verdict_columns]
    )
    return reconciled.fillna(False, ["is_fraud"])


def flagged_devices(fraud: DataFrame) -> DataFrame:
    """Return the distinct devices with a fraud reason in any verdict, for any event."""
    return (
        fraud.filter(is_fraud() & all_not_null("device_id"))
        .select(*DEVICE_KEYS)
        .distinct()
    )


def with_fraud_flag(df: DataFrame, fraud: DataFrame) -> DataFrame:
    """Add a ``flagged`` column indicating whether the row's device was ever flagged for fraud."""
    flags = flagged_devices(fraud).withColumn("flagged", F.lit(True))
    return lookup_join(df, flags, DEVICE_KEYS, "left").fillna(False, ["flagged"])
