"""Build the per-device report tables: unique converting devices and their segments by partner."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attribution_audit.functions.events import all_not_null, is_fraud, is_organic
from attribution_audit.operators.reconcile import reconcile
from attribution_audit.operators.scopes import ScopedRows
from attribution_audit.plans.conversions import scope_conversions
from attribution_audit.plans.verdicts import scope_verdicts
from attribution_audit.schemas import (
    DEVICE_EVENT_KEYS,
    PLATFORM_KEYS,
    SOURCE_COLUMNS,
    VARIANT_KEYS,
)
from attribution_audit.settings import ReportSettings

# Verdict columns and their aliases in the device table. Names that collide with event columns are prefixed.
ATTACHED_COLUMNS = {
    "attributed_touch_time": "fraud_attributed_touch_time",
    "install_time": "fraud_install_time",
    "fraud_reason": "fraud_reason",
    "event_name": "fraud_event_name",
    "detection_date": "detection_date",
    "rejected_reason_value": "rejected_reason_value",
}

# The only verdict columns needed to compute fraud counts.
OUTCOME_COLUMNS = ("fraud_reason", "rejected_reason_value")


def user_events(
    conversions: ScopedRows, verdicts: ScopedRows, verdict_order: Column | None = None
) -> DataFrame:
    """Return each variant's unique converting devices with all event columns and the fraud verdict, if any."""
    event_columns = [
        "ingest_seq",
        *(name for name in SOURCE_COLUMNS if name not in DEVICE_EVENT_KEYS),
    ]
    verdict_columns = [
        F.col(name).alias(alias) for name, alias in ATTACHED_COLUMNS.items()
    ]
    devices = reconcile(
        conversions,
        verdicts,
        event_columns,
        verdict_columns,
        verdict_order=verdict_order,
    )
    return devices.select(
        *PLATFORM_KEYS, "ingest_seq", *SOURCE_COLUMNS, *ATTACHED_COLUMNS.values()
    )


def build_device_report(
    events: DataFrame, fraud: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Compute :func:`user_events` for a period from the events and the landed fraud feed."""
    return user_events(
        scope_conversions(events, settings), scope_verdicts(fraud, settings)
    )


def get_credited_devices(
    events: DataFrame,
    fraud: DataFrame,
    settings: ReportSettings,
    event_columns: Sequence[str] = (),
    verdict_columns: Sequence[str] = OUTCOME_COLUMNS,
) -> DataFrame:
    """Return the :func:`build_device_report` rows that have a partner, shuffling only the requested columns."""
    conversions = scope_conversions(events, settings)
    verdicts = scope_verdicts(fraud, settings)
    return reconcile(
        conversions, verdicts, ["partner", *event_columns], verdict_columns
    ).filter(all_not_null("partner"))


def flag_fraud_by_view(
    conversions: ScopedRows,
    verdicts: ScopedRows,
    views: Mapping[str, Column],
    verdict_order: Column | None = None,
) -> DataFrame:
    """Return attributed devices with one boolean fraud column for each verdict filter in ``views``."""
    verdicts_by_view = verdicts.split("view", views)
    return (
        reconcile(
            conversions,
            verdicts_by_view,
            ["partner"],
            ["fraud_reason"],
            verdict_order=verdict_order,
        )
        .filter(all_not_null("partner"))
        .groupBy(*DEVICE_EVENT_KEYS, *VARIANT_KEYS, "partner")
        .agg(
            *(
                F.bool_or((F.col("view") == view) & is_fraud()).alias(view)
                for view in views
            )
        )
    )


def segment_predicates() -> dict[str, Column]:
    """Return the filter for each device segment. Segments overlap: a device can be both clean and organic."""
    return {
        "All": F.lit(True),
        "Fraud": is_fraud(),
        "OrganicFraud": is_organic(),
        "Clean": ~is_fraud(),
    }


def partner_segments(devices: DataFrame) -> DataFrame:
    """Return each attributed device once per matching segment."""
    segmented = (
        ScopedRows.whole(devices.filter(all_not_null("partner")))
        .split("segment", segment_predicates())
        .labelled()
    )
    return segmented.select(
        *PLATFORM_KEYS, "segment", *devices.drop(*PLATFORM_KEYS).columns
    )
