"""Monthly partner counts broken down by country, fraud reason, campaign and cost."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attribution_audit.functions.events import (
    all_not_null,
    is_country_code,
    is_fraud,
    is_organic,
)
from attribution_audit.functions.measures import fraud_counts, percent_of_total, sum_if
from attribution_audit.operators.firsts import ARRIVAL_COLUMN, keep_first
from attribution_audit.operators.reconcile import reconcile
from attribution_audit.operators.scopes import ScopedRows
from attribution_audit.plans.conversions import (
    attribution_model_predicates,
    filter_period_conversions,
    with_credited_partner,
)
from attribution_audit.plans.devices import OUTCOME_COLUMNS, get_credited_devices
from attribution_audit.plans.partners import with_rates
from attribution_audit.plans.verdicts import scope_period_verdicts
from attribution_audit.schemas import DEVICE_EVENT_KEYS, PLATFORM_KEYS, SLICE_KEYS
from attribution_audit.settings import DEFAULT_SETTINGS, ReportSettings
from attribution_audit.sources.tables import read_events, read_fraud

CAMPAIGN_LEVELS = ("partner", "media_source", "campaign_id", "adset_id", "ad_id")


def summarize_countries(
    events: DataFrame, fraud: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Compute partner counts treating each country as the home region. A device can count in several countries."""
    valid_country_conversions = filter_period_conversions(events, settings).filter(
        is_country_code("country_code")
    )
    conversions = ScopedRows.whole(
        with_credited_partner(valid_country_conversions, settings)
    )
    verdicts = scope_period_verdicts(fraud, settings).rows.withColumn(
        "country_code", F.upper("country_code")
    )
    devices = reconcile(
        conversions.split("model", attribution_model_predicates(settings)),
        ScopedRows.whole(verdicts),
        ["partner"],
        OUTCOME_COLUMNS,
        keys=[*DEVICE_EVENT_KEYS, "country_code"],
    )
    return (
        devices.filter(all_not_null("partner"))
        .groupBy("country_code", "model", "os", "event_name", "partner")
        .agg(*fraud_counts())
        .select("*", percent_of_total("fraud"))
    )


def rank_fraud_reasons(
    events: DataFrame, fraud: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Count each partner's fraudulent devices by reason, with each reason's share and rank."""
    reason_counts = (
        get_credited_devices(events, fraud, settings)
        .filter(is_fraud())
        .groupBy(*SLICE_KEYS, "partner", "fraud_reason")
        .agg(
            F.count("*").alias("devices"),
            F.count_if(is_organic()).alias("organic_devices"),
        )
    )
    partner_window = Window.partitionBy(*SLICE_KEYS, "partner")
    return reason_counts.withColumns(
        {
            "share": F.col("devices") / F.sum("devices").over(partner_window),
            "position": F.row_number()
            .over(partner_window.orderBy(F.desc("devices"), "fraud_reason"))
            .cast("bigint"),
        }
    )


def roll_up_campaigns(
    events: DataFrame, fraud: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Compute counts and rates at every level from slice (``depth`` 0) to individual ad (``depth`` 5)."""
    metrics = ("total", "fraud", "organic_fraud")
    # Pre-aggregate by ad so that only one row per ad is expanded into the six grouping sets.
    ad_counts = (
        get_credited_devices(events, fraud, settings, CAMPAIGN_LEVELS[1:])
        .groupBy(*SLICE_KEYS, *CAMPAIGN_LEVELS)
        .agg(*fraud_counts())
    )
    grouping_sets = [
        [*SLICE_KEYS, *CAMPAIGN_LEVELS[:depth]]
        for depth in range(len(CAMPAIGN_LEVELS) + 1)
    ]
    totals = ad_counts.groupingSets(grouping_sets, *SLICE_KEYS, *CAMPAIGN_LEVELS).agg(
        (len(CAMPAIGN_LEVELS) - F.bit_count(F.grouping_id()))
        .cast("bigint")
        .alias("depth"),
        *(F.sum(metric).alias(metric) for metric in metrics),
    )
    return with_rates(totals.select(*SLICE_KEYS, "depth", *CAMPAIGN_LEVELS, *metrics))


def sum_refund_claims(
    events: DataFrame, fraud: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Sum total and disputed install cost per partner and currency. A device with any fraud is disputed.

    The install cost is repeated on every event, so each device is deduplicated to its first row.
    """
    cost_columns = ("cost_value", "cost_currency")
    conversions = get_credited_devices(
        events, fraud, settings, [ARRIVAL_COLUMN, *cost_columns], ["fraud_reason"]
    )
    devices = keep_first(
        conversions,
        ["device_id", *PLATFORM_KEYS, "partner"],
        cost_columns,
        F.bool_or(is_fraud()).alias("disputed"),
    )
    # NaN sorts above infinity, so the upper bound excludes both.
    has_valid_cost = (
        all_not_null("cost_value")
        & (F.col("cost_value") >= 0)
        & (F.col("cost_value") < math.inf)
    )
    return devices.groupBy(
        *PLATFORM_KEYS, "partner", F.upper("cost_currency").alias("currency")
    ).agg(
        F.count("*").alias("devices"),
        F.count_if("disputed").alias("disputed_devices"),
        F.count_if(~has_valid_cost).alias("unpriced_devices"),
        sum_if(has_valid_cost, "cost_value").alias("cost_total"),
        sum_if(has_valid_cost & F.col("disputed"), "cost_value").alias("cost_disputed"),
    )


def country_partner_summary(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report partner counts for every country, using the same rules as for the home country."""
    return summarize_countries(
        read_events(spark, data_dir), read_fraud(spark, data_dir), settings
    )


def fraud_reason_breakdown(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Break down each partner's fraud count by reason."""
    return rank_fraud_reasons(
        read_events(spark, data_dir), read_fraud(spark, data_dir), settings
    )


def campaign_fraud_rollup(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Roll up fraud metrics by platform, partner, network, campaign, ad set and ad."""
    return roll_up_campaigns(
        read_events(spark, data_dir), read_fraud(spark, data_dir), settings
    )


def fraud_refund_claims(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sum the install cost to dispute with each partner."""
    return sum_refund_claims(
        read_events(spark, data_dir), read_fraud(spark, data_dir), settings
    )
