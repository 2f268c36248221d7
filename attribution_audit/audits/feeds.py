"""Consistency checks between copies of the fraud feed, since a report depends on which copy it reads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attribution_audit.functions.events import all_not_null
from attribution_audit.operators.firsts import ARRIVAL_COLUMN, first_value_where
from attribution_audit.plans.conversions import scope_conversions
from attribution_audit.plans.devices import flag_fraud_by_view
from attribution_audit.plans.verdicts import (
    scope_by_export_region,
    download_order,
    in_country,
    scope_downloaded_verdicts,
    scope_verdicts,
)
from attribution_audit.schemas import DEVICE_EVENT_KEYS, SLICE_KEYS
from attribution_audit.settings import ALL_COUNTRIES, DEFAULT_SETTINGS, ReportSettings
from attribution_audit.sources.tables import (
    Renames,
    read_downloads,
    read_events,
    read_fraud,
)


def compare_fraud_sources(
    events: DataFrame,
    fraud: DataFrame,
    downloads: DataFrame,
    settings: ReportSettings,
    renames: Renames = None,
) -> DataFrame:
    """Count each partner's devices flagged as fraud in the landed feed only, the raw downloads only, or both."""
    columns = ("region", *DEVICE_EVENT_KEYS, "fraud_reason")
    landed = scope_verdicts(fraud, settings).labelled().select(*columns, ARRIVAL_COLUMN)
    downloaded = scope_downloaded_verdicts(downloads, settings, renames).labelled()
    downloaded = downloaded.select(*columns, "file_id", "record_no")
    verdicts = scope_by_export_region(
        landed.unionByName(downloaded, allowMissingColumns=True), settings
    )
    views = {
        "landed": all_not_null(ARRIVAL_COLUMN),
        "downloaded": all_not_null("file_id"),
    }
    devices = flag_fraud_by_view(
        scope_conversions(events, settings),
        verdicts,
        views,
        F.struct(ARRIVAL_COLUMN, download_order()),
    )

    fraud_in_landed, fraud_in_downloads = map(F.col, views)
    return devices.groupBy(*SLICE_KEYS, "partner").agg(
        F.count("*").alias("total"),
        F.count_if(fraud_in_landed & fraud_in_downloads).alias("fraud_in_both"),
        F.count_if(fraud_in_landed & ~fraud_in_downloads).alias("landed_only"),
        F.count_if(fraud_in_downloads & ~fraud_in_landed).alias("downloaded_only"),
    )


def compare_export_regions(
    downloads: DataFrame, settings: ReportSettings, renames: Renames = None
) -> DataFrame:
    """Compare the period's home-country downloads with the home-country subset of the all-countries downloads.

    Each device and event gets one ``finding``. It is ``foreign`` if the home download returned it
    only for other countries, which means that the tracker ignored the country filter. Otherwise it
    is ``missing_from_home``, ``missing_from_all``, ``different_reason`` or ``agrees``.
    """
    records = scope_downloaded_verdicts(downloads, settings, renames).labelled()
    is_home_country = in_country(settings.country)
    is_global_export = F.col("region") == ALL_COUNTRIES

    def first_home_verdict(condition: Column) -> Column:
        return first_value_where(
            F.struct("fraud_reason"), condition & is_home_country, download_order()
        )

    verdicts = (
        records.filter(is_home_country | ~is_global_export)
        .groupBy(*DEVICE_EVENT_KEYS)
        .agg(
            first_home_verdict(~is_global_export).alias("in_home"),
            first_home_verdict(is_global_export).alias("in_all"),
        )
    )
    home_verdict = F.col("in_home")
    global_verdict = F.col("in_all")
    finding = (
        F.when(home_verdict.isNull() & global_verdict.isNull(), "foreign")
        .when(home_verdict.isNull(), "missing_from_home")
        .when(global_verdict.isNull(), "missing_from_all")
        .when(home_verdict != global_verdict, "different_reason")
        .otherwise("agrees")
    )
    return verdicts.groupBy("os", "event_name", finding.alias("finding")).agg(
        F.count("*").alias("devices")
    )


def fraud_source_comparison(
    spark: SparkSession,
    data_dir: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
    renames: Renames = None,
) -> DataFrame:
    """Compare each partner's fraud counts between the raw downloads and the landed fraud feed."""
    feeds = (
        read_events(spark, data_dir),
        read_fraud(spark, data_dir),
        read_downloads(spark, data_dir),
    )
    return compare_fraud_sources(*feeds, settings, renames)


def export_region_consistency(
    spark: SparkSession,
    data_dir: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
    renames: Renames = None,
) -> DataFrame:
    """Check that the home-country fraud download matches that country's rows in the all-countries download."""
    return compare_export_regions(read_downloads(spark, data_dir), settings, renames)
