"""Export partner handover packs: one folder per partner, containing only that partner's device lists."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attribution_audit.plans.conversions import scope_conversions
from attribution_audit.plans.devices import (
    partner_segments,
    segment_predicates,
    user_events,
)
from attribution_audit.plans.monthly import period_folder
from attribution_audit.plans.outputs import PARTNER_FOLDER, SEGMENTS
from attribution_audit.plans.partners import list_partners, explode_event_names
from attribution_audit.plans.verdicts import download_order, scope_downloaded_verdicts
from attribution_audit.schemas import PLATFORM_KEYS
from attribution_audit.settings import (
    CONVERSION_WINDOW_DAYS,
    DEFAULT_AS_OF,
    HOME_COUNTRY,
    Period,
    ReportSettings,
)
from attribution_audit.sinks.workspace import new_temp_folder
from attribution_audit.sources.tables import Renames, read_downloads, read_events

DEVICE_LIST_KEYS = (*PLATFORM_KEYS, "partner", "event_name", "segment")


def build_pack_inventory(
    partners: DataFrame, settings: ReportSettings, output: str
) -> DataFrame:
    """Count the rows in each device list of a month's published packs, including empty lists for ``partners``.

    ``pack`` is the partner's folder relative to ``output``, or null if the partner has no devices.
    """
    table = SEGMENTS.under(
        partners.sparkSession, period_folder(output, settings.period)
    )
    (version,) = table.versions.require_latest()["live"]
    packs_dir = f"{table.versions.path}/{version}".removeprefix(f"{output}/")
    pack_path = F.concat(F.lit(f"{packs_dir}/{PARTNER_FOLDER}="), PARTNER_FOLDER).alias(
        "pack"
    )
    expected_lists = explode_event_names(partners, settings.conversions).withColumn(
        "segment", F.explode(F.lit(list(segment_predicates())))
    )
    return (
        table.read()
        .select(*DEVICE_LIST_KEYS, "ingest_seq", pack_path)
        .unionByName(expected_lists, allowMissingColumns=True)
        .groupBy(*DEVICE_LIST_KEYS)
        .agg(
            F.count("ingest_seq").alias("devices"),
            F.min("ingest_seq").alias("first_seq"),
            F.max("ingest_seq").alias("last_seq"),
            F.max("pack").alias("pack"),
        )
        .withColumn("pack", F.max("pack").over(Window.partitionBy("partner")))
    )


def publish_packs(
    events: DataFrame,
    downloads: DataFrame,
    settings: ReportSettings,
    output: str,
    renames: Renames = None,
) -> DataFrame:
    """Write only the packs, in the same layout as the monthly run, and return their inventory."""
    conversions = scope_conversions(events, settings)
    devices = user_events(
        conversions,
        scope_downloaded_verdicts(downloads, settings, renames),
        download_order(),
    )
    SEGMENTS.write(partner_segments(devices), period_folder(output, settings.period))
    return build_pack_inventory(list_partners(conversions), settings, output)


def partner_handover_packs(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output: str | None = None,
    country: str = HOME_COUNTRY,
    window_days: int = CONVERSION_WINDOW_DAYS,
    renames: Renames = None,
) -> DataFrame:
    """Write each partner's monthly device lists to a folder that can be shared independently."""
    settings = ReportSettings(Period.month_before(as_of), country, window_days)
    events = read_events(spark, data_dir)
    downloads = read_downloads(spark, data_dir)
    return publish_packs(
        events, downloads, settings, output or new_temp_folder(spark, "packs"), renames
    )
