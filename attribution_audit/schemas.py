"""Schemas of the four input tables, and key columns shared by the reports."""

from collections.abc import Mapping

# The tracker's in-app event columns. Rows that match on all of these are duplicates.
SOURCE_COLUMNS = {
    "attributed_touch_type": "string",
    "attributed_touch_time": "timestamp_ntz",
    "install_time": "timestamp_ntz",
    "event_time": "timestamp_ntz",
    "event_name": "string",
    "cost_model": "string",
    "cost_value": "double",
    "cost_currency": "string",
    "event_source": "string",
    "partner": "string",
    "media_source": "string",
    "channel": "string",
    "campaign": "string",
    "campaign_id": "string",
    "adset": "string",
    "adset_id": "string",
    "ad": "string",
    "ad_id": "string",
    "ad_type": "string",
    "site_id": "string",
    "country_code": "string",
    "dma": "string",
    "carrier": "string",
    "device_id": "string",
    "imei": "string",
    "app_id": "string",
    "attribution_lookback": "string",
    "match_type": "string",
}

EVENT_COLUMNS = {
    "ingest_seq": "bigint",
    "os": "string",
    "shard_suffix": "string",
    **SOURCE_COLUMNS,
}

# Columns of the tracker's fraud verdict on a rejected event.
VERDICT_COLUMNS = {
    "device_id": "string",
    "attributed_touch_time": "timestamp_ntz",
    "install_time": "timestamp_ntz",
    "event_time": "timestamp_ntz",
    "event_name": "string",
    "country_code": "string",
    "fraud_reason": "string",
    "detection_date": "date",
    "rejected_reason": "string",
    "rejected_reason_value": "string",
    "partner": "string",
    "media_source": "string",
    "campaign": "string",
    "site_id": "string",
    "match_type": "string",
}

# PII and technical string columns in the fraud export. These must not appear in any report.
EXTRA_FRAUD_COLUMNS = """
    advertising_id android_id app_name app_version bundle_id city customer_user_id device_type
    event_revenue event_revenue_currency event_value http_referrer idfa idfv ip
    is_primary_attribution is_receipt_validated is_retargeting keywords device_language os_version
    network_operator original_url platform postal_code reengagement_window geo_region
    retargeting_conversion_type sdk_version geo_state sub_param_1 sub_param_2 sub_param_3
    sub_param_4 sub_param_5 sub_site_id user_agent wifi
    fraud_sub_reason store_product_page event_revenue_rub event_revenue_usd device_model device_category
""".split()

# Only some exports include these columns.
OPTIONAL_FRAUD_COLUMNS = EXTRA_FRAUD_COLUMNS[-6:]

FRAUD_COLUMNS = {
    "ingest_seq": "bigint",
    "os": "string",
    **VERDICT_COLUMNS,
    **dict.fromkeys(EXTRA_FRAUD_COLUMNS, "string"),
}

DOWNLOAD_COLUMNS = {
    "file_id": "bigint",
    "os": "string",
    "export_region": "string",
    "period_start": "date",
    "period_end": "date",
    "time_zone": "string",
    "fetched_at": "timestamp_ntz",
    "csv_text": "string",
}

RUN_COLUMNS = {"run_id": "bigint", "as_of": "date"}

# Timestamp columns shared by events and verdicts.
TIME_COLUMNS = ("attributed_touch_time", "install_time", "event_time")

# A report has four variants, each split by platform and then into one slice per event.
VARIANT_KEYS = ("region", "model")
PLATFORM_KEYS = (*VARIANT_KEYS, "os")
SLICE_KEYS = (*PLATFORM_KEYS, "event_name")

# device_id comes first because Spark's sort compares a prefix of the first key before the remaining keys.
DEVICE_KEYS = ("device_id", "os")
DEVICE_EVENT_KEYS = (*DEVICE_KEYS, "event_name")


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
