"""Row-level column expressions for events and verdicts."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from attribution_audit.functions.times import days, seconds_between
from attribution_audit.schemas import SOURCE_COLUMNS
from attribution_audit.settings import (
    CONVERSION_WINDOW_DAYS,
    CONVERSIONS,
    FAST_REGISTRATION_SECONDS,
    NETWORK_SUFFIX,
    ORGANIC,
)


def is_conversion(event_names: Iterable[str] = CONVERSIONS) -> Column:
    """Check whether the event is a conversion that partners are paid for."""
    return F.col("event_name").isin(*event_names)


def has_event_name(event_name: str) -> Column:
    return F.col("event_name") == event_name


def conversion_bit(event_names: Iterable[str] = CONVERSIONS) -> Column:
    """Return a distinct bit flag per conversion name, or 0 for other events, so ``bit_or`` can build a bitmask."""
    bits = (
        F.when(has_event_name(name), 1 << index)
        for index, name in enumerate(event_names)
    )
    return F.coalesce(*bits, F.lit(0))


def credited_partner(network_suffix: str = NETWORK_SUFFIX) -> Column:
    """Return the agency if present, else the ad network if it is integrated with the tracker, else null."""
    network = F.when(
        F.col("media_source").endswith(network_suffix), F.col("media_source")
    )
    return F.coalesce("partner", network).alias("partner")


def within_window(window_days: int = CONVERSION_WINDOW_DAYS) -> Column:
    """Check whether the event occurred before its install's conversion window closed. There is no lower bound."""
    return F.col("event_time") < F.col("install_time") + days(window_days)


def is_fast_registration() -> Column:
    """Check whether a registration followed its install faster than a person could fill in the form."""
    delay_seconds = seconds_between("install_time", "event_time")
    return (delay_seconds >= 0) & (delay_seconds < FAST_REGISTRATION_SECONDS)


def is_placeholder_id(id_column: str) -> Column:
    """Check whether an ID is a placeholder: null, empty, or only zeros and hyphens."""
    return F.coalesce(F.btrim(id_column, F.lit("0-")) == "", F.lit(True))


def all_not_null(*columns: str) -> Column:
    """Check whether all columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def is_country_code(column: str) -> Column:
    return F.col(column).rlike(r"\A[A-Z]{2}\z")


def is_fraud() -> Column:
    """Check whether the verdict has a fraud reason. A verdict without one is not fraud."""
    return F.col("fraud_reason").isNotNull()


def is_organic() -> Column:
    """Check whether the tracker attributes the conversion to no partner, regardless of the fraud reason."""
    return F.col("rejected_reason_value").eqNullSafe(ORGANIC)


def salt(num_buckets: int) -> Column:
    """Return a deterministic per-row salt, uniformly distributed over ``[0, num_buckets)``."""
    return F.pmod(F.xxhash64("ingest_seq", F.lit("salt")), num_buckets)


def event_fingerprint() -> Column:
    """Return a 128-bit hash that identifies duplicate deliveries of the same event.

    It replaces the platform and all source columns in equality comparisons. Among a
    trillion distinct events, the probability of any collision is below one in 10^14.
    """
    # Spark's hash skips nulls, so prefix each value with a null indicator.
    hash_inputs = ", ".join(
        f"{name} IS NULL, {name}" for name in ("os", *SOURCE_COLUMNS)
    )
    return F.expr(
        f"struct(xxhash64(1, {hash_inputs}) AS high, xxhash64(2, {hash_inputs}) AS low)"
    )
