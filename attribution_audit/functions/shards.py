"""Column expressions for parsing and filtering the date suffix of daily event shards."""

from functools import reduce
from operator import or_
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F


def shard_token() -> Column:
    """Extract the part of ``shard_suffix`` after the last underscore, e.g. ``20240305`` from ``reload_20240305``."""
    return F.substring_index("shard_suffix", "_", -1)


def has_token_between(lower: str, upper: str) -> Column:
    """Check whether the shard token is within the inclusive bounds, which must differ and have equal length.

    Predicates on derived columns cannot be pushed down to Parquet, so a looser filter on the raw suffix is added:
    a matching suffix is either the token itself, or contains an underscore followed by an in-range token prefix.
    """
    common_prefix = commonprefix([lower, upper])
    suffix = F.col("shard_suffix")
    prefixes = (
        common_prefix + chr(code)
        for code in range(
            ord(lower[len(common_prefix)]), ord(upper[len(common_prefix)]) + 1
        )
    )
    pushdown_filter = reduce(
        or_,
        (suffix.contains(f"_{prefix}") for prefix in prefixes),
        suffix.between(lower, upper),
    )
    return pushdown_filter & shard_token().between(lower, upper)


def shard_date() -> Column:
    """Parse the shard token as a ``yyyyMMdd`` date, returning null if it is invalid."""
    token = shard_token()
    iso_date = F.concat_ws(
        "-", token.substr(1, 4), token.substr(5, 2), token.substr(7, 2)
    )
    return F.when(token.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))
