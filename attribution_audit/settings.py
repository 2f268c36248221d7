"""Business rules and reporting period settings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta

REGISTRATION = "conversionStep_[registration]_success"
FIRST_DEPOSIT = "ftd1"
SECOND_DEPOSIT = "std1"

# Conversion events that partners are paid for, mapped to their header labels, in report order.
CONVERSIONS = {
    FIRST_DEPOSIT: "FTD1",
    "ftd2": "FTD2",
    SECOND_DEPOSIT: "STD1",
    "dep300": "Dep300",
    REGISTRATION: "REG",
}

PLATFORMS = ("Android", "iOS")
HOME_COUNTRY = "RU"
ALL_COUNTRIES = "ALL"
REPORT_TIME_ZONE = "Europe/Moscow"

# Attribution models: NEW assigns conversions to a period by event time, OLD by install time.
NEW_MODEL = "NEW"
OLD_MODEL = "OLD"
CONVERSION_WINDOW_DAYS = 30

# Tracker-defined values: the suffix of integrated network names, and the verdict that credits no partner.
NETWORK_SUFFIX = "_int"
ORGANIC = "organic"

# Thresholds for touch-to-install and install-to-registration delays that are rare among real users.
FAST_INSTALL_SECONDS = 10
SLOW_INSTALL_SECONDS = 3600
FAST_REGISTRATION_SECONDS = 60

# The tracker returns at most this many records per download.
EXPORT_ROW_LIMIT = 10_000

# Maximum uncompressed attachment size that report recipients accept.
DELIVERY_PART_BYTES = 50 * 1024 * 1024


@dataclass(frozen=True)
class Period:
    """A date range with inclusive start and end dates."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"period ends on {self.end}, before its start on {self.start}"
            )

    @classmethod
    def month_before(cls, as_of: date) -> Period:
        """Return the reporting period for a run on ``as_of``: the previous calendar month."""
        end = as_of.replace(day=1) - timedelta(days=1)
        return cls(end.replace(day=1), end)

    @property
    def shard_tokens(self) -> tuple[str, str]:
        """The tokens of the first and last daily shards that cover the period."""
        return f"{self.start:%Y%m%d}", f"{self.end + timedelta(days=1):%Y%m%d}"


@dataclass(frozen=True)
class ReportSettings:
    """Settings that control which conversions a report counts and how they are attributed.

    ``fraud_row_cap`` truncates the fraud feed to simulate a row-limited export. It is disabled by default
    because fraud beyond the limit is counted as clean.
    """

    period: Period
    country: str = HOME_COUNTRY
    window_days: int = CONVERSION_WINDOW_DAYS
    network_suffix: str = NETWORK_SUFFIX
    conversions: Mapping[str, str] = field(default_factory=CONVERSIONS.copy)
    fraud_row_cap: int | None = None

    def __post_init__(self) -> None:
        if self.country == ALL_COUNTRIES:
            raise ValueError(
                f"{ALL_COUNTRIES!r} names the region of all countries, not a country"
            )
        if not self.conversions:
            raise ValueError("a report needs at least one conversion event")


# Default run date for jobs, which also determines the default reporting month.
DEFAULT_AS_OF = date(2024, 4, 15)
DEFAULT_SETTINGS = ReportSettings(Period.month_before(DEFAULT_AS_OF))

# Default observation cutoff (exclusive) for jobs that wait for device activity.
DEFAULT_OBSERVED_UNTIL = date(2024, 4, 11)
