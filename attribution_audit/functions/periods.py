"""Predicates on a reporting period, which can be fixed or vary per row."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from attribution_audit.functions.shards import has_token_between, shard_token
from attribution_audit.functions.times import start_of_day
from attribution_audit.settings import Period


@dataclass(frozen=True)
class PeriodBounds:
    """Inclusive start and end date columns of a period. ``fixed`` holds the period if it is the same for all rows."""

    start: Column
    end: Column
    fixed: Period | None = None

    @classmethod
    def of(cls, period: Period) -> PeriodBounds:
        return cls(F.lit(period.start), F.lit(period.end), period)

    @classmethod
    def month_of(cls, day: Column) -> PeriodBounds:
        return cls(F.trunc(day, "month"), F.last_day(day))

    @classmethod
    def month_before(cls, as_of: Column) -> PeriodBounds:
        return cls.month_of(F.add_months(as_of, -1))

    @property
    def day_after(self) -> Column:
        return F.date_add(self.end, 1)

    def hold(self, time_column: str) -> Column:
        """Check whether a timestamp column falls within the period."""
        return (F.col(time_column) >= start_of_day(self.start)) & (
            F.col(time_column) < start_of_day(self.day_after)
        )

    def hold_shard(self) -> Column:
        """Check whether the row's shard is in the period's shard range.

        The range includes the day after the period, whose shard contains the last evening's late-arriving events.
        Tokens are compared lexicographically, so a redelivered shard named ``20240305v2`` is in range.
        """
        if self.fixed:
            return has_token_between(*self.fixed.shard_tokens)
        start_token, end_token = (
            F.date_format(day, "yyyyMMdd") for day in (self.start, self.day_after)
        )
        return shard_token().between(start_token, end_token)


def month_start(time_column: str) -> Column:
    """Truncate a timestamp column to the first day of its month."""
    return F.trunc(F.to_date(time_column), "month")
