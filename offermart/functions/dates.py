"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from offermart.params import DayRange

MICROS_PER_DAY = 86_400_000_000


def utc_midnight(day: date) -> datetime:
    """Return the start of `day` in UTC."""
    return datetime.combine(day, time(), UTC)


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    micros = F.unix_micros(timestamp_col)
    midnight_micros = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date((midnight_micros / MICROS_PER_DAY).cast("int"))


def within(date_col: str, days: DayRange) -> Column:
    """Check whether a date column is within `days`. Literal bounds allow predicate pushdown."""
    return F.col(date_col).between(days.first, days.last)


def explode_days(days: DayRange) -> Column:
    """Explode each row into one row per date in `days`."""
    if days.first > days.last:
        return F.explode(F.array().cast("array<date>"))
    return F.explode(F.sequence(F.lit(days.first), F.lit(days.last)))
