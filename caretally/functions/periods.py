"""Period and timestamp helpers. A period is a ``YYYY-MM`` string, which sorts chronologically."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month names as they appear in report titles and file names.
MONTH_NAMES = (
    "Jan",
    "Fev",
    "Mar",
    "Abr",
    "Mai",
    "Jun",
    "Jul",
    "Ago",
    "Set",
    "Out",
    "Nov",
    "Dez",
)

_MONTH_PATTERN = "[0-9]{4}-(0[1-9]|1[0-2])"


def add_months(period: str, months: int) -> str:
    """Add the given number of months to a period."""
    if not re.fullmatch(_MONTH_PATTERN, period):
        raise ValueError(f"A period must be written as YYYY-MM, not {period!r}.")
    year, month = divmod(int(period[:4]) * 12 + int(period[5:]) - 1 + months, 12)
    return f"{year:04d}-{month + 1:02d}"


def month_range(start: str, end: str, first_n: int | None = None) -> tuple[str, ...]:
    """List the periods from ``start`` to ``end`` inclusive, optionally limited to ``first_n``."""
    if first_n is not None and first_n < 1:
        raise ValueError("first_n must be at least 1.")
    periods = []
    period = add_months(start, 0)
    last_period = add_months(end, 0)
    while period <= last_period:
        periods.append(period)
        period = add_months(period, 1)
    return tuple(periods[:first_n])


def is_month(period: Column) -> Column:
    """Check whether a period is a valid ``YYYY-MM`` month, rather than text such as 'unknown'."""
    return period.rlike(rf"\A{_MONTH_PATTERN}\z")


def format_period(year: Column, month: Column) -> Column:
    """Format a year and month as ``YYYY-MM``."""
    return F.concat_ws("-", F.lpad(year, 4, "0"), F.lpad(month, 2, "0"))


def year_of(period: Column) -> Column:
    """Return a period's year, or null for text such as 'unknown'."""
    return F.substring(period, 1, 4).try_cast("int")


def month_of(period: Column) -> Column:
    """Return a period's month of the year, from 1 to 12."""
    return F.substring(period, 6, 2).try_cast("int")


def month_index(period: Column) -> Column:
    """Return a sequential month index that is contiguous across year boundaries."""
    return year_of(period) * 12 + month_of(period)


def period_label(period: Column, separator: str = "/") -> Column:
    """Format a period as a label, e.g. 'Fev/2024'."""
    month_name = F.get(F.lit(list(MONTH_NAMES)), month_of(period) - 1)
    return F.concat(month_name, F.lit(separator), F.substring(period, 1, 4))


def hour_start(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour.

    ``date_trunc`` would convert via the session time zone and shift times that fall in a DST gap.
    """
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def truncate_to_minute(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the minute."""
    return hour_start(timestamp) + F.make_dt_interval(mins=F.minute(timestamp))
