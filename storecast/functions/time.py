"""Calendar helpers over zoneless (wall-clock) order and observation times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The zone the sales lookback window is measured in, and its defaults.
LOOKBACK_ZONE = "Asia/Riyadh"
LOOKBACK_DAYS = 60
DEFAULT_AS_OF = dt.datetime(2023, 12, 31, 21, 0, 0, tzinfo=dt.timezone.utc)


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a wall-clock time, as a date.

    Casting to date first keeps ``timestamp_ntz`` values free of any zone.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(c.cast("date"), "month")


def calendar_day(ts: Column | str) -> Column:
    """Calendar date of a wall-clock time."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return c.cast("date")


def iso_weekday(ts: Column | str) -> Column:
    """ISO day of the week, 1 for Monday to 7 for Sunday."""
    c = F.col(ts) if isinstance(ts, str) else ts
    # dayofweek() is 1 for Sunday; shift so Monday is 1.
    return (((F.dayofweek(c.cast("date")) + 5) % 7) + 1).cast("int")


def lookback_cutoff(as_of: dt.datetime = DEFAULT_AS_OF, days: int = LOOKBACK_DAYS,
                    zone: str = LOOKBACK_ZONE) -> Column:
    """Wall-clock time of ``as_of`` in ``zone`` minus ``days`` whole days.

    ``as_of`` is an instant; a naive value is taken as UTC.  The result is a
    ``timestamp_ntz`` literal, folded to a constant by the optimizer and
    compared directly with ``order_date`` so the filter reaches the scan.
    """
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    instant = F.lit(as_of.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S"))
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), instant.cast("timestamp_ntz"))
    return F.timestamp_add("DAY", F.lit(-int(days)), local)


MICROS_PER_DAY = 86_400_000_000


def utc_date(instant: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / MICROS_PER_DAY).cast("int"))
