"""UTC calendar helpers.

Event times are instants (Spark ``timestamp``).  Dates and 15-minute buckets
are always taken in UTC, computed from epoch microseconds so the result does
not depend on the session time zone.  Parameters such as ``as_of`` are plain
Python values turned into literals here, so range filters on ``time`` reach the
Parquet scan as pushed-down timestamp bounds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000

UTC = dt.timezone.utc


def to_instant(value: str | dt.datetime | dt.date) -> dt.datetime:
    """Parse a UTC instant from ``'YYYY-MM-DD[ HH:MM[:SS]]'``, a date or a datetime.

    Naive datetimes are taken as UTC; aware ones are converted to UTC.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.strip().replace("T", " ").rstrip("Z"))
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            return value.replace(tzinfo=UTC)
        return value.astimezone(UTC)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=UTC)
    raise TypeError(f"not an instant: {value!r}")


def to_day(value: str | dt.date | dt.datetime) -> dt.date:
    """Parse a UTC calendar date."""
    if isinstance(value, dt.datetime):
        return to_instant(value).date()
    if isinstance(value, dt.date):
        return value
    return to_instant(value).date()


def day_start(day: dt.date) -> dt.datetime:
    """00:00 UTC of ``day``."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=UTC)


def yesterday(as_of) -> dt.date:
    """The UTC date before the run time ``as_of``."""
    return to_instant(as_of).date() - dt.timedelta(days=1)


def floor_instant(value, minutes: int = 15) -> dt.datetime:
    """Round an instant down to a multiple of ``minutes`` since the epoch."""
    inst = to_instant(value)
    step = minutes * 60
    secs = int(inst.timestamp())
    floored = secs - secs % step
    return dt.datetime.fromtimestamp(floored, tz=UTC)


def ts_lit(value) -> Column:
    """A timestamp literal for an instant."""
    return F.lit(to_instant(value))


def date_lit(value) -> Column:
    return F.lit(to_day(value))


def utc_date(col: str | Column) -> Column:
    """UTC calendar date of a timestamp column."""
    micros = F.unix_micros(F.col(col) if isinstance(col, str) else col)
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def bucket_start(col: str | Column, minutes: int = 15) -> Column:
    """Start of the ``minutes``-wide UTC bucket holding a timestamp.

    A row exactly on a boundary opens its bucket.
    """
    step = minutes * MICROS_PER_MINUTE
    micros = F.unix_micros(F.col(col) if isinstance(col, str) else col)
    return F.timestamp_micros(F.floor(micros / F.lit(step)) * F.lit(step))


def in_days(col: str | Column, start, end) -> Column:
    """Rows whose UTC date lies in ``[start, end]``, written as a timestamp range.

    Expressed on the raw column so that Parquet row groups are skipped.
    """
    c = F.col(col) if isinstance(col, str) else col
    lo = day_start(to_day(start))
    hi = day_start(to_day(end) + dt.timedelta(days=1))
    return (c >= F.lit(lo)) & (c < F.lit(hi))


def before(col: str | Column, as_of) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c < ts_lit(as_of)
