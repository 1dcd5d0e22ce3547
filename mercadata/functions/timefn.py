"""Date and duration expressions over zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in microseconds; NULL when either is NULL."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def floor_days(start: Column | str, end: Column | str) -> Column:
    """Signed elapsed days from ``start`` to ``end``, floored: one hour early is -1."""
    m = micros_between(start, end)
    return ((m - F.pmod(m, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")


def late_flag(delay_days: Column | str) -> Column:
    """1 when the delay is at least one whole day; undelivered (NULL) gives 0."""
    return F.when(_col(delay_days) > 0, 1).otherwise(0)


def date_key(c: Column | str) -> Column:
    """The ``YYYYMMDD`` integer key of a date or timestamp; NULL stays NULL."""
    c = _col(c)
    return F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)


def weekday(c: Column | str) -> Column:
    """Day of the week with Monday 0 and Sunday 6."""
    return F.weekday(_col(c))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Fractional hours from ``start`` to ``end``."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def handling_hours(approved: Column | str, carrier: Column | str, clock: Column | str,
                   fallback: float = 24.0) -> Column:
    """Hours from approval to carrier hand-off, or to ``clock`` when not handed off yet.

    A negative or missing duration gives ``fallback``.
    """
    h = hours_between(approved, F.coalesce(_col(carrier), _col(clock)))
    return F.when(h >= 0, h).otherwise(F.lit(fallback))
