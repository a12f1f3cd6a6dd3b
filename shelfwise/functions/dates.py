"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000

# Age band labels; the separator is an en dash (U+2013).
AGING_BUCKETS = ("0–30 Days", "31–60 Days", "61–90 Days", "90+ Days")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    days = F.floor(micros / F.lit(_MICROS_PER_DAY))
    # floor() of a double is exact here: |micros| < 2**53 for any plausible date,
    # and the correction below guards the last-microsecond edge.
    days = F.when(days * F.lit(_MICROS_PER_DAY) > micros, days - 1).otherwise(days)
    return F.date_from_unix_date(days.cast("int"))


def as_date(value) -> Column:
    """A date literal from a ``datetime.date`` or ISO string."""
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def as_utc_timestamp(value) -> Column:
    """A timestamp literal for a UTC instant given as a datetime, date or ISO string."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if not isinstance(value, _dt.datetime):
        value = _dt.datetime.combine(value, _dt.time())
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return F.lit(value)


def aging_days(ts, as_of) -> Column:
    """Whole days from the UTC date of ``ts`` to ``as_of`` (a date)."""
    return F.datediff(as_date(as_of) if not isinstance(as_of, Column) else as_of, utc_date(ts))


def aging_bucket(days) -> Column:
    """Age band: up to 30, 31-60, 61-90 days, else (including NULL) 90+."""
    d = _col(days)
    return (F.when(d <= 30, AGING_BUCKETS[0])
            .when(d <= 60, AGING_BUCKETS[1])
            .when(d <= 90, AGING_BUCKETS[2])
            .otherwise(AGING_BUCKETS[3]))


def week_start(day) -> Column:
    """The Monday on or before a date."""
    d = _col(day)
    # dayofweek: Sunday=1 ... Saturday=7; days since Monday = (dow + 5) % 7
    return F.date_sub(d, ((F.dayofweek(d) + 5) % 7).cast("int"))
