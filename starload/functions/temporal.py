"""Day and minute arithmetic on instants, independent of the session time zone.

Extract slices, date keys and time keys are defined on UTC wall-clock time. The
helpers here derive them from ``unix_micros`` so the result never depends on
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# End date of an open version ("valid until further notice").
OPEN = dt.date(9999, 12, 31)

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_MINUTE = 60_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    micros = F.unix_micros(_col(ts))
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_minute_of_day(ts: Column | str) -> Column:
    """Minute of the UTC day (0-1439) of a timestamp; seconds are dropped."""
    micros_in_day = F.pmod(F.unix_micros(_col(ts)), F.lit(_MICROS_PER_DAY))
    return ((micros_in_day - F.pmod(micros_in_day, F.lit(_MICROS_PER_MINUTE))) / F.lit(_MICROS_PER_MINUTE)).cast("int")


def hhmi_text(minute_of_day: Column | str) -> Column:
    """24-hour ``HHMI`` text of a minute of the day, e.g. 1439 -> ``'2359'``."""
    m = _col(minute_of_day)
    hours = F.floor(m / 60).cast("int")
    minutes = F.pmod(m, F.lit(60)).cast("int")
    return F.concat(F.lpad(hours.cast("string"), 2, "0"), F.lpad(minutes.cast("string"), 2, "0"))


def date_key(d: Column | str) -> Column:
    """Date key: MD5 of the date as ``YYYYMMDD``; NULL stays NULL."""
    return F.md5(F.date_format(_col(d).cast("date"), "yyyyMMdd"))


def minute_key(minute_of_day: Column | str) -> Column:
    """Time key: MD5 of the minute as 24-hour ``HHMI``; NULL stays NULL."""
    return F.md5(hhmi_text(minute_of_day))


def day_bounds(ds: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """The half-open UTC day ``[ds 00:00, ds + 1 day 00:00)`` as aware datetimes."""
    start = dt.datetime(ds.year, ds.month, ds.day, tzinfo=dt.timezone.utc)
    return start, start + dt.timedelta(days=1)


def in_utc_day(ts: Column | str, ds: dt.date) -> Column:
    """True when ``ts`` falls on UTC day ``ds``; NULL timestamps give NULL (dropped by filters)."""
    start, end = day_bounds(ds)
    c = _col(ts)
    return (c >= F.lit(start)) & (c < F.lit(end))
