"""Date and time expressions that do not depend on the session time zone.

Load times are instants; the jobs reason about them in UTC.  Converting through
epoch micro- and milliseconds keeps every result independent of
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_midnight(d: Column | str) -> Column:
    """The instant of 00:00 UTC on a date."""
    return F.timestamp_seconds(F.unix_date(_col(d)).cast("long") * 86_400)


def seconds_since_midnight(ts: Column | str, d: Column | str) -> Column:
    """Whole seconds from 00:00 UTC of date ``d`` to instant ``ts``."""
    return F.floor(
        (F.unix_micros(_col(ts)) - F.unix_date(_col(d)).cast("long") * MICROS_PER_DAY) / 1_000_000
    ).cast("long")


def midnight_text(d: Column | str) -> Column:
    """``yyyy-MM-dd 00:00:00`` for a date, the text form used in history row hashes."""
    return F.concat(F.date_format(_col(d), "yyyy-MM-dd"), F.lit(" 00:00:00"))


def business_date(interval_end: Column | str) -> Column:
    """A run loads the day before its interval end."""
    return F.date_sub(_col(interval_end), 1)


def file_date(d: Column | str) -> Column:
    """Date as ``YYYYMMDD``, the form in landing file names."""
    return F.date_format(_col(d), "yyyyMMdd")


def request_date(d: Column | str) -> Column:
    """Date as ``YYYY/MM/DD``, the form in scraper requests."""
    return F.date_format(_col(d), "yyyy/MM/dd")


def iso_date(d: Column | str) -> Column:
    """Date as ``YYYY-MM-DD``, the form passed to the forecast procedures."""
    return F.date_format(_col(d), "yyyy-MM-dd")


# Freshness thresholds for the raw readings: warn after one day, error after three.
WARN_AFTER_SECONDS = 86_400
ERROR_AFTER_SECONDS = 3 * 86_400


def freshness_status(age_seconds: Column, empty: Column | None = None,
                     warn_after: int = WARN_AFTER_SECONDS,
                     error_after: int = ERROR_AFTER_SECONDS) -> Column:
    """'error' past ``error_after`` seconds (or when ``empty``), 'warn' past ``warn_after``, else 'pass'."""
    cond = age_seconds > error_after
    if empty is not None:
        cond = empty | cond
    return (F.when(cond, "error")
            .when(age_seconds > warn_after, "warn")
            .otherwise("pass"))


def days_between(start: dt.date, end: dt.date) -> list[dt.date]:
    """Every date from ``start`` to ``end``."""
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
