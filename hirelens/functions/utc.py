"""UTC calendar buckets that do not depend on the session time zone.

Spark renders ``to_date`` and ``date_trunc`` in the session time zone.
The feed's days and months are UTC calendar units, so these helpers work
from epoch seconds instead and give the same answer under any setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / DAY_SECONDS).cast("int"))


def date_start(d: str | Column) -> Column:
    """Midnight UTC at the start of a date, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(_col(d)).cast("long") * DAY_SECONDS)


def utc_day_start(ts: str | Column) -> Column:
    return date_start(utc_date(ts))


def utc_month_start(ts: str | Column) -> Column:
    """The first instant of the UTC calendar month of a timestamp."""
    return date_start(F.trunc(utc_date(ts), "month"))
