"""UTC days of instants, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """Calendar day in UTC of a timestamp (an instant), whatever ``spark.sql.session.timeZone`` is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight(day: str) -> Column:
    """The instant 00:00 UTC of ``day`` (ISO date) as a literal, so comparisons reach the Parquet scan."""
    start = dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)
    micros = int((start - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds()) * 1_000_000
    return F.timestamp_micros(F.lit(micros))
