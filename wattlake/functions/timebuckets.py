"""Time bucketing and calendar helpers.

Buckets are computed from integer epoch seconds or microseconds, so they
are exact and epoch-aligned.  Local calendar functions take an IANA zone
column and assume a UTC session (see :mod:`wattlake.config`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_time(c: Column | str, seconds: int) -> Column:
    """Floor an instant to an epoch-aligned bucket of ``seconds`` (fractions dropped)."""
    s = F.unix_seconds(_col(c))
    return F.timestamp_seconds(s - F.pmod(s, F.lit(seconds)))


def nearest_time(c: Column | str, seconds: int) -> Column:
    """Round an instant's whole seconds to the nearest bucket boundary, halves going up."""
    s = F.unix_seconds(_col(c)) + F.lit(seconds // 2)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(seconds)))


def bucket_date(c: Column | str, tz: Column | str | None = None) -> Column:
    """A bucket's calendar date as 'yyyy-MM-dd' text, in UTC or in the zone ``tz``."""
    if tz is None:
        return F.date_format(_col(c), "yyyy-MM-dd")
    zone = _col(tz) if isinstance(tz, Column) else F.lit(tz)
    return F.date_format(F.from_utc_timestamp(_col(c), zone), "yyyy-MM-dd")


def local_date(c: Column | str, tz: Column | str) -> Column:
    """Calendar date of an instant in the zone ``tz`` (UTC when NULL)."""
    zone = F.coalesce(_col(tz), F.lit("UTC"))
    return F.to_date(F.from_utc_timestamp(_col(c), zone))


def day_start_utc(d: Column | str, tz: Column | str) -> Column:
    """Instant at which local date ``d`` begins in zone ``tz`` (days may last 23 or 25 h)."""
    zone = F.coalesce(_col(tz), F.lit("UTC"))
    return F.to_utc_timestamp(_col(d).cast("timestamp"), zone)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds with microsecond fractions."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)


def date_spine(spark, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One row per day of an inclusive range; a reversed range gives no rows."""
    s, e = F.to_date(F.lit(str(start))), F.to_date(F.lit(str(end)))
    return (spark.range(1)
            .select(F.explode(F.when(s <= e, F.sequence(s, e, F.expr("interval 1 day")))
                              .otherwise(F.array().cast("array<date>"))).alias("date")))


def days_between(start: Column, end: Column) -> Column:
    """Array of dates from ``start`` to ``end`` inclusive, empty when reversed."""
    return F.when(start <= end, F.sequence(start, end, F.expr("interval 1 day"))) \
        .otherwise(F.array().cast("array<date>"))
