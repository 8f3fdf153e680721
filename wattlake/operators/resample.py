"""Resampling irregular readings into regular time buckets.

One ``groupBy`` on (keys, bucket) for every series at once; Spark runs a
partial aggregate before the shuffle, so a hot sensor or site costs no more
than its number of buckets.  Rounded means are computed on exact decimals:
the sum of watts as ``decimal(38,10)`` divided by the count, rounded half
away from zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.timebuckets import bucket_date, floor_time, nearest_time

SERIES = ("site_id", "entity_id")


def exact_mean(watts: Column | str, digits: int | None) -> Column:
    """Mean of non-NULL values; rounded exactly to ``digits`` decimals, or unrounded when None.

    Values or sums beyond ``decimal(38,10)`` give the plain mean of doubles, which has no decimals at that size.
    """
    w = F.col(watts) if isinstance(watts, str) else watts
    if digits is None:
        return F.avg(w)
    dec = w.try_cast("decimal(38,10)")
    exact = F.when(F.count(dec) == F.count(w), F.round(F.try_sum(dec) / F.count(dec), digits).cast("double"))
    return F.coalesce(exact, F.avg(w))


def bucket(ts: Column | str, seconds: int, align: str) -> Column:
    if align == "floor":
        return floor_time(ts, seconds)
    if align == "nearest":
        return nearest_time(ts, seconds)
    raise ValueError(f"align must be 'floor' or 'nearest', not {align!r}")


def resample(df: DataFrame, seconds: int, align: str = "floor", digits: int | None = 2,
             keys: Sequence[str] = SERIES, with_date: bool = True) -> DataFrame:
    """Mean watts per series and time bucket.

    Rows need ``ts`` and ``watts``; rows without ``ts`` are skipped.  A bucket
    holding only sentinels or junk keeps a NULL mean; empty buckets have no row.
    """
    out = (df.filter(F.col("ts").isNotNull())
           .groupBy(*keys, bucket("ts", seconds, align).alias("window_start"))
           .agg(exact_mean("watts", digits).alias("average_state")))
    if with_date:
        out = out.withColumn("date", bucket_date("window_start"))
    return out


def resample_latest_landing(typed: DataFrame, latest: DataFrame, seconds: int, align: str = "floor",
                            digits: int | None = 2, keys: Sequence[str] = SERIES,
                            with_date: bool = True) -> DataFrame:
    """:func:`resample` over the rows of each file's latest landing, without shuffling raw rows.

    ``typed`` carries ``file_name`` and ``landed_at`` of every landing;
    ``latest`` holds (site_id, file_name, landed_at) of the landing to keep.
    Readings are first reduced map-side to exact partial sums per (keys,
    bucket, file, landing); only those partials meet ``latest`` and are
    merged, so the shuffle carries one row per series, bucket and landing.
    """
    dec = F.col("watts").try_cast("decimal(38,10)")
    partial = (typed.filter(F.col("ts").isNotNull())
               .groupBy(*keys, bucket("ts", seconds, align).alias("window_start"), "file_name", "landed_at")
               .agg(F.try_sum(dec).alias("_sum"), F.count(dec).alias("_exact"), F.count("watts").alias("_n"),
                    F.sum("watts").alias("_fsum")))
    kept = partial.join(latest, ["site_id", "file_name", "landed_at"], "left_semi")
    n, mean = F.sum("_n"), F.sum("_fsum") / F.sum("_n")
    if digits is not None:  # values or sums beyond the decimal type keep the mean of doubles
        fits = F.bool_and((F.col("_n") == 0) | ((F.col("_exact") == F.col("_n")) & F.col("_sum").isNotNull()))
        mean = F.coalesce(F.when(fits, F.round(F.try_sum("_sum") / n, digits).cast("double")), mean)
    out = kept.groupBy(*keys, "window_start").agg(F.when(n > 0, mean).alias("average_state"))
    if with_date:
        out = out.withColumn("date", bucket_date("window_start"))
    return out


def meter_minute_avg(df: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Mean per floored minute, two decimals, with the bucket's UTC date."""
    return resample(df, 60, "floor", 2, keys)


def meter_second_avg(df: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Mean per floored second, two decimals."""
    return resample(df, 1, "floor", 2, keys)


def meter_quarter_hour_avg(df: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Mean per nearest quarter hour (the bucket's centre), two decimals."""
    return resample(df, 900, "nearest", 2, keys)


def meter_hour_avg(df: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Mean per nearest hour (the bucket's centre), two decimals."""
    return resample(df, 3600, "nearest", 2, keys)


def sensor_window_avg(df: DataFrame, keys: Sequence[str] = SERIES, width: str = "1 minute") -> DataFrame:
    """Unrounded tumbling-window mean per series, as ``window_start``."""
    return (df.filter(F.col("ts").isNotNull())
            .groupBy(*keys, F.window("ts", width).alias("_w"))
            .agg(F.avg("watts").alias("average_state"))
            .select(*keys, F.col("_w.start").alias("window_start"), "average_state"))


def ordered_series(rollup: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Rollup rows in ascending order of series and time (a range-partitioned global sort)."""
    return rollup.orderBy(*keys, "window_start")
