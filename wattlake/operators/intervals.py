"""Cutting intervals at clock edges, and matching intervals that overlap.

An interval is half-open, from ``start_ts`` to ``end_ts``.  Cutting gives one row per part of
positive length, with these two columns clipped to the part; the parts of an interval add up to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.timebuckets import day_start_utc, days_between, local_date


def _last_instant() -> Column:
    return F.col("end_ts") - F.expr("interval 1 microsecond")


def _clip(df: DataFrame, start: Column, end: Column) -> DataFrame:
    return (df.withColumns({"start_ts": F.greatest("start_ts", start), "end_ts": F.least("end_ts", end)})
            .filter(F.col("end_ts") > F.col("start_ts")))


def cut_days(df: DataFrame) -> DataFrame:
    """Cut at midnights of the zone in ``tz`` (UTC when NULL); ``date`` is each part's local day."""
    held = df.withColumns({"_first": local_date("start_ts", "tz"), "_last": local_date(_last_instant(), "tz")})
    one_day = F.col("_first") == F.col("_last")  # nearly all intervals: nothing to cut
    days = F.when(one_day, F.array("_first")).otherwise(days_between(F.col("_first"), F.col("_last")))
    start = F.when(one_day, F.col("start_ts")).otherwise(day_start_utc("date", "tz"))
    end = F.when(one_day, F.col("end_ts")).otherwise(day_start_utc(F.date_add("date", 1), "tz"))
    return _clip(held.withColumn("date", F.explode(days)), start, end).drop("_first", "_last")


def cut_slots(df: DataFrame, seconds: int, name: str) -> DataFrame:
    """Cut at epoch-aligned slots of ``seconds``; column ``name`` is the slot's first instant."""
    first, last = (F.floor(F.unix_seconds(c) / seconds) * seconds for c in (F.col("start_ts"), _last_instant()))
    cut = df.filter("end_ts > start_ts").withColumn("_slot", F.explode(F.sequence(first, last, F.lit(seconds).cast("long"))))
    return (_clip(cut, F.timestamp_seconds("_slot"), F.timestamp_seconds(F.col("_slot") + seconds))
            .withColumn(name, F.timestamp_seconds("_slot")).drop("_slot"))


def cut_at(df: DataFrame, slots: DataFrame, keys: Sequence[str], seconds: int, name: str) -> DataFrame:
    """Keep only what lies in given slots of ``seconds``; column ``name`` is the slot's first instant.

    ``slots`` has one row per ``keys`` with its slots' starts in the array ``_starts``.
    """
    length = F.make_dt_interval(secs=F.lit(float(seconds)))
    met = F.filter("_starts", lambda at: (at < F.col("end_ts")) & (at + length > F.col("start_ts")))
    return _clip(df.join(slots, list(keys)).withColumn(name, F.explode(met)), F.col(name), F.col(name) + length).drop("_starts")


def clock_offset(instant: Column) -> Column:
    """Seconds by which the clock of ``tz`` is ahead of UTC at an instant."""
    return F.unix_seconds(F.from_utc_timestamp(instant, F.coalesce("tz", F.lit("UTC")))) - F.unix_seconds(instant)


def cut_clock_hours(df: DataFrame, ahead_hours: int = 0) -> DataFrame:
    """Cut at the full hours of the clock in ``tz``, also where the clock is changed.

    ``hour`` is the part's clock hour (0 to 23) and ``hour_start`` the instant at which that hour
    began, so an hour that the clock repeats counts as two.  With ``ahead_hours`` the parts also
    stay within one clock hour when they are moved up to that many hours later.
    """
    # Zones change their clocks at quarter hours at the finest; a change inside the interval needs that grid.
    late = _last_instant() + F.make_dt_interval(hours=F.lit(ahead_hours))
    step = F.when(clock_offset(F.col("start_ts")) == clock_offset(late), 3600).otherwise(900).cast("long")
    start = F.unix_seconds("start_ts")
    cut = (df.filter("end_ts > start_ts").withColumn("_step", step)
           .withColumn("_slot", F.explode(F.sequence(start - F.pmod(start + clock_offset(F.col("start_ts")), "_step"),
                                                     F.unix_seconds(_last_instant()), F.col("_step")))))
    parts = _clip(cut, F.timestamp_seconds("_slot"), F.timestamp_seconds(F.col("_slot") + F.col("_step")))
    clock = F.unix_seconds("start_ts") + clock_offset(F.col("start_ts"))
    return (parts.withColumn("hour", F.floor(F.pmod(clock, F.lit(86400)) / 3600).cast("int"))
            .withColumn("hour_start", F.timestamp_seconds(F.unix_seconds("start_ts") - F.pmod(clock, F.lit(3600))))
            .drop("_slot", "_step"))


def overlap_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner", seconds: int = 3600) -> DataFrame:
    """Match the intervals of two tables with equal ``keys`` where they overlap.

    Both sides are cut at slots and meet on (keys, slot), so no interval is held against all
    others of its key.  A pair gives one row per slot in which it overlaps, and ``start_ts`` and
    ``end_ts`` are that overlap: add up over the pair.  With ``how="left"`` parts of ``left``
    without a partner stay, with NULL in the columns of ``right``.
    """
    a = cut_slots(left, seconds, "_at")
    b = cut_slots(right, seconds, "_at").withColumnsRenamed({"start_ts": "_from", "end_ts": "_to"})
    same = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in (*keys, "_at")]
    meet = (F.col("a.start_ts") < F.col("b._to")) & (F.col("a.end_ts") > F.col("b._from"))
    joined = a.alias("a").join(b.alias("b"), [*same, meet], how)
    extra = [F.col(f"b.{c}") for c in right.columns if c not in (*keys, "start_ts", "end_ts")]
    kept = [F.col(f"a.{c}") for c in left.columns if c not in ("start_ts", "end_ts")]
    return joined.select(*kept, *extra, F.greatest("a.start_ts", "b._from").alias("start_ts"), F.least("a.end_ts", "b._to").alias("end_ts"))
