"""Which days of published daily usage newly landed files change, and their new figures.

A late file changes days other than its own: the reading before it had held until the next one
then known.  A file landed again can also take readings away.  Both are found from the readings
that only one of the two states of the raw zone has, and from a small table with the first and
last reading of every series and day.  Only the days in reach of a change are computed anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.timebuckets import days_between, local_date
from wattlake.operators import clean, energy, reports
from wattlake.operators.joins import with_zone

SERIES = ["site_id", "entity_id"]
READING = ["source", "ts", "state", "watts"]
FIGURES = ["meter_kwh", "circuit_kwh", "kwh"]


def readings_then_and_now(raw: DataFrame, last_run: str, sites: DataFrame) -> DataFrame:
    """Readings that are current now (``is_new``) or were at ``last_run`` (``is_old``), with their local day.

    ``landed_again`` marks rows of files that landed since.
    """
    since = F.lit(last_run).cast("timestamp")
    files = (raw.groupBy("site_id", "file_name")
             .agg(F.max("landed_at").alias("_now"), F.max(F.when(F.col("landed_at") < since, F.col("landed_at"))).alias("_then")))
    typed = clean.typed_readings(raw, keep=("landed_at",)).filter(F.col("ts").isNotNull())
    old = F.coalesce(F.col("landed_at") == F.col("_then"), F.lit(False))
    rows = (typed.join(files, ["site_id", "file_name"])
            .select(*SERIES, *READING, (F.col("landed_at") == F.col("_now")).alias("is_new"), old.alias("is_old"),
                    (F.col("_now") >= since).alias("landed_again"))
            .filter("is_new OR is_old"))
    return with_zone(rows, sites, ["entity_id", "ts"]).withColumn("date", local_date("ts", "tz")).drop("tz")


def _reading() -> Column:
    return F.struct("ts", F.col("state").isNotNull().alias("_known"), *[c for c in READING if c != "ts"])


def day_edges(readings: DataFrame) -> DataFrame:
    """First and last instant per series and local day, then or now, and the first and last reading of today's state."""
    now = F.when(F.col("is_new"), _reading())
    return (readings.groupBy(*SERIES, "date")
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.min(now).alias("first"), F.max(now).alias("last")))


def days_in_reach(readings: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct (site_id, date) whose energy may differ between the two states.

    A reading that came or went changes its own day and, when it is the first or last of the
    day, all days back or on to the series' next reading.
    """
    changed = (readings.filter("landed_again").groupBy(*SERIES, *READING, "date")
               .agg(F.max("is_new").alias("_now"), F.max("is_old").alias("_then")).filter("_now <> _then")
               .groupBy(*SERIES, "date").agg(F.min("ts").alias("_lo"), F.max("ts").alias("_hi")))
    order = Window.partitionBy(*SERIES).orderBy("date")
    around = edges.select(*SERIES, "date", "first_ts", "last_ts", F.lag("date").over(order).alias("_before"), F.lead("date").over(order).alias("_after"))
    first = F.when(F.col("_lo") <= F.col("first_ts"), F.col("_before"))
    last = F.when(F.col("_hi") >= F.col("last_ts"), F.col("_after"))
    span = days_between(F.coalesce(first, "date"), F.coalesce(last, "date"))
    return changed.join(around, [*SERIES, "date"]).select("site_id", F.explode(span).alias("date")).distinct()


def usage_of_days(readings: DataFrame, edges: DataFrame, days: DataFrame, sites: DataFrame) -> DataFrame:
    """Daily site usage of the given (site_id, date) from the current readings.

    Other days count only with their first and last reading, which bound the holds that reach in.
    """
    inside = readings.filter("is_new").join(days, ["site_id", "date"], "left_semi").select(*SERIES, *READING)
    beside = (edges.join(days.select("site_id").distinct(), "site_id", "left_semi").join(days, ["site_id", "date"], "left_anti")
              .select(*SERIES, F.explode(F.array("first", "last")).alias("_r")).filter(F.col("_r").isNotNull())
              .select(*SERIES, *[f"_r.{c}" for c in READING]))
    pieces = energy.energy_intervals(inside.unionByName(beside), sites)
    return reports.daily_site_usage(pieces.join(days, ["site_id", "date"], "left_semi"))


def differs(old: str, new: str) -> Column:
    """Whether two figures differ by more than rounding: over 0.001 and over a millionth, or only one is there."""
    a, b = F.col(old), F.col(new)
    return F.coalesce(F.abs(a - b) > F.greatest(F.lit(0.001), F.abs(b) * 1e-6), a.isNull() != b.isNull())


def restated(published: DataFrame, fresh: DataFrame, days: DataFrame) -> DataFrame:
    """Old and new figures of the given days where any of them differs."""
    old = published.join(days, ["site_id", "date"], "left_semi").select("site_id", "date", *[F.col(c).alias(f"old_{c}") for c in FIGURES])
    new = fresh.select("site_id", "date", *[F.col(c).alias(f"new_{c}") for c in FIGURES])
    changed = [differs(f"old_{c}", f"new_{c}") for c in FIGURES]
    return old.join(new, ["site_id", "date"], "full").filter(changed[0] | changed[1] | changed[2])
