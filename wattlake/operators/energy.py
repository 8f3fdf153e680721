"""Energy from power change logs.

A reading holds from its instant to the next row of its series; sentinel
and junk rows end the previous hold and hold nothing themselves; the last
row holds nothing.  Holds are cut at edges (local midnights of the site,
or UTC hour edges), so every piece belongs to one day or hour and pieces of
a hold sum to its energy: ``kwh = watts * seconds / 3,600,000``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.timebuckets import seconds_between
from wattlake.operators.intervals import cut_days, cut_slots
from wattlake.operators.joins import with_zone
from wattlake.operators.sequence import chunk_of, collapse_copies, with_neighbor

SERIES = ["site_id", "entity_id"]


def holds(typed: DataFrame, max_hold_seconds: float | None = None, until=None) -> DataFrame:
    """One row per reading with watts and a following row: ``ts`` to ``next_ts``.

    ``max_hold_seconds`` caps each hold (for change logs that may miss rows,
    such as streamed data without sentinels); ``until`` (an instant) lets the
    last reading of each series hold up to it.  Both are off by default.
    """
    rows = collapse_copies(typed.filter(F.col("ts").isNotNull()), SERIES + ["source", "ts", "state", "watts"])
    seq = with_neighbor(rows, SERIES, ["ts"], "next")
    end = F.col("next_ts")
    if until is not None:
        limit = F.lit(until).cast("timestamp")
        end = F.when(end.isNull() & (limit > F.col("ts")), limit).otherwise(end)
    if max_hold_seconds is not None:
        cap = F.col("ts") + F.make_dt_interval(secs=F.lit(float(max_hold_seconds)))
        end = F.when(end.isNotNull(), F.least(end, cap))
    return (seq.withColumn("next_ts", end)
            .filter(F.col("watts").isNotNull() & F.col("next_ts").isNotNull()
                    & (F.col("next_ts") > F.col("ts")))
            .select(*SERIES, "source", "ts", "next_ts", "watts"))


def with_energy(parts: DataFrame) -> DataFrame:
    """Add ``seconds`` and ``kwh`` of each interval at its ``watts``."""
    return (parts.withColumn("seconds", seconds_between("start_ts", "end_ts"))
            .withColumn("kwh", F.col("watts") * F.col("seconds") / F.lit(3_600_000.0)))


def _intervals(h: DataFrame) -> DataFrame:
    return h.withColumnsRenamed({"ts": "start_ts", "next_ts": "end_ts"})


def energy_intervals(typed: DataFrame, sites: DataFrame | None, max_hold_seconds: float | None = None,
                     until=None) -> DataFrame:
    """Pieces of each hold cut at the site's local midnights (UTC when the site is unknown)."""
    h = with_zone(_intervals(holds(typed, max_hold_seconds, until)), sites, ["entity_id", "start_ts"])
    return with_energy(cut_days(h)).select("site_id", "entity_id", "source", "start_ts", "end_ts", "date", "watts",
                                           "seconds", "kwh")


def hourly_intervals(typed: DataFrame, max_hold_seconds: float | None = None, until=None) -> DataFrame:
    """Pieces of each hold cut at UTC hour edges, labelled by ``window_start``."""
    h = _intervals(holds(typed, max_hold_seconds, until))
    return with_energy(cut_slots(h, 3600, "window_start")).select(
        "site_id", "entity_id", "source", "window_start", "start_ts", "end_ts", "watts", "seconds", "kwh")


def run_rows(typed: DataFrame) -> DataFrame:
    """Readings with watts > 0 that follow one another in a series, with the number ``_run`` of their run.

    A zero, negative, sentinel or junk row ends a run.  The run number of a
    row is the count of breaking rows before it; it is a prefix sum within
    the chunk plus the breaks of all earlier chunks (a small window over the
    per-chunk totals), so no series is sorted in one task.  Exact copies of a
    reading are collapsed first; ``_copies`` counts them.
    """
    rows = collapse_copies(typed.filter(F.col("ts").isNotNull()), SERIES + ["ts", "state", "watts"])
    seq = with_neighbor(rows, SERIES, ["ts"], "next")
    on = F.coalesce(F.col("watts") > 0, F.lit(False))
    seq = seq.withColumn("_brk", F.when(on, 0).otherwise(1))
    inner = Window.partitionBy("_series", "_chunk").orderBy("_rn").rowsBetween(Window.unboundedPreceding, 0)
    seq = seq.withColumn("_cum", F.sum("_brk").over(inner))
    # Breaks per chunk straight from the rows (a partial aggregate), not from the windowed rows.
    totals = (rows.groupBy(F.struct(*SERIES).alias("_series"), chunk_of("ts").alias("_chunk"))
              .agg(F.count_if(~on).alias("_tot")))
    before = Window.partitionBy("_series").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_series", "_chunk", F.coalesce(F.sum("_tot").over(before), F.lit(0)).alias("_off"))
    return (seq.filter(on).join(offsets, ["_series", "_chunk"])
            .withColumn("_run", F.col("_off") + F.col("_cum")))


def run_cycles(typed: DataFrame) -> DataFrame:
    """Runs of consecutive readings with watts > 0 per series, with their energy."""
    runs = run_rows(typed).withColumn("_hold_kwh", F.coalesce(
        F.col("watts") * seconds_between("ts", "next_ts") / F.lit(3_600_000.0), F.lit(0.0)))
    return (runs.groupBy(*SERIES, "_run")
            .agg(F.min("ts").alias("run_start"),
                 F.max_by("next_ts", F.struct("_chunk", "_rn")).alias("run_end"),
                 F.sum("_copies").alias("readings"),
                 F.max("watts").alias("max_watts"),
                 F.sum("_hold_kwh").alias("kwh"))
            .select(*SERIES, "run_start", "run_end", "readings", "max_watts", "kwh"))
