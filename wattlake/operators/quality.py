"""Data quality: counts of bad rows, quarantines, missing data, outliers, duplicate files."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.names import file_day
from wattlake.functions.parsing import is_sentinel, parse_event_time, parse_state, state_kind
from wattlake.functions.timebuckets import days_between
from wattlake.operators.sequence import with_neighbor

SERIES = ["site_id", "entity_id"]
RAW_COLUMNS = ["site_id", "entity_id", "state", "last_changed", "file_name", "source", "landed_at"]


def state_value_parsing(raw: DataFrame) -> DataFrame:
    """Every distinct state text with its parsed watts, its class and its row count."""
    return (raw.groupBy("state").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("watts", parse_state("state"))
            .withColumn("kind", state_kind("state", "watts"))
            .select("state", "watts", "kind", "rows"))


def quality_report(current: DataFrame, typed: DataFrame) -> DataFrame:
    """Per sensor: rows, bad timestamps, sentinels, non-numeric states, negatives, repeats, span.

    Repeats need a distinct count over all raw columns: the rows are first
    reduced to (row, multiplicity), a map-side combined aggregate, and
    summed per sensor.
    """
    sentinel = is_sentinel("state")
    counts = (typed.groupBy(*SERIES)
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.count_if(F.col("ts").isNull()).alias("bad_ts"),
                   F.count_if(sentinel).alias("sentinels"),
                   F.count_if(~sentinel & F.col("watts").isNull()).alias("non_numeric"),
                   F.count_if(F.col("watts") < 0).alias("negatives"),
                   F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    repeats = (current.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
               .groupBy(*SERIES).agg(F.sum(F.col("_n") - 1).alias("repeats")))
    return (counts.join(repeats, SERIES, "left")
            .select(*SERIES, "rows", "bad_ts", "sentinels", "non_numeric", "negatives",
                    F.coalesce("repeats", F.lit(0)).cast("long").alias("repeats"), "first_ts", "last_ts"))


def quality_report_latest_landing(raw: DataFrame, latest: DataFrame) -> DataFrame:
    """:func:`quality_report` over each file's latest landing, counting per landing first.

    Both the per-sensor counts and the repeat counts are reduced per (sensor,
    file, landing) map-side; only those partials meet ``latest``.
    """
    keys = ["site_id", "file_name", "landed_at"]
    typed = raw.select(*RAW_COLUMNS, parse_state("state").alias("watts"),
                       parse_event_time("last_changed").alias("ts"))
    sentinel = is_sentinel("state")
    partial = (typed.groupBy(*SERIES, "file_name", "landed_at")
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.count_if(F.col("ts").isNull()).alias("bad_ts"),
                    F.count_if(sentinel).alias("sentinels"),
                    F.count_if(~sentinel & F.col("watts").isNull()).alias("non_numeric"),
                    F.count_if(F.col("watts") < 0).alias("negatives"),
                    F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    counts = (partial.join(latest, keys, "left_semi").groupBy(*SERIES)
              .agg(*[F.sum(c).alias(c) for c in ("rows", "bad_ts", "sentinels", "non_numeric", "negatives")],
                   F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")))
    repeats = (raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
               .join(latest, keys, "left_semi")
               .groupBy(*SERIES).agg(F.sum(F.col("_n") - 1).alias("repeats")))
    return (counts.join(repeats, SERIES, "left")
            .select(*SERIES, *[F.col(c).cast("long").alias(c) for c in
                               ("rows", "bad_ts", "sentinels", "non_numeric", "negatives")],
                    F.coalesce("repeats", F.lit(0)).cast("long").alias("repeats"), "first_ts", "last_ts"))


def quarantine_reason():
    return (F.when(F.col("ts").isNull(), F.lit("bad_ts"))
            .when(is_sentinel("state"), F.lit("sentinel"))
            .when(F.col("watts").isNull(), F.lit("not_numeric")))


def split_clean(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): clean rows have ts and watts, one per (series, ts, state)."""
    reason = quarantine_reason()
    clean = (typed.filter(F.col("ts").isNotNull() & F.col("watts").isNotNull())
             .select(*SERIES, "ts", "state", "watts")
             .dropDuplicates([*SERIES, "ts", "state"]))
    quarantine = typed.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    return clean, quarantine


def missing_buckets(rollup: DataFrame, seconds: int = 60) -> DataFrame:
    """Buckets missing between each series' first and last bucket.

    Only gaps are expanded: each present bucket is paired with the next one
    and the buckets strictly between them are generated day by day, so no
    grid of the whole history is built and no anti join is needed.
    """
    step = F.expr(f"interval {seconds} seconds")
    seq = with_neighbor(rollup.select(*SERIES, "window_start"), SERIES, ["window_start"], "next",
                        ts_col="window_start", tie_col=None)
    gaps = (seq.filter(F.col("next_window_start") > F.col("window_start") + step)
            .select(*SERIES, (F.col("window_start") + step).alias("g_start"),
                    (F.col("next_window_start") - step).alias("g_end")))
    by_day = gaps.withColumn("_day", F.explode(days_between(F.to_date("g_start"), F.to_date("g_end"))))
    lo = F.greatest(F.col("g_start"), F.col("_day").cast("timestamp"))
    hi = F.least(F.col("g_end"), F.date_add("_day", 1).cast("timestamp") - F.expr("interval 1 microsecond"))
    grid = F.when(lo <= hi, F.sequence(lo, hi, step)).otherwise(F.array().cast("array<timestamp>"))
    return (by_day.select(*SERIES, F.explode(grid).alias("window_start"))
            .filter(F.pmod(F.unix_seconds("window_start"), F.lit(seconds)) == 0)
            .withColumn("date", F.to_date("window_start")))


def _band(value: str):
    """Number of the band, about 1.6 % wide, that a value falls into; larger values never get a smaller one."""
    v = F.col(value)
    return F.floor(F.greatest(F.least(F.signum(v) * F.log1p(F.abs(v)) * 64, F.lit(1e6)), F.lit(-1e6)))


def exact_quantiles(values: DataFrame, keys: list[str], column: str, shares: tuple[float, ...]) -> DataFrame:
    """Exact quantiles of each key as array ``_q``, interpolated linearly between ranks.

    Counts per band of values show which bands hold the wanted ranks; only the values of those
    bands are put in order, each band on its own.  So no task holds all distinct values of a key.
    """
    counts = values.groupBy(*keys, F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n")).withColumn("_band", _band("_v"))
    series = Window.partitionBy(*keys)
    earlier = series.orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    bands = (counts.groupBy(*keys, "_band").agg(F.sum("_n").alias("_in"))
             .withColumns({"_first": F.coalesce(F.sum("_in").over(earlier), F.lit(0)), "_total": F.sum("_in").over(series)}))
    places = [(F.col("_total") - 1) * share for share in shares]
    ranks = [rank for place in places for rank in (F.floor(place), F.ceil(place))]

    def holds(rank, n: str):
        return (rank >= F.col("_first")) & (rank < F.col("_first") + F.col(n))

    wanted = bands.filter(reduce(or_, [holds(r, "_in") for r in ranks])).drop("_in")
    smaller = Window.partitionBy(*keys, "_band").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    ordered = (counts.join(wanted, [*keys, "_band"])
               .withColumn("_first", F.col("_first") + F.coalesce(F.sum("_n").over(smaller), F.lit(0))))
    found = ordered.groupBy(*keys, "_total").agg(*[F.max(F.when(holds(r, "_n"), F.col("_v"))).alias(f"_r{i}") for i, r in enumerate(ranks)])

    def between(i: int):
        place, low, high = places[i], F.col(f"_r{2 * i}"), F.col(f"_r{2 * i + 1}")
        return F.when(low == high, low).otherwise((F.ceil(place) - place) * low + (place - F.floor(place)) * high)

    return found.select(*keys, F.array(*map(between, range(len(shares)))).alias("_q"))


def tukey_fences(values: DataFrame, keys: list[str], approx: bool, k: float = 1.5,
                 accuracy: int = 10_000) -> DataFrame:
    """Per-series Q1, Q3 of non-zero watts and the fences ``Q1 - k*IQR``, ``Q3 + k*IQR``."""
    nz = values.filter(F.col("watts") != 0)
    if approx:
        quart = nz.groupBy(*keys).agg(F.percentile_approx("watts", [0.25, 0.75], accuracy).alias("_q"))
    else:
        quart = exact_quantiles(nz, keys, "watts", (0.25, 0.75))
    iqr = F.col("_q")[1] - F.col("_q")[0]
    return quart.select(*keys, (F.col("_q")[0] - k * iqr).alias("lower_fence"),
                        (F.col("_q")[1] + k * iqr).alias("upper_fence"))


def flag_outliers(typed: DataFrame, k: float = 1.5, approx: bool = False) -> DataFrame:
    """Every reading with its series' fences; non-zero readings outside them are flagged."""
    rows = typed.filter(F.col("ts").isNotNull() & F.col("watts").isNotNull()) \
        .select(*SERIES, "ts", "watts")
    fences = tukey_fences(rows, SERIES, approx, k)
    outside = (F.col("watts") < F.col("lower_fence")) | (F.col("watts") > F.col("upper_fence"))
    return (rows.join(fences, SERIES, "left")
            .withColumn("is_outlier", F.coalesce((F.col("watts") != 0) & outside, F.lit(False))))


def missing_sensor_days(expected: DataFrame, present: DataFrame, start: str, end: str) -> DataFrame:
    """Expected (site_id, entity_id) sensors times the day range, minus the days present.

    The range is expanded per sensor with ``sequence`` (no cross join); the
    present days are a distinct projection of the current rows.
    """
    s, e = F.to_date(F.lit(str(start))), F.to_date(F.lit(str(end)))
    grid = expected.distinct().withColumn("date", F.explode(days_between(s, e)))
    return grid.join(present, SERIES + ["date"], "left_anti")


def export_requests(missing: DataFrame, incomplete: DataFrame, now: str, kept_days: int = 10) -> DataFrame:
    """Which sensor-days to ask the hubs for, as unbroken runs of days per sensor.

    Both inputs have one row per sensor and day.  Hubs keep ``kept_days`` of history: days that
    they still hold whole get the status 'fetch', earlier ones 'gone'.
    """
    held_from = F.date_add((F.lit(now).cast("timestamp") - F.expr(f"interval {kept_days} days") - F.expr("interval 1 microsecond")).cast("date"), 1)
    days = (missing.select(*SERIES, "date", F.lit(True).alias("_missing"))
            .unionByName(incomplete.select(*SERIES, "date", F.lit(False).alias("_missing")))
            .groupBy(*SERIES, "date").agg(F.max("_missing").alias("_missing"))
            .withColumn("status", F.when(F.col("date") >= held_from, F.lit("fetch")).otherwise(F.lit("gone"))))
    place = F.row_number().over(Window.partitionBy(*SERIES, "status").orderBy("date"))  # one row per day at most
    return (days.withColumn("_run", F.date_sub("date", place)).groupBy(*SERIES, "status", "_run")
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count_if("_missing").alias("missing_days"),
                 F.count_if(~F.col("_missing")).alias("incomplete_days")).drop("_run"))


def expected_sensors(circuits: DataFrame, sites: DataFrame) -> DataFrame:
    meters = sites.filter(F.col("meter_entity_id").isNotNull()) \
        .select("site_id", F.col("meter_entity_id").alias("entity_id"))
    return circuits.select(*SERIES).unionByName(meters).distinct()


def present_sensor_days(current: DataFrame) -> DataFrame:
    """Distinct (site_id, entity_id, file day) of current rows."""
    return current.select(*SERIES, file_day("file_name").alias("date")).distinct()


def present_sensor_days_latest_landing(raw: DataFrame, latest: DataFrame) -> DataFrame:
    """As :func:`present_sensor_days`, reducing each landing to its sensors before the landing filter."""
    files = raw.select(*SERIES, "file_name", "landed_at").distinct()
    kept = files.join(latest, ["site_id", "file_name", "landed_at"], "left_semi")
    return kept.select(*SERIES, file_day("file_name").alias("date")).distinct()


def circuit_rows_latest_landing(raw: DataFrame, latest: DataFrame) -> DataFrame:
    """Current circuit rows per sensor, counted per landing before the landing filter."""
    partial = (raw.filter(F.col("source") == "circuits")
               .groupBy(*SERIES, "file_name", "landed_at").agg(F.count(F.lit(1)).alias("_n")))
    kept = partial.join(latest, ["site_id", "file_name", "landed_at"], "left_semi")
    return kept.groupBy(*SERIES).agg(F.sum("_n").alias("rows"))


def circuit_catalog_audit(circuits: DataFrame, current: DataFrame | None = None,
                          seen: DataFrame | None = None) -> DataFrame:
    """Listed circuits against the circuit sensors that report, with a status.

    Give either the current rows or ``seen``, their count per sensor (``rows``).
    """
    listed = circuits.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("clamps"))
    if seen is None:
        seen = (current.filter(F.col("source") == "circuits").groupBy(*SERIES)
                .agg(F.count(F.lit(1)).alias("rows")))
    out = listed.join(seen, SERIES, "full")
    rows = F.coalesce("rows", F.lit(0)).cast("long")
    is_listed = F.col("clamps").isNotNull()
    return out.select(*SERIES, is_listed.alias("listed"),
                      F.coalesce("clamps", F.lit(0)).cast("long").alias("clamps"), rows.alias("rows"),
                      F.when(is_listed & (rows > 0), F.lit("ok")).when(is_listed, F.lit("silent"))
                      .otherwise(F.lit("unlisted")).alias("status"))


def duplicate_files(raw: DataFrame) -> DataFrame:
    """Files landed more than once or holding repeated rows in their latest landing."""
    per_row = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_landing = (per_row.groupBy("site_id", "file_name", "landed_at")
                   .agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct")))
    latest = F.max_by(F.struct("_rows", "_distinct"), "landed_at")
    out = (per_landing.groupBy("site_id", "file_name")
           .agg(F.count(F.lit(1)).alias("landings"), latest.alias("_cur"),
                F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"))
           .select("site_id", "file_name", "landings", F.col("_cur._rows").alias("current_rows"),
                   (F.col("_cur._rows") - F.col("_cur._distinct")).alias("repeated_rows"),
                   "first_landed", "last_landed"))
    return out.filter((F.col("landings") > 1) | (F.col("repeated_rows") > 0))


def late_landings(raw: DataFrame, allowance_days: int = 7) -> DataFrame:
    """Files whose first landing came more than ``allowance_days`` after their day ended."""
    files = (raw.groupBy("site_id", "file_name").agg(F.min("landed_at").alias("first_landed"))
             .withColumn("file_day", file_day("file_name"))
             .filter(F.col("file_day").isNotNull())
             .withColumn("_day_end", F.date_add("file_day", 1).cast("timestamp")))
    late = F.col("first_landed") > F.col("_day_end") + F.expr(f"interval {allowance_days} days")
    hours = (F.unix_micros("first_landed") - F.unix_micros("_day_end")) / F.lit(3_600_000_000.0)
    return files.filter(late).select("site_id", "file_name", "file_day", "first_landed",
                                     hours.alias("hours_late"))
