"""Batch jobs that write: landing the raw zone, serving tables, exports and reports.

Each job function takes explicit paths.  The ``(spark, root)`` wrappers at
the end run a job into a fresh folder under the shared work directory and
return what it wrote, read back from storage.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.config import prepare_session, shared_dir, work_path
from wattlake.operators import clean, disaggregation, energy, events, merge, quality, refresh, reports, resample
from wattlake.plans.inputs import Inputs
from wattlake.sources import export, history, rawzone
from wattlake.sources.tables import check_columns

log = logging.getLogger(__name__)

FIRST_DAY, LAST_DAY = "2024-10-01", "2024-11-30"


# Jobs on explicit paths --------------------------------------------------------

def _typed_from_zone(rows: DataFrame) -> DataFrame:
    """Landed rows as (site_id, entity_id, ts, state, watts); rejects input lacking time or state."""
    return clean.project_readings(rows, keys=("site_id", "entity_id"))


def run_meter_minute_batch(spark: SparkSession, zone: str, out: str, start: str, end: str) -> None:
    """Read a day range of landed meter files, average per minute and replace the serving table."""
    rows = rawzone.read_date_range(spark, zone, "meter", start, end)
    rollup = resample.meter_minute_avg(_typed_from_zone(rows))
    rawzone.write_serving_parquet(rollup, out, partition_by="date")


def run_circuit_minute_batch(spark: SparkSession, zone: str, out: str, start: str, end: str,
                             sensors: DataFrame | None = None) -> DataFrame:
    """Unrounded one-minute means for every circuit over the range; returns the missing sensor-days."""
    rows = rawzone.read_date_range(spark, zone, "circuits", start, end)
    rollup = (resample.sensor_window_avg(_typed_from_zone(rows))
              .withColumn("date", F.to_date("window_start")))
    rawzone.write_serving_parquet(rollup, out, partition_by="date")
    present = (clean.within_days(rawzone.read_landings(spark, zone).filter("source = 'circuits'"), start, end)
               .select("site_id", F.col("sensor").alias("entity_id"), "date"))
    expected = sensors if sensors is not None else present.select("site_id", "entity_id").distinct()
    missing = quality.missing_sensor_days(expected, present, start, end)
    n = missing.count()
    if n:
        log.warning("%d circuit sensor-day(s) of %s..%s have no file", n, start, end)
    return missing


def run_history_export(replies: DataFrame, sites: DataFrame, csv_root: str, zone: str) -> DataFrame:
    """Turn history replies into daily CSV files and land every sensor-day in the raw zone."""
    shared_dir(replies.sparkSession)
    unusable = replies.join(history.usable_replies(replies).select("request_id"), "request_id", "left_anti")
    n_bad = unusable.count()
    if n_bad:
        log.warning("%d history repl(ies) with unusable bodies", n_bad)
    slices = history.history_sensor_day_slices(replies)
    # Parse the replies once; the export, the landing and the result share the rows.
    named = export.with_export_names(slices, sites).checkpoint()
    export.write_daily_csv(named, csv_root)
    landed = named.select("site_id", "entity_id", "state", "last_changed", "file_name", "source",
                          F.col("fetched_at").alias("landed_at"))
    rawzone.land_raw(landed, zone)
    return named.select("site_id", "entity_id", "state", "last_changed", "file_name", "source", "date")


def _replace_days(df: DataFrame, path: str, emptied: DataFrame | None = None) -> None:
    """Write a table partitioned by ``date``; days without rows in ``df`` keep their files.

    Days in ``emptied`` that have no rows in ``df`` are left without rows.
    """
    gone = [r["date"] for r in emptied.join(df.select("date"), "date", "left_anti").distinct().collect()] if emptied is not None else []
    (df.hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(path))
    for day in gone:  # one small write a day; a day is a partition
        df.limit(0).drop("date").write.mode("overwrite").parquet(os.path.join(path, f"date={day}"))


def _published_days(df: DataFrame, path: str) -> DataFrame | None:
    """The days that a published table of ``df``'s columns holds already."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(path).select("date").distinct() if rawzone.exists(spark, path) else None


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The merged history that :func:`run_backfill_merge` keeps."""
    return spark.read.schema("site_id string, entity_id string, ts timestamp, state string, watts double, "
                             "origin string, date date").parquet(path)


def _day_digests(df: DataFrame) -> DataFrame:
    """Row count and checksum of each day; equal days have equal digests."""
    row = F.xxhash64(*(F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in df.columns)).cast("decimal(38,0)")
    return df.groupBy("date").agg(F.count(F.lit(1)).alias("rows"), F.sum(row).alias("digest"))


def run_backfill_merge(unioned: DataFrame, history_path: str, minutes_path: str) -> None:
    """Merge exported and streamed readings into the history and rebuild the minute means of changed days.

    ``unioned`` comes from :func:`merge.union_readings`.  Only days whose rows change are
    written, so a rerun with nothing new writes nothing.  The minute table goes
    first: if a run stops between the two, the next one finds the days still changed.
    """
    spark = unioned.sparkSession
    shared_dir(spark)
    merged = merge.merge_backfill(unioned).withColumn("date", F.to_date("ts")).checkpoint()
    if rawzone.exists(spark, history_path):
        held = read_history(spark, history_path).join(merged.select("date").distinct(), "date", "left_semi").select(*merged.columns)
        merged = merge.merge_backfill(held.unionByName(merged)).withColumn("date", F.to_date("ts")).checkpoint()
        changed = _day_digests(merged).join(_day_digests(held), ["date", "rows", "digest"], "left_anti").select("date").checkpoint()
        merged = merged.join(changed, "date", "left_semi")
    _replace_days(resample.resample(merged, 60, with_date=False).withColumn("date", F.to_date("window_start")), minutes_path)
    _replace_days(merged, history_path)


def run_daily_energy_reports(inp: Inputs, out: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Write the daily circuit, daily site, appliance share and monthly tables; return the daily report.

    With ``start`` and ``end`` (inclusive local days) only these days are computed and
    replaced.  Their figures equal those of a full run: of each series, the last
    reading before and the first one after the range still count, as they bound
    holds that cross its edges.  Appliance shares and months cover all published days.
    """
    sites, circuits = inp.table("sites"), inp.table("circuits")
    typed = inp.typed()
    if start or end:
        typed = clean.around_days(typed, start, end)

    def in_range(df: DataFrame) -> DataFrame:
        return clean.within_days(df, start, end)

    pieces = in_range(energy.energy_intervals(typed, sites)).checkpoint()
    circuit_typed = typed.filter(F.col("source") == "circuits")
    circuit_pieces = pieces.filter(F.col("source") == "circuits")
    peaks = reports.time_of_peak(resample.meter_minute_avg(typed.filter(F.col("source") == "meter")), sites)
    report = reports.daily_energy_report(reports.daily_site_usage(pieces), in_range(peaks))
    paths = {n: os.path.join(out, n) for n in ("daily_circuit_summary", "daily_site", "appliance_share", "monthly_usage")}
    circuit_days = in_range(reports.daily_circuit_summary(circuit_typed, circuit_pieces, sites))
    for df, name in ((circuit_days, "daily_circuit_summary"), (report, "daily_site")):
        held = _published_days(df, paths[name])
        _replace_days(df, paths[name], emptied=in_range(held) if held is not None else None)
    summary = inp.spark.read.schema(circuit_days.schema).parquet(paths["daily_circuit_summary"]).filter("covered_seconds > 0")
    reports.appliance_share(summary.withColumn("source", F.lit("circuits")), circuits).write.mode("overwrite").parquet(paths["appliance_share"])
    daily = inp.spark.read.schema(report.schema).parquet(paths["daily_site"])
    reports.monthly_usage(daily.filter("coalesce(kwh, meter_kwh, circuit_kwh) IS NOT NULL")).write.mode("overwrite").parquet(paths["monthly_usage"])
    return daily


_DAILY_USAGE = "site_id string, meter_kwh double, circuit_kwh double, kwh double, date date"


def publish_daily_usage(raw: DataFrame, sites: DataFrame, path: str) -> None:
    """Publish whole-home usage per site and local day from all landed readings."""
    typed = clean.typed_readings(rawzone.current_rows(raw))
    _replace_days(reports.daily_site_usage(energy.energy_intervals(typed, sites)), path)


def run_usage_refresh(raw: DataFrame, sites: DataFrame, path: str, last_run: str) -> DataFrame:
    """Restate the published daily usage that files landed since ``last_run`` change.

    Returns the restated site days with their old and new kWh (NULL where a side has none).
    Only partitions of days with a changed figure are written, so a run with nothing new
    writes nothing, and a run that was cut off can simply be started again.
    """
    spark = raw.sparkSession
    shared_dir(spark)
    readings = refresh.readings_then_and_now(raw, last_run, sites)
    edges = refresh.day_edges(readings).checkpoint()
    days = refresh.days_in_reach(readings, edges).checkpoint()
    fresh = refresh.usage_of_days(readings, edges, days, sites).checkpoint()
    published = spark.read.schema(_DAILY_USAGE).parquet(path)
    changes = refresh.restated(published, fresh, days).checkpoint()
    dates = changes.select("date").distinct()
    if not changes.isEmpty():
        kept = published.join(dates, "date", "left_semi").join(changes, ["site_id", "date"], "left_anti")
        new = fresh.join(changes, ["site_id", "date"], "left_semi")
        _replace_days(kept.unionByName(new).checkpoint(), path, emptied=dates)
    return changes.filter(refresh.differs("old_kwh", "new_kwh")).select("site_id", "date", "old_kwh", "new_kwh")


def run_validation(typed: DataFrame, current: DataFrame, out: str) -> DataFrame:
    """Split typed rows into clean and quarantined tables and write the per-sensor quality report."""
    needed = {"ts", "state", "watts", "site_id", "entity_id"}
    if not needed <= set(typed.columns):
        raise ValueError(f"typed readings lack {sorted(needed - set(typed.columns))}")
    clean_rows, quarantine = quality.split_clean(typed)
    clean_rows.write.mode("overwrite").parquet(os.path.join(out, "clean"))
    quarantine.write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    quality.quality_report(current, typed).write.mode("overwrite").parquet(os.path.join(out, "quality_report"))
    return typed.sparkSession.read.parquet(os.path.join(out, "clean"))


# (spark, root) wrappers -------------------------------------------------------

def landed_zone(spark: SparkSession, root: str, source: str | None = None) -> str:
    """Land ``root``'s readings in a new raw zone and return its path.

    With a ``source`` only its readings land, in whole days: a batch over a range of days opens
    them all, and a file for each sensor-day would cost more than the readings in it.
    """
    prepare_session(spark)
    zone, rows = work_path(spark, "rawzone"), Inputs(spark, root).table("readings_raw")
    rawzone.land_raw(rows.filter(F.col("source") == source) if source else rows, zone, by_day=source is not None)
    return zone


def land_raw_readings(spark: SparkSession, root: str) -> DataFrame:
    """Land the raw readings and return the zone's current rows."""
    prepare_session(spark)
    return rawzone.read_landed(spark, landed_zone(spark, root))


def meter_minute_batch(spark: SparkSession, root: str, start: str = FIRST_DAY, end: str = LAST_DAY) -> DataFrame:
    """Serve one-minute meter means for a day range from the landed zone; returns the served table."""
    prepare_session(spark)
    out = work_path(spark, "serving", "meter_minute")
    run_meter_minute_batch(spark, landed_zone(spark, root, "meter"), out, start, end)
    return (spark.read.schema("site_id string, entity_id string, window_start timestamp, "
                              "average_state double, date string").parquet(out)
            .select("site_id", "entity_id", "window_start", "average_state", "date"))


def circuit_minute_batch(spark: SparkSession, root: str, start: str = FIRST_DAY, end: str = LAST_DAY) -> DataFrame:
    """Serve one-minute circuit means for a day range from the landed zone; returns the served table."""
    prepare_session(spark)
    out = work_path(spark, "serving", "circuit_minute")
    inp = Inputs(spark, root)
    run_circuit_minute_batch(spark, landed_zone(spark, root, "circuits"), out, start, end,
                             sensors=inp.table("circuits").select("site_id", "entity_id"))
    return (spark.read.schema("site_id string, entity_id string, window_start timestamp, "
                              "average_state double, date date").parquet(out)
            .select("site_id", "entity_id", "window_start", "average_state", "date"))


def history_export(spark: SparkSession, root: str) -> DataFrame:
    """Export history replies as daily files, land them, and return the rows the zone gained."""
    prepare_session(spark)
    inp = Inputs(spark, root)
    base = work_path(spark, "history_export")
    gained = run_history_export(inp.table("history_responses"), inp.table("sites"),
                                os.path.join(base, "csv"), os.path.join(base, "zone"))
    return gained


def export_daily_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write one CSV file per site, sensor and day of history and list the files."""
    prepare_session(spark)
    inp = Inputs(spark, root)
    slices = history.history_sensor_day_slices(inp.table("history_responses"))
    return export.export_daily_csv(slices, inp.table("sites"), work_path(spark, "daily_csv"))


def merge_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Merge exported and streamed readings into a history with its minute table; return the history."""
    inp, out = Inputs(spark, root), work_path(spark, "backfill")
    unioned = merge.union_readings(inp.typed(), events.streamed_readings(inp.decoded()))
    run_backfill_merge(unioned, os.path.join(out, "history"), os.path.join(out, "minutes"))
    return read_history(spark, os.path.join(out, "history")).drop("date")


def daily_energy_reports(spark: SparkSession, root: str) -> DataFrame:
    """Write the daily, appliance and monthly energy tables and return the daily site report."""
    prepare_session(spark)
    shared_dir(spark)
    report = run_daily_energy_reports(Inputs(spark, root), work_path(spark, "reports"))
    return report.select("site_id", "date", "kwh", "meter_kwh", "circuit_kwh", "peak_watts", "peak_time")


def disaggregation_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Write the training table of meter minutes and appliance loads by day; return what it holds."""
    inp, out = Inputs(spark, root), work_path(spark, "disaggregation")
    kept = os.path.join(out, "pieces")  # read twice, for the circuits that are active and for their loads
    pieces = energy.energy_intervals(inp.typed("circuits"), inp.table("sites"))
    pieces.write.parquet(kept)
    meter = inp.meter_rollup()
    loads = disaggregation.appliance_minutes(spark.read.schema(pieces.schema).parquet(kept), inp.table("circuits"),
                                             meter.filter(F.col("average_state").isNotNull()))
    # Days are gathered while a minute is one row, not one for each appliance.
    minutes = disaggregation.loads_by_minute(meter, loads).withColumn("date", F.to_date("window_start")).hint("rebalance", "date")
    rows = disaggregation.disaggregation_dataset(minutes)
    table = os.path.join(out, "table")
    rawzone.write_serving_parquet(rows, table, gathered=True)
    return spark.read.schema(rows.schema).parquet(table).select("site_id", "entity_id", "window_start", "appliance", "meter_watts", "watts")


def refresh_daily_usage(spark: SparkSession, root: str, last_run: str = "2024-12-02") -> DataFrame:
    """Publish daily usage as of ``last_run``, then restate what later landings change; return the restated days."""
    inp, path = Inputs(spark, root), work_path(spark, "daily_usage")
    raw, sites = inp.table("readings_raw"), inp.table("sites")
    publish_daily_usage(raw.filter(F.col("landed_at") < F.lit(last_run).cast("timestamp")), sites, path)
    return run_usage_refresh(raw, sites, path, last_run)


def validate_raw_readings(spark: SparkSession, root: str) -> DataFrame:
    """Write clean rows, a quarantine and a quality report; return the clean rows."""
    check_columns(spark, root, "readings_raw")
    inp = Inputs(spark, root)
    return run_validation(inp.typed(), inp.current(), work_path(spark, "validation")).select(
        "site_id", "entity_id", "ts", "state", "watts")
