"""Reruns of the writing jobs: what they replace and what they leave alone."""

import datetime as dt
import glob
import os

from wattlake.operators import merge
from wattlake.plans import jobs
from wattlake.plans.inputs import Inputs
from wattlake.schemas import CIRCUITS, READINGS_RAW, SITES
from wattlake.sources import rawzone

READING = "site_id string, entity_id string, ts timestamp, state string, watts double"
T = dt.datetime(2024, 1, 1, 10)
DAY = dt.timedelta(days=1)


def files(path):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(os.path.join(path, "date=*", "*.parquet"))}


def test_backfill_rewrites_changed_days_only(spark, scratch):
    history, minutes = os.path.join(scratch, "history"), os.path.join(scratch, "minutes")
    exported = spark.createDataFrame([("s1", "a", T, "2", 2.0), ("s1", "a", T + DAY, "4", 4.0), ("s1", "a", None, "9", 9.0)], READING)
    nothing = exported.limit(0)
    jobs.run_backfill_merge(merge.union_readings(exported, nothing), history, minutes)
    first = files(history), files(minutes)
    assert len(first[0]) == len(first[1]) == 2
    jobs.run_backfill_merge(merge.union_readings(exported, nothing), history, minutes)
    assert (files(history), files(minutes)) == first
    streamed = spark.createDataFrame([("s1", "a", T + DAY, "6", 6.0), ("s1", "a", T + DAY + dt.timedelta(seconds=9), "8", 8.0)], READING)
    jobs.run_backfill_merge(merge.union_readings(nothing, streamed), history, minutes)
    for before, now in zip(first, (files(history), files(minutes))):
        kept = before.items() & now.items()
        assert len(now) == 2 and ["date=2024-01-01" in f for f, _ in kept] == [True]
    rows = sorted(jobs.read_history(spark, history).select("ts", "state", "origin").collect())
    assert [tuple(r)[1:] for r in rows] == [("2", "exported"), ("6", "streamed"), ("8", "streamed")]
    assert sorted(r.average_state for r in spark.read.parquet(minutes).collect()) == [2.0, 7.0]


def test_a_week_of_reports_equals_the_full_run(spark, data_dir, scratch):
    inp = Inputs(spark, os.path.join(data_dir, "sf0.001"))

    def tables(out):
        return {name: sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r)
                              for r in spark.read.parquet(os.path.join(out, name)).collect()), key=str)
                for name in ("daily_site", "daily_circuit_summary", "appliance_share", "monthly_usage")}

    whole, part = os.path.join(scratch, "whole"), os.path.join(scratch, "part")
    days = sorted({r.date for r in jobs.run_daily_energy_reports(inp, whole).collect()})
    start, end = days[len(days) // 3], days[len(days) // 3 + 6]
    full, before = tables(whole), files(os.path.join(whole, "daily_site"))
    jobs.run_daily_energy_reports(inp, part, str(start), str(end))
    alone = tables(part)
    for name in ("daily_site", "daily_circuit_summary"):
        at = spark.read.parquet(os.path.join(whole, name)).columns.index("date")
        assert alone[name] and alone[name] == [r for r in full[name] if start <= r[at] <= end]
    jobs.run_daily_energy_reports(inp, whole, str(start), str(end))
    assert tables(whole) == full
    assert all(before[f] == t for f, t in files(os.path.join(whole, "daily_site")).items()
               if not start <= dt.date.fromisoformat(f.split("date=")[1][:10]) <= end)


def test_report_rerun_clears_a_day_that_lost_its_readings(spark, scratch):
    root, out = os.path.join(scratch, "tables"), os.path.join(scratch, "reports")

    def write(day3):
        rows = [("s1", "sensor.m", s, f"2024-10-0{d}T{h}:00:00+00:00", f"2024-10-0{d}_sensor.m.csv", "meter", dt.datetime(2024, 11, 1))
                for d, h, s in [(1, "01", "1000"), (1, "02", "0")] + day3]
        for name, data, schema in (("readings_raw", rows, READINGS_RAW), ("sites", [("s1", "x", "UTC", "sensor.m", 5)], SITES), ("circuits", [], CIRCUITS)):
            spark.createDataFrame(data, schema).write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))

    write([(1, "03", "unavailable"), (3, "01", "1000"), (3, "02", "unavailable")])
    first = jobs.run_daily_energy_reports(Inputs(spark, root), out).collect()
    assert {str(r.date): r.kwh for r in first} == {"2024-10-01": 1.0, "2024-10-03": 1.0}
    write([(1, "03", "unavailable")])
    assert [str(r.date) for r in jobs.run_daily_energy_reports(Inputs(spark, root), out, "2024-10-02", "2024-10-04").collect()] == ["2024-10-01"]


def test_batches_over_a_range_land_a_few_files_a_day(spark, scratch):
    rows = [(f"s{i}", "sensor.m", "5", f"2024-10-0{d}T01:00:00+00:00", f"2024-10-0{d}_{prefix}m.csv", source, dt.datetime(2024, 11, 1))
            for i in range(20) for d in (1, 2) for source, prefix in (("circuits", ""), ("meter", "sensor."))]
    spark.createDataFrame(rows, READINGS_RAW).write.parquet(os.path.join(scratch, "readings_raw.parquet"))
    for source in ("circuits", "meter"):
        zone = jobs.landed_zone(spark, scratch, source)
        assert len(glob.glob(os.path.join(zone, "**", "*.csv"), recursive=True)) == 2
        assert rawzone.read_landed(spark, zone).count() == 40
