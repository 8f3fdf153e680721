"""Incremental upkeep of published daily usage, compared with full runs."""

import datetime as dt
import os
import random

from tests.helpers import RAW_SCHEMA
from wattlake.plans import jobs
from wattlake.schemas import SITES

LAST_RUN = "2024-11-01"
BEFORE, AFTER = dt.datetime(2024, 10, 20), dt.datetime(2024, 11, 5)


def landing(site, sensor, day, states, landed, source="circuits"):
    """One file: states at given hours of its day."""
    return [(site, sensor, str(s), f"2024-10-{day:02d}T{h:02d}:00:00+00:00", f"2024-10-{day:02d}_{sensor}.csv", source, landed) for h, s in states]


def figures(df):
    return {(r.site_id, str(r.date)): tuple(None if x is None else round(x, 6) for x in (r.meter_kwh, r.circuit_kwh, r.kwh)) for r in df.collect()}


def modified(path):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, files in os.walk(path) for f in files if f.endswith(".parquet")}


def check_refresh(spark, scratch, rows, tz="Europe/Berlin"):
    sites = spark.createDataFrame([("a", "x", tz, None, 5), ("b", "x", "UTC", None, 5)], SITES)
    raw = spark.createDataFrame(rows, RAW_SCHEMA).repartition(3)
    path, whole = os.path.join(scratch, "published"), os.path.join(scratch, "whole")
    jobs.publish_daily_usage(raw.filter(f"landed_at < '{LAST_RUN}'"), sites, path)
    old = figures(spark.read.schema(jobs._DAILY_USAGE).parquet(path))
    restated = {(r.site_id, str(r.date)): (r.old_kwh, r.new_kwh) for r in jobs.run_usage_refresh(raw, sites, path, LAST_RUN).collect()}
    jobs.publish_daily_usage(raw, sites, whole)
    new = figures(spark.read.schema(jobs._DAILY_USAGE).parquet(whole))
    assert figures(spark.read.schema(jobs._DAILY_USAGE).parquet(path)) == new
    changed = {k for k in old.keys() | new.keys() if (k in old) != (k in new) or abs(old[k][2] - new[k][2]) > 0.001}
    assert set(restated) == changed
    written = modified(path)
    assert jobs.run_usage_refresh(raw, sites, path, LAST_RUN).isEmpty() and modified(path) == written
    return restated


def test_a_late_file_changes_the_days_its_neighbours_had_held(spark, scratch):
    rows = (landing("a", "s", 1, [(10, 1000)], BEFORE) + landing("a", "s", 6, [(10, 0)], BEFORE) + landing("a", "s", 3, [(12, 200), (14, 0)], AFTER)
            + landing("b", "s", 1, [(0, 50), (20, 0)], BEFORE))
    restated = check_refresh(spark, scratch, rows)
    assert {d for _, d in restated} == {"2024-10-03", "2024-10-04", "2024-10-05", "2024-10-06"}


def test_a_file_landed_again_takes_readings_and_whole_days_away(spark, scratch):
    rows = (landing("a", "s", 2, [(1, 500), (9, 500)], BEFORE) + landing("a", "s", 2, [(1, "unavailable")], AFTER)
            + landing("a", "s", 5, [(1, 0)], BEFORE)
            + landing("b", "s", 8, [(1, 5), (2, 0)], BEFORE) + landing("b", "s", 8, [(1, 5), (2, 0)], AFTER))
    restated = check_refresh(spark, scratch, rows)
    assert restated["a", "2024-10-02"][1] is None and all(site == "a" for site, _ in restated)


def test_random_landings_give_the_figures_of_a_full_run(spark, scratch):
    rng = random.Random(7)
    for trial in range(3):
        rows = []
        for site in "ab":
            for sensor, source in (("m", "meter"), ("c", "circuits"), ("d", "circuits")):
                for day in range(1, 15):
                    for landed in (BEFORE, AFTER):
                        if rng.random() < (0.5 if landed == BEFORE else 0.2):
                            hours = sorted(rng.sample(range(24), rng.randint(1, 4)))
                            rows += landing(site, sensor, day, [(h, rng.choice([0, 100, 2500, "unavailable"])) for h in hours], landed, source)
        check_refresh(spark, os.path.join(scratch, str(trial)), rows, rng.choice(["America/Chicago", "Asia/Kolkata"]))
