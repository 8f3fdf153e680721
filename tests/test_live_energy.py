"""Energy kept current from a stream, whatever the order of its events."""

import datetime as dt
import os
import random

from wattlake.schemas import BUS_EVENTS, CIRCUITS, SITES
from wattlake.streaming import left_on, live_energy
from wattlake.streaming.sources import read_stream

T0 = dt.datetime(2024, 10, 1, 20)


def event(i, minute, state, entity="sensor.a"):
    at = T0 + dt.timedelta(minutes=minute)
    return (i, "s1", at, at, (entity, state, at.isoformat()))


def write(spark, folder, name, rows):
    spark.createDataFrame(rows, BUS_EVENTS).coalesce(1).write.parquet(os.path.join(folder, name))


def run(spark, src, base, sites, circuits):
    stream = read_stream(spark, src, BUS_EVENTS, glob="*.parquet", max_files_per_trigger=1, recursiveFileLookup="true")
    events = live_energy.power_events(stream, sites, circuits)
    live_energy.live_energy_usage(events, sites, os.path.join(base, "updates"), os.path.join(base, "chk"), available_now=True).awaitTermination()
    rows = live_energy.read_energy_usage(spark, os.path.join(base, "updates"), sites).collect()
    return {(r.entity_id, str(r.date)): (round(r.kwh, 9), round(r.covered_seconds, 6)) for r in rows}


def dimensions(spark):
    return (spark.createDataFrame([("s1", "x", "Europe/Berlin", "sensor.m", 5)], SITES),
            spark.createDataFrame([("s1", "CT-1", "x", "sensor.a", None)], CIRCUITS))


def plain_energy(rows):
    """Energy by entity and Berlin day (UTC+2), from all events in order."""
    out, seen = {}, {r[0]: r for r in rows if r[4] is not None and r[4][0] in ("sensor.a", "sensor.m")}
    for entity in ("sensor.a", "sensor.m"):
        series = sorted((r[2], r[0], r[4][1]) for r in seen.values() if r[4][0] == entity)
        for (t, _, state), (end, *_) in zip(series, series[1:]):
            while t < end and state.isdigit():
                local = t + dt.timedelta(hours=2)
                stop = min(end, dt.datetime.combine(local.date() + dt.timedelta(days=1), dt.time()) - dt.timedelta(hours=2))
                kwh, seconds = out.get((entity, str(local.date())), (0, 0))
                held = (stop - t).total_seconds()
                out[entity, str(local.date())] = (kwh + int(state) * held / 3.6e6, seconds + held)
                t = stop
    return {k: (round(a, 9), round(b, 6)) for k, (a, b) in out.items()}


def test_a_late_event_corrects_the_hold_before_it(spark, scratch):
    sites, circuits = dimensions(spark)
    src = os.path.join(scratch, "src")
    write(spark, src, "1", [event(1, 90, "1000"), event(2, 150, "0"), event(9, 91, "7", "sensor.unlisted")])
    first = run(spark, src, scratch, sites, circuits)
    assert first == {("sensor.a", "2024-10-01"): (0.5, 1800.0), ("sensor.a", "2024-10-02"): (0.5, 1800.0)}
    write(spark, src, "2", [event(3, 135, "unavailable")])
    assert run(spark, src, scratch, sites, circuits) == {("sensor.a", "2024-10-01"): (0.5, 1800.0), ("sensor.a", "2024-10-02"): (0.25, 900.0)}


def test_shuffled_redelivered_and_restarted_input_gives_the_batch_result(spark, scratch):
    sites, circuits = dimensions(spark)
    rng = random.Random(2)
    rows = [event(i, rng.randint(0, 4000), rng.choice(["0", "120", "3000", "unavailable", "on"]), rng.choice(["sensor.a", "sensor.m", "light.z"]))
            for i in range(150)] + [(999, "s1", T0, T0, None)]
    mixed = rows + rng.sample(rows, 40)
    rng.shuffle(mixed)
    src = os.path.join(scratch, "src")
    for part in range(3):
        write(spark, src, f"a{part}", mixed[part * 40:part * 40 + 40])
    run(spark, src, scratch, sites, circuits)
    write(spark, src, "b", mixed[120:])
    assert run(spark, src, scratch, sites, circuits) == plain_energy(rows)


def test_left_on_alerts_come_while_the_appliance_runs_and_survive_a_restart(spark, scratch):
    src, alerts, chk = (os.path.join(scratch, n) for n in ("src", "alerts", "chk"))
    limits = spark.createDataFrame([("s1", "sensor.a", 600.0)], "site_id string, entity_id string, limit_seconds double")

    def run():
        stream = read_stream(spark, src, BUS_EVENTS, glob="*.parquet", max_files_per_trigger=1, recursiveFileLookup="true")
        left_on.appliance_left_on_alerts(left_on.watched_events(stream, None, limits), alerts, chk, available_now=True).awaitTermination()
        return sorted((r.run_start - T0).total_seconds() / 60 for r in spark.read.parquet(alerts).collect())

    write(spark, src, "1", [event(1, 0, "5"), event(2, 9, "0"), event(3, 20, "5"), event(4, 31, "6"), event(5, 32, "0"), event(6, 50, "7")])
    assert run() == [20]
    write(spark, src, "2", [event(7, 70, "on", "light.z")])  # another sensor's event moves the clock
    assert run() == [20, 50]
    write(spark, src, "3", [event(8, 80, "9"), event(9, 90, "0")])
    assert run() == [20, 50]


def test_limit_is_the_least_length_that_95_percent_keep(spark):
    runs = spark.createDataFrame([("s1", "a", T0, T0 + dt.timedelta(seconds=n)) for n in [*range(1, 20), 500]] + [("s1", "a", T0, None)],
                                 "site_id string, entity_id string, run_start timestamp, run_end timestamp")
    assert [r.limit_seconds for r in left_on.run_limits(runs).collect()] == [19.0]
