"""Streams over several files, compared with the batch result, with restarts."""

import datetime as dt
import json
import os

import pandas as pd
import pytest

from pyspark.sql import functions as F

from wattlake.operators import events
from wattlake.schemas import BUS_EVENTS, WIRE_MESSAGES
from wattlake.streaming import jobs
from wattlake.streaming.sources import read_stream

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def _write_files(spark, folder, schema, chunks):
    for i, rows in enumerate(chunks):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"part{i:03d}"))
    return folder


def _event(i, fired_s, sent_delay, entity="sensor.a", state="1.0"):
    fired = T0 + dt.timedelta(seconds=fired_s)
    return (i, "s1", fired, fired + dt.timedelta(seconds=sent_delay), (entity, state, fired.isoformat() + "+00:00"))


def _events_stream(spark, folder):
    return read_stream(spark, folder, BUS_EVENTS, glob="*.parquet", max_files_per_trigger=1,
                       recursiveFileLookup="true")


def test_publisher_sends_each_fresh_event_once_across_restarts(spark, scratch):
    src = os.path.join(scratch, "src")
    batches = [[_event(1, 0, 1), _event(2, 10, 40), _event(3, 20, 2, state="unavailable")],
               [_event(1, 0, 1), _event(4, 30, 3)]]
    _write_files(spark, src, BUS_EVENTS, batches)
    outbox, chk = os.path.join(scratch, "outbox"), os.path.join(scratch, "chk")
    changes = events.valid_allowed_changes(_events_stream(spark, src), None)
    jobs.publish_state_changes(changes, outbox, chk, available_now=True).awaitTermination()
    # A redelivery of event 4 arrives later; the restarted query must not send it again.
    _write_files(spark, os.path.join(src, "late"), BUS_EVENTS, [[_event(4, 30, 3), _event(5, 40, 1)]])
    changes = events.valid_allowed_changes(_events_stream(spark, src), None)
    jobs.publish_state_changes(changes, outbox, chk, available_now=True).awaitTermination()
    sent = spark.read.parquet(outbox).collect()
    assert sorted(r.event_id for r in sent) == [1, 4, 5]
    counts = {r.batch_id: (r.checked, r.stale) for r in jobs.read_stale_drops(spark, outbox + "_stale").collect()}
    assert sum(c for c, _ in counts.values()) == 4 and sum(s for _, s in counts.values()) == 1
    assert json.loads(bytes(sent[0].value).decode())["entity_id"] == "sensor.a"


def test_stream_to_parquet_is_exactly_once(spark, scratch):
    src = os.path.join(scratch, "msgs")
    good = b'{"entity_id": "sensor.a", "state": "5", "last_changed": "2024-01-01T00:00:00+00:00"}'
    chunks = [[(1, "s1", T0, good), (2, "s1", T0, b"{bad")], [(1, "s1", T0, good), (3, "s1", T0, None)]]
    _write_files(spark, src, WIRE_MESSAGES, chunks)
    zone, quarantine, chk = (os.path.join(scratch, n) for n in ("zone", "quarantine", "chk"))
    stream = read_stream(spark, src, WIRE_MESSAGES, glob="*.parquet", max_files_per_trigger=1, recursiveFileLookup="true")
    for q in jobs.stream_to_parquet(stream, zone, quarantine, chk, available_now=True):
        q.awaitTermination()
    _write_files(spark, os.path.join(src, "again"), WIRE_MESSAGES, [[(1, "s1", T0, good)]])
    stream = read_stream(spark, src, WIRE_MESSAGES, glob="*.parquet", max_files_per_trigger=1, recursiveFileLookup="true")
    for q in jobs.stream_to_parquet(stream, zone, quarantine, chk, available_now=True):
        q.awaitTermination()
    assert [r.message_id for r in spark.read.parquet(zone).collect()] == [1]
    assert sorted(r.message_id for r in spark.read.parquet(quarantine).collect()) == [2, 3]


def test_minute_means_drop_late_rows_and_wait_for_the_watermark(spark, scratch):
    src = os.path.join(scratch, "msgs")

    def msg(i, sec, state):
        t = (T0 + dt.timedelta(seconds=sec)).isoformat() + "+00:00"
        return (i, "s1", T0, json.dumps({"entity_id": "sensor.m", "state": state, "last_changed": t}).encode())
    chunks = [[msg(1, 10, "10")], [msg(2, 300, "20")], [msg(3, 600, "30")], [msg(4, 20, "99")]]
    _write_files(spark, src, WIRE_MESSAGES, chunks)
    out, chk = os.path.join(scratch, "out"), os.path.join(scratch, "chk")
    stream = read_stream(spark, src, WIRE_MESSAGES, glob="*.parquet", max_files_per_trigger=1, recursiveFileLookup="true")
    jobs.stream_minute_avg(stream, out, chk, available_now=True).awaitTermination()
    got = {r.window_start: r.average_state for r in spark.read.parquet(out).collect()}
    assert got[T0] == 10.0  # the late row of 00:00:20 was dropped
    assert got[T0 + dt.timedelta(minutes=5)] == 20.0
    assert T0 + dt.timedelta(minutes=10) not in got  # still open


def test_outage_alerts_equal_batch_gaps_and_survive_restart(spark, scratch):
    src = os.path.join(scratch, "src")
    fired = [0, 100, 2000, 2100, 5000, 5050, 9000]
    chunks = [[_event(i, s, 1) for i, s in enumerate(fired[:4])], [_event(10 + i, s, 1) for i, s in enumerate(fired[4:6])]]
    _write_files(spark, src, BUS_EVENTS, chunks)
    alerts, raised, chk = (os.path.join(scratch, n) for n in ("alerts", "raised", "chk"))
    changes = events.valid_allowed_changes(_events_stream(spark, src), None)
    jobs.stream_outage_alerts(changes, alerts, raised, chk, available_now=True).awaitTermination()
    _write_files(spark, os.path.join(src, "more"), BUS_EVENTS, [[_event(99, fired[6], 1)]])
    changes = events.valid_allowed_changes(_events_stream(spark, src), None)
    jobs.stream_outage_alerts(changes, alerts, raised, chk, available_now=True).awaitTermination()
    got = sorted((r.last_seen, r.resumed_at) for r in spark.read.parquet(alerts).collect())
    at = [T0 + dt.timedelta(seconds=s) for s in fired]
    assert got == [(at[1], at[2]), (at[3], at[4]), (at[5], at[6])]


def test_live_latest_state_ignores_older_late_events(spark, scratch):
    src = os.path.join(scratch, "src")
    chunks = [[_event(1, 100, 1, state="new")], [_event(2, 50, 1, state="old")]]
    _write_files(spark, src, BUS_EVENTS, chunks)
    updates, chk = os.path.join(scratch, "updates"), os.path.join(scratch, "chk")
    changes = events.valid_allowed_changes(_events_stream(spark, src), None)
    jobs.live_latest_state(changes, updates, chk, available_now=True).awaitTermination()
    rows = jobs.read_latest_state(spark, updates).collect()
    assert [(r.state, r.event_id) for r in rows] == [("new", 1)]


def test_stream_state_changes_equal_batch(spark, scratch, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    from wattlake.plans import queries, streams
    a = sorted(streams.stream_state_changes(spark, root).collect())
    b = sorted(queries.filter_allowed_entities(spark, root)
               .filter(F.col("state").isNotNull() & ~F.col("state").isin("", "unknown", "unavailable")).collect())
    assert a == b


def test_minute_means_restart_neither_loses_nor_repeats_windows(spark, scratch):
    src = os.path.join(scratch, "msgs")

    def msg(i, sec, state):
        t = (T0 + dt.timedelta(seconds=sec)).isoformat() + "+00:00"
        return (i, "s1", T0, json.dumps({"entity_id": "sensor.m", "state": state, "last_changed": t}).encode())
    _write_files(spark, src, WIRE_MESSAGES, [[msg(1, 10, "10"), msg(2, 20, "20")], [msg(3, 130, "5")]])
    out, chk = os.path.join(scratch, "out"), os.path.join(scratch, "chk")

    def run():
        stream = read_stream(spark, src, WIRE_MESSAGES, glob="*.parquet", max_files_per_trigger=1,
                             recursiveFileLookup="true")
        jobs.stream_minute_avg(stream, out, chk, available_now=True).awaitTermination()
    run()
    _write_files(spark, os.path.join(src, "later"), WIRE_MESSAGES, [[msg(4, 140, "7"), msg(2, 20, "20")],
                                                                    [msg(5, 400, "1")]])
    run()
    rows = sorted((r.window_start, r.average_state) for r in spark.read.parquet(out).collect())
    assert rows == [(T0, 15.0), (T0 + dt.timedelta(minutes=2), 6.0)]


def test_dedupe_events_across_restart(spark, scratch):
    src = os.path.join(scratch, "src")
    _write_files(spark, src, BUS_EVENTS, [[_event(1, 0, 1), _event(1, 0, 1), _event(2, 5, 1)]])
    out, chk = os.path.join(scratch, "out"), os.path.join(scratch, "chk")
    jobs.dedupe_events(_events_stream(spark, src), out, chk, available_now=True).awaitTermination()
    _write_files(spark, os.path.join(src, "again"), BUS_EVENTS, [[_event(2, 5, 1), _event(3, 9, 1)]])
    jobs.dedupe_events(_events_stream(spark, src), out, chk, available_now=True).awaitTermination()
    assert sorted(r.event_id for r in spark.read.parquet(out).collect()) == [1, 2, 3]


def test_failed_send_is_replayed_from_the_checkpoint(spark, scratch):
    src = os.path.join(scratch, "src")
    _write_files(spark, src, BUS_EVENTS, [[_event(1, 0, 1)], [_event(2, 10, 1)], [_event(3, 20, 1)]])
    outbox, chk = os.path.join(scratch, "outbox"), os.path.join(scratch, "chk")
    failures = {"left": 1}

    def flaky(batch, batch_id):
        batch.write.mode("overwrite").parquet(os.path.join(outbox, f"batch_id={batch_id}"))
        if batch_id == 1 and failures["left"]:
            failures["left"] -= 1
            raise RuntimeError("made-up broker outage")

    changes = events.valid_allowed_changes(_events_stream(spark, src), None)
    q = jobs.publish_state_changes(changes, outbox, chk, available_now=True, sender=flaky)
    with pytest.raises(Exception):
        q.awaitTermination()
    changes = events.valid_allowed_changes(_events_stream(spark, src), None)
    jobs.publish_state_changes(changes, outbox, chk, available_now=True, sender=flaky).awaitTermination()
    assert sorted(r.event_id for r in spark.read.parquet(outbox).collect()) == [1, 2, 3]


def test_every_batch_keeps_its_stale_count(spark, scratch):
    src, n = os.path.join(scratch, "src"), 120
    for i in range(n):  # more batches than a query remembers; every third event is stale
        spark.createDataFrame([_event(i, i, 100 if i % 3 == 0 else 1)], BUS_EVENTS).coalesce(1).write.parquet(os.path.join(src, f"p{i:03d}"))
    outbox = os.path.join(scratch, "outbox")
    changes = events.valid_allowed_changes(_events_stream(spark, src), None)
    jobs.publish_state_changes(changes, outbox, os.path.join(scratch, "chk"), available_now=True).awaitTermination()
    counts = jobs.read_stale_drops(spark, outbox + "_stale").orderBy("batch_id").collect()
    assert len(counts) == n and all(r.checked == 1 for r in counts) and sum(r.stale for r in counts) == n // 3


def test_silence_groups_get_two_times_per_quarter_hour():
    times = pd.Series(pd.date_range("2024-01-01", periods=7200, freq="s"))
    batches = [pd.DataFrame({"site_id": "s1", "time_fired": part, "sent_at": part}) for part in (times[:3000], times[3000:])]
    got = pd.concat(jobs._outer_times(900)(iter(batches)))
    assert len(got) == 2 * 8 and got["time_fired"].min() == times.min() and got["time_fired"].max() == times.max()
