"""Hand-made odd inputs on the code that the queries run."""

from __future__ import annotations

import csv
import datetime as dt
import os
import shutil

import pytest

from wattlake.config import prepare_session
from wattlake.functions.names import file_keys
from wattlake.functions.parsing import parse_event_time, parse_json, parse_state
from wattlake.operators import events
from wattlake.plans import jobs, queries, streams
from wattlake.schemas import SITES, WIRE_MESSAGES
from wattlake.sources import export, rawzone
from wattlake.streaming import jobs as stream_jobs
from tests.helpers import LANDED, RAW_SCHEMA, utc


def test_a_trailing_newline_is_not_part_of_a_value(spark):
    df = spark.createDataFrame([("42\n", "2024-10-01T00:00:00+00:00\n", "2024-10-01_x.csv\n")], "s string, t string, f string")
    row = df.select(parse_state("s").alias("s"), parse_event_time("t").alias("t"), file_keys("f").alias("f")).first()
    assert row["s"] is None and row["t"] is None and not any(row["f"])


def test_json_must_be_the_whole_text(spark):
    prepare_session(spark)
    texts = ['{"a": 1}', '{"a": 1} xyz', "[[]] oops", '{"a": 1}, {"b": 2}', '{"a": 1, "a": 2}', "1], [2", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(parse_json("t").isNotNull()).collect()] == [True, False, False, False, True, False, False]


def _write(spark, folder, rows):
    spark.createDataFrame(rows, RAW_SCHEMA).write.mode("overwrite").parquet(f"{folder}/readings_raw.parquet")


def _rows(entity, states, landed=LANDED):
    return [("s1", f"sensor.{entity}", s, f"2024-10-01T00:00:{i:02d}+00:00", f"2024-10-01_sensor.{entity}.csv", "meter", landed)
            for i, s in enumerate(states)]


def test_a_huge_number_changes_only_its_own_mean(spark, scratch):
    _write(spark, scratch, _rows("a", ["1e30"]) + _rows("b", ["1.0", "2.01"]))
    means = {r["entity_id"]: r["average_state"] for r in queries.meter_minute_avg(spark, scratch).collect()}
    assert means == {"sensor.a": 1e30, "sensor.b": 1.51}


def test_landing_sees_new_files_and_keeps_every_text(spark, scratch):
    texts = ["a\nb", "\\N", 'say "x"', "\\", "", None, " 1 "]
    _write(spark, scratch, _rows("a", texts))
    assert sorted(map(str, (r["state"] for r in jobs.land_raw_readings(spark, scratch).collect()))) == sorted(map(str, texts))
    _write(spark, scratch, _rows("a", texts) + _rows("a", ["7"], LANDED + dt.timedelta(days=1)))
    assert [r["state"] for r in jobs.land_raw_readings(spark, scratch).collect()] == ["7"]
    assert [r["average_state"] for r in jobs.meter_minute_batch(spark, scratch).collect()] == [7.0]


def test_a_table_without_states_is_rejected(spark, scratch):
    spark.createDataFrame(_rows("a", ["1"]), RAW_SCHEMA).drop("state").write.parquet(f"{scratch}/readings_raw.parquet")
    with pytest.raises(ValueError, match="state"):
        jobs.validate_raw_readings(spark, scratch)


@pytest.mark.parametrize("name", ["stream_state_changes", "dedupe_redelivered_events", "stream_to_parquet"])
def test_streams_read_tables_stored_as_folders(spark, data_dir, scratch, name):
    one, many = f"{data_dir}/sf0.001", f"{scratch}/tables"
    for table in ("bus_events", "wire_messages"):
        spark.read.parquet(f"{one}/{table}.parquet").repartition(3).write.parquet(f"{many}/{table}.parquet")
    shutil.copy(f"{one}/stream_filters.parquet", many)
    got, want = (sorted(map(str, getattr(streams, name)(spark, root).collect())) for root in (many, one))
    assert got == want and got


def test_a_late_first_event_is_kept(spark, scratch):
    schema = "event_id bigint, site_id string, time_fired timestamp, sent_at timestamp"
    for n, minute in enumerate((50, 55, 0)):
        at = dt.datetime(2024, 10, 1, 12, minute)
        spark.createDataFrame([(n, "s", at, at), (0, "s", at, at)][: 1 + (n == 1)], schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        source = spark.readStream.schema(schema).parquet(f"{scratch}/in")
        stream_jobs.dedupe_events(source, f"{scratch}/out", f"{scratch}/chk", available_now=True).awaitTermination()
    assert sorted(r["event_id"] for r in spark.read.parquet(f"{scratch}/out").collect()) == [0, 1, 2]


def test_a_backlog_behind_other_sites_still_raises_alerts(spark, scratch):
    schema = "site_id string, time_fired timestamp, sent_at timestamp"
    noon = dt.datetime(2024, 10, 1, 12)
    minutes = lambda n: noon + dt.timedelta(minutes=n)
    batches = [[("a", minutes(0), minutes(0)), ("a", minutes(300), minutes(300))],
               [("b", minutes(0), minutes(301)), ("b", minutes(30), minutes(301))], [("b", minutes(40), minutes(302))]]
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        source = spark.readStream.schema(schema).parquet(f"{scratch}/in")
        stream_jobs.stream_outage_alerts(source, f"{scratch}/alerts", f"{scratch}/raised", f"{scratch}/chk", available_now=True).awaitTermination()
    found = {(r["site_id"], r["resumed_at"]) for r in spark.read.parquet(f"{scratch}/alerts").collect()}
    assert ("b", minutes(30)) in found and ("a", minutes(300)) in found


def test_number_text_is_taken_from_the_top_level_state(spark):
    texts = ['{"attributes": {"state": 2781.8}, "entity_id": "a", "state": 2781.80}', '{"state": 5.10, "entity_id": "a", "x": [{"state": 5.1}]}',
             '{"entity_id": "a", "note": "\\"state\\": 7.0 {", "state": 7.00, "deep": {"a": {"b": [1, {"state": 7.0}]}}}',
             '{"entity_id": "a", "attributes": {"state": 3.0}}', '{"state": 1.0, "entity_id": "a", "state": 2.50}']
    rows = spark.createDataFrame([(i, "s1", None, t.encode()) for i, t in enumerate(texts)], WIRE_MESSAGES)
    got = {r.message_id: r.state for r in events.decode_events(rows).collect()}
    assert got == {0: "2781.80", 1: "5.10", 2: "7.00", 3: None, 4: "2.50"}


def test_exported_csv_keeps_quotes_backslashes_and_line_breaks(spark, scratch):
    texts = ['say "x"', "back\\", 'a\\"b', "two\nlines", " 42.0 ", "a,b", ""]
    day = dt.date(2024, 1, 1)
    slices = spark.createDataFrame([("s1", "sensor.a", day, t, f"{i}") for i, t in enumerate(texts)],
                                   "site_id string, entity_id string, date date, state string, last_changed string")
    sites = spark.createDataFrame([("s1", "x", "UTC", None, 5)], SITES)
    export.export_daily_csv(slices, sites, scratch)
    folder = os.path.join(scratch, "site_id=s1", "file_name=2024-01-01_a.csv")
    name = next(f for f in os.listdir(folder) if f.endswith(".csv"))
    with open(os.path.join(folder, name), encoding="utf-8", newline="") as f:
        assert [r["state"] for r in csv.DictReader(f)] == texts
    back = rawzone.read_state_csv(spark, os.path.join(folder, name)).collect()
    assert sorted((r.last_changed, r.state or "") for r in back) == [(str(i), t) for i, t in enumerate(texts)]
