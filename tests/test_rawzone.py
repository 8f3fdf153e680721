import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from wattlake.sources import rawzone
from tests.helpers import RAW_SCHEMA

L1, L2 = dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 9)


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def _row(site, day, name, state, landed, source="circuits"):
    entity = f"sensor.{name}"
    file_name = f"{day}_{name}.csv" if source == "circuits" else f"{day}_sensor.{name}.csv"
    return (site, entity, state, f"{day}T01:00:00+00:00", file_name, source, landed)


def test_current_rows_keep_latest_landing_and_its_repeats(spark):
    raw = _raw(spark, [_row("s1", "2024-01-01", "a", "1", L1), _row("s1", "2024-01-01", "a", "2", L2),
                       _row("s1", "2024-01-01", "a", "2", L2), _row("s2", "2024-01-01", "a", "9", L1)])
    got = sorted((r.site_id, r.state) for r in rawzone.current_rows(raw).collect())
    assert got == [("s1", "2"), ("s1", "2"), ("s2", "9")]


def test_relanding_replaces_only_that_sensor_day(spark, scratch):
    zone = os.path.join(scratch, "zone")
    first = _raw(spark, [_row("s1", "2024-01-01", "a", "1", L1), _row("s1", "2024-01-01", "b", "5", L1),
                         _row("s2", "2024-01-01", "a", "7", L1)])
    rawzone.land_raw(first, zone)
    again = _raw(spark, [_row("s1", "2024-01-01", "a", "2", L2), _row("s1", "2024-01-01", "a", "3", L2)])
    rawzone.land_raw(again, zone)
    rawzone.land_raw(again, zone)  # landing the same input twice changes nothing
    got = sorted((r.site_id, r.sensor, r.state, r.landed_at) for r in rawzone.read_landed(spark, zone).collect())
    assert got == [("s1", "sensor.a", "2", L2), ("s1", "sensor.a", "3", L2), ("s1", "sensor.b", "5", L1),
                   ("s2", "sensor.a", "7", L1)]
    rawzone.land_raw(first.filter(F.col("entity_id") == "sensor.a"), zone)  # an older landing is not applied
    assert sorted(r.state for r in rawzone.read_landed(spark, zone).filter("site_id = 's1'").collect()) == ["2", "3", "5"]


def test_text_survives_the_csv_round_trip(spark, scratch):
    zone = os.path.join(scratch, "zone")
    texts = ["", None, " 42.0", "a,b", 'say "hi"', "Ünter", "0"]
    rows = [("s1", "sensor.a", t, f"2024-01-01T01:00:0{i}+00:00", "2024-01-01_a.csv", "circuits", L1)
            for i, t in enumerate(texts)]
    rawzone.land_raw(_raw(spark, rows), zone)
    got = sorted(((r.state is None, r.state or "") for r in rawzone.read_landed(spark, zone).collect()))
    assert got == sorted(((t is None, t or "") for t in texts))


def test_date_range_reads_only_present_days(spark, scratch, caplog):
    zone = os.path.join(scratch, "zone")
    rows = [_row("s1", d, "m", "1", L1, source="meter") for d in ("2024-01-01", "2024-01-03")]
    rawzone.land_raw(_raw(spark, rows), zone)
    df = rawzone.read_date_range(spark, zone, "meter", "2024-01-01", "2024-01-03")
    assert sorted(r.date for r in df.collect()) == [dt.date(2024, 1, 1), dt.date(2024, 1, 3)]
    assert "2024-01-02" in caplog.text
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "date" in plan


def test_csv_without_state_column_is_rejected(spark, scratch):
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('"entity_id","last_changed"\n"sensor.a","2024-01-01T00:00:00+00:00"\n')
    with pytest.raises(Exception):
        rawzone.read_state_csv(spark, path).collect()


def test_csv_with_byte_order_mark_is_read(spark, scratch):
    path = os.path.join(scratch, "bom.csv")
    with open(path, "w", encoding="utf-8-sig") as f:
        f.write('"entity_id","state","last_changed"\n"sensor.a","12.5","2024-01-01T00:00:00+00:00"\n')
    rows = rawzone.read_state_csv(spark, path).collect()
    assert [(r.entity_id, r.state) for r in rows] == [("sensor.a", "12.5")]


def test_sensor_set_reads_only_listed_sensors(spark, scratch):
    zone = os.path.join(scratch, "zone")
    rows = [_row("s1", "2024-01-01", "a", "1", L1), _row("s1", "2024-01-01", "b", "2", L1),
            _row("s2", "2024-01-02", "a", "3", L1)]
    rawzone.land_raw(_raw(spark, rows), zone)
    wanted = spark.createDataFrame([("s1", "sensor.a"), ("s1", "sensor.a"), ("s9", "sensor.z")],
                                   "site_id string, entity_id string")
    got = rawzone.read_sensor_set(spark, zone, "circuits", wanted, "2024-01-01", "2024-01-02").collect()
    assert [(r.site_id, r.entity_id, r.state) for r in got] == [("s1", "sensor.a", "1")]


def test_serving_table_single_file_and_by_day(spark, scratch):
    df = spark.createDataFrame([("s1", "2024-01-01", 1.0), ("s1", "2024-01-02", 2.0)],
                               "site_id string, date string, v double").repartition(3)
    one, by_day = os.path.join(scratch, "one"), os.path.join(scratch, "by_day")
    rawzone.write_serving_parquet(df, one, single_file=True)
    rawzone.write_serving_parquet(df, by_day)
    assert len([f for f in os.listdir(one) if f.endswith(".parquet")]) == 1
    assert sorted(d for d in os.listdir(by_day) if d.startswith("date=")) == ["date=2024-01-01", "date=2024-01-02"]
    rawzone.write_serving_parquet(df.filter("v > 1"), by_day)  # a rerun replaces the table
    assert spark.read.parquet(by_day).count() == 1


def test_landing_writes_one_file_per_sensor_day_and_nothing_beside_it(spark, scratch):
    rows = [_row(s, f"2024-01-0{d}", n, "1", L1) for s in ("s1", "s2", "s3") for d in (1, 2) for n in "ab"] * 2
    rawzone.land_raw(_raw(spark, rows).repartition(5), scratch)
    for folder, _, files in os.walk(os.path.join(scratch, "files")):
        if "site_id=" in folder:
            assert len(files) == 1, files


def test_zone_of_whole_days_has_few_files_and_replaces_single_sensor_days(spark, scratch):
    days, single = os.path.join(scratch, "by_day"), os.path.join(scratch, "by_sensor")
    first = _raw(spark, [_row(s, f"2024-01-0{d}", n, t, L1) for s in ("s1", "s2", "s3") for d in (1, 2) for n in "abcd" for t in ("1", "", None)])
    again = _raw(spark, [_row("s1", "2024-01-01", "a", "7", L2), _row("s1", "2024-01-03", "a", "8", L2)])
    for zone in (days, single):
        rawzone.land_raw(first.repartition(5), zone, by_day=zone == days)
        rawzone.land_raw(again, zone)
        rawzone.land_raw(again, zone)
        rawzone.land_raw(first.filter("entity_id = 'sensor.a'"), zone)  # older, except where nothing newer landed
    written = [f for _, _, files in os.walk(os.path.join(days, "days")) for f in files if f.endswith(".csv")]
    assert len(written) == 3 and not os.path.exists(os.path.join(days, "files"))
    by_day, by_sensor = (sorted(map(str, rawzone.read_landed(spark, z).collect())) for z in (days, single))
    assert by_day == by_sensor and len(by_day) == 3 * 2 * 4 * 3 - 3 + 2
    assert {r.state for r in rawzone.read_date_range(spark, days, "circuits", "2024-01-03", "2024-01-05").collect()} == {"8"}
