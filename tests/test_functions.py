import datetime as dt

from pyspark.sql import functions as F

from wattlake.functions import (file_keys, file_name_for, floor_time, nearest_time, parse_event_time,
                                parse_state, sensor_short_name, source_date)
from wattlake.functions.timebuckets import date_spine


def test_parse_state_accepts_only_plain_numbers(spark):
    # Made-up states covering the junk forms seen in exported files.
    texts = ["0", "0.0", "-5.5", "1e3", "1E+3", "NaN", "inf", "1d", "", None, " 42.0", "12,5", "1_0",
             "٣٤.٥", "on", "12.50"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = dict(df.select("s", parse_state("s").alias("w")).collect())
    assert got["0"] == 0.0 and got["0.0"] == 0.0 and got["-5.5"] == -5.5
    assert got["1e3"] == 1000.0 and got["1E+3"] == 1000.0 and got["12.50"] == 12.5
    for junk in ["NaN", "inf", "1d", "", None, " 42.0", "12,5", "1_0", "٣٤.٥", "on"]:
        assert got[junk] is None, junk


def test_parse_event_time_forms(spark):
    texts = ["2024-03-01T23:30:01.123456-06:00", "2024-10-05T22:06:28Z", "2024-10-05T22:06:28+00:00",
             "2024-10-05T22:06:28.1+00:00", "10/01/2024 01:26", "", None, "2024-02-30T00:00:00+00:00",
             "2024-10-05 22:06:28+00:00", "2024-10-05T22:06:28.1234567+00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = dict(df.select("t", parse_event_time("t").alias("ts")).collect())
    assert got["2024-03-01T23:30:01.123456-06:00"] == dt.datetime(2024, 3, 2, 5, 30, 1, 123456)
    assert got["2024-10-05T22:06:28Z"] == dt.datetime(2024, 10, 5, 22, 6, 28)
    assert got["2024-10-05T22:06:28.1+00:00"] == dt.datetime(2024, 10, 5, 22, 6, 28, 100000)
    for bad in ["10/01/2024 01:26", "", None, "2024-02-30T00:00:00+00:00", "2024-10-05 22:06:28+00:00",
                "2024-10-05T22:06:28.1234567+00:00"]:
        assert got[bad] is None, bad


def test_source_date_and_bucket_date(spark):
    df = spark.createDataFrame([("2024-03-01T23:30:01.123456-06:00",), ("2024",), (None,)], "t string")
    rows = df.select(source_date("t").alias("d"),
                     F.date_format(parse_event_time("t"), "yyyy-MM-dd").alias("b")).collect()
    assert [r.d for r in rows] == ["2024-03-01", None, None]
    assert rows[0].b == "2024-03-02"


def test_floor_and_nearest_buckets(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 52, 29, 900000),), (dt.datetime(2024, 1, 1, 23, 52, 30),),
                                (dt.datetime(2024, 1, 1, 10, 29, 59),), (dt.datetime(2024, 1, 1, 10, 30, 0),)], "ts timestamp")
    rows = df.select(nearest_time("ts", 900).alias("q"), nearest_time("ts", 3600).alias("h"),
                     floor_time("ts", 60).alias("m")).collect()
    assert rows[0].q == dt.datetime(2024, 1, 1, 23, 45)
    assert rows[1].q == dt.datetime(2024, 1, 2, 0, 0)
    assert rows[2].h == dt.datetime(2024, 1, 1, 10, 0)
    assert rows[3].h == dt.datetime(2024, 1, 1, 11, 0)
    assert rows[0].m == dt.datetime(2024, 1, 1, 23, 52)


def test_sensor_short_names(spark):
    df = spark.createDataFrame([("sensor.oven_power_minute_average_2",), ("sensorXoven",),
                                ("sensor.Range_power_minute_average",), ("light.sensor.x",)], "e string")
    got = [r.s for r in df.select(sensor_short_name("e").alias("s")).collect()]
    assert got == ["oven_2", "sensorXoven", "Range", "light.sensor.x"]


def test_file_keys_round_trip(spark):
    names = ["2024-10-05_sensor.kestrel_meter_6_demand.csv", "2024-10-05_boiler_power_minute_average.csv",
             "boiler_power_minute_average-2024-12-01.csv", "2024-02-30_boiler.csv", "notes.txt",
             "2024-10-05_sensor..csv"]
    df = spark.createDataFrame([(n,) for n in names], "f string").select("f", file_keys("f").alias("k"))
    rows = {r.f: r.k for r in df.collect()}
    assert rows[names[0]].layout == "meter" and rows[names[0]].entity_id == "sensor.kestrel_meter_6_demand"
    assert rows[names[1]].layout == "circuit" and rows[names[1]].date == dt.date(2024, 10, 5)
    assert rows[names[2]].layout == "single_day" and rows[names[2]].entity_id == "sensor.boiler_power_minute_average"
    assert rows["2024-02-30_boiler.csv"].date is None and rows["notes.txt"].layout is None
    back = df.select("f", file_name_for("k.date", "k.entity_id", "k.layout").alias("b")).collect()
    for r in back:
        if rows[r.f].layout is not None:
            assert r.b == r.f


def test_date_spine_reversed_is_empty(spark):
    assert date_spine(spark, "2024-01-03", "2024-01-01").count() == 0
    assert [r.date for r in date_spine(spark, "2024-01-01", "2024-01-03").collect()] == [
        dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)]


def test_bucket_date_in_a_zone(spark):
    from wattlake.functions import bucket_date
    df = spark.createDataFrame([(dt.datetime(2024, 3, 2, 5, 30),)], "ts timestamp")
    r = df.select(bucket_date("ts").alias("u"), bucket_date("ts", "America/Chicago").alias("c")).collect()[0]
    assert (r.u, r.c) == ("2024-03-02", "2024-03-01")
