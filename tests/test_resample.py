import datetime as dt

from wattlake.operators import resample
from tests.helpers import approx, typed


def _by_start(df):
    return {r.window_start: r for r in df.collect()}


def test_minute_mean_skips_sentinels_and_keeps_sentinel_only_buckets(spark):
    t = typed(spark, [("100", "2024-01-01T10:00:05+00:00"), ("unavailable", "2024-01-01T10:00:30+00:00"),
                      ("201", "2024-01-01T10:00:59.999999+00:00"), ("unavailable", "2024-01-01T10:01:10+00:00")])
    got = _by_start(resample.meter_minute_avg(t))
    assert got[dt.datetime(2024, 1, 1, 10, 0)].average_state == 150.5
    assert got[dt.datetime(2024, 1, 1, 10, 1)].average_state is None
    assert dt.datetime(2024, 1, 1, 10, 2) not in got
    assert got[dt.datetime(2024, 1, 1, 10, 0)].date == "2024-01-01"


def test_rounding_is_exact_half_away_from_zero(spark):
    t = typed(spark, [("1.00", "2024-01-01T10:00:05+00:00"), ("1.01", "2024-01-01T10:00:06+00:00"),
                      ("-1.00", "2024-01-01T11:00:05+00:00"), ("-1.01", "2024-01-01T11:00:06+00:00")])
    rounded = _by_start(resample.meter_minute_avg(t))
    assert rounded[dt.datetime(2024, 1, 1, 10, 0)].average_state == 1.01
    assert rounded[dt.datetime(2024, 1, 1, 11, 0)].average_state == -1.01
    raw = _by_start(resample.sensor_window_avg(t))
    assert approx(raw[dt.datetime(2024, 1, 1, 10, 0)].average_state, 1.005)


def test_quarter_hour_and_hour_use_nearest_boundary(spark):
    t = typed(spark, [("1", "2024-01-01T23:52:29.9+00:00"), ("3", "2024-01-01T23:52:30+00:00"),
                      ("5", "2024-01-01T10:29:59+00:00"), ("7", "2024-01-01T10:30:00+00:00")])
    q = _by_start(resample.meter_quarter_hour_avg(t))
    assert q[dt.datetime(2024, 1, 1, 23, 45)].average_state == 1.0
    assert q[dt.datetime(2024, 1, 2, 0, 0)].average_state == 3.0
    assert q[dt.datetime(2024, 1, 2, 0, 0)].date == "2024-01-02"
    h = _by_start(resample.meter_hour_avg(t))
    assert h[dt.datetime(2024, 1, 1, 10, 0)].average_state == 5.0
    assert h[dt.datetime(2024, 1, 1, 11, 0)].average_state == 7.0


def test_repeated_rows_count_each_time(spark):
    t = typed(spark, [("10", "2024-01-01T10:00:05+00:00"), ("10", "2024-01-01T10:00:05+00:00"),
                      ("40", "2024-01-01T10:00:07+00:00")])
    assert resample.meter_minute_avg(t).collect()[0].average_state == 20.0


def test_result_does_not_depend_on_partitioning(spark):
    rows = [(str(i % 7 * 10.25), f"2024-01-01T10:{i % 60:02d}:{i % 59:02d}+00:00") for i in range(300)]
    t = typed(spark, rows)
    a = sorted(resample.meter_minute_avg(t).collect())
    b = sorted(resample.meter_minute_avg(t.repartition(7)).collect())
    assert a == b
