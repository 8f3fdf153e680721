import datetime as dt
import random

from wattlake.operators import quality
from tests.helpers import typed

OUTAGES = "site_id string, start_ts timestamp, end_ts timestamp, reason string"


def test_tukey_fences(spark):
    t = typed(spark, [(str(v), f"2024-01-01T10:00:0{i}+00:00") for i, v in enumerate([0, 10, 11, 12, 13, 100])])
    rows = quality.flag_outliers(t).collect()
    assert {r.lower_fence for r in rows} == {8.0} and {r.upper_fence for r in rows} == {16.0}
    assert [r.watts for r in rows if r.is_outlier] == [100.0]
    approx_rows = quality.flag_outliers(t, approx=True).collect()
    assert [r.watts for r in approx_rows if r.is_outlier] == [100.0]


def test_missing_buckets_only_between_first_and_last(spark):
    roll = spark.createDataFrame([("s1", "m", dt.datetime(2024, 1, 1, 23, 58), 1.0, "2024-01-01"),
                                  ("s1", "m", dt.datetime(2024, 1, 2, 0, 2), None, "2024-01-02"),
                                  ("s2", "m", dt.datetime(2024, 1, 1, 0, 0), 1.0, "2024-01-01")],
                                 "site_id string, entity_id string, window_start timestamp, average_state double, date string")
    got = sorted(r.window_start for r in quality.missing_buckets(roll).collect())
    assert got == [dt.datetime(2024, 1, 1, 23, 59), dt.datetime(2024, 1, 2, 0, 0), dt.datetime(2024, 1, 2, 0, 1)]


def test_missing_sensor_days(spark):
    expected = spark.createDataFrame([("s1", "a")], "site_id string, entity_id string")
    present = spark.createDataFrame([("s1", "a", dt.date(2024, 1, 1)), ("s1", "a", dt.date(2024, 1, 3))],
                                    "site_id string, entity_id string, date date")
    got = [r.date for r in quality.missing_sensor_days(expected, present, "2024-01-01", "2024-01-03").collect()]
    assert got == [dt.date(2024, 1, 2)]
    assert quality.missing_sensor_days(expected, present, "2024-01-03", "2024-01-01").count() == 0


def test_exact_quantiles_equal_a_sorted_list(spark):
    rng = random.Random(6)
    groups = {"a": [round(rng.uniform(1, 9000), 2) for _ in range(500)], "b": [5.0] * 7, "c": [-3.0, 1e300, 2.5, float("inf")],
              "d": [round(rng.gauss(100, 0.2), 2) for _ in range(300)], "e": [4.0]}
    rows = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in vs], "k string, v double")
    got = {r.k: list(r._q) for r in quality.exact_quantiles(rows, ["k"], "v", (0.25, 0.75)).collect()}
    for k, vs in groups.items():
        vs = sorted(vs)
        for q, value in zip((0.25, 0.75), got[k]):
            at = q * (len(vs) - 1)
            low, high = vs[int(at)], vs[-int(-at // 1)]
            assert value == (low if low == high else (-(-at // 1) - at) * low + (at - at // 1) * high)
