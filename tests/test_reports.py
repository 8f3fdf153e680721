import datetime as dt

from wattlake.operators import reports
from tests.helpers import approx

ROLLUP = "site_id string, entity_id string, window_start timestamp, average_state double, date string"
PIECES = ("site_id string, entity_id string, source string, start_ts timestamp, end_ts timestamp, date date, "
          "watts double, seconds double, kwh double")
CIRCUITS = "site_id string, clamp string, label string, entity_id string, appliance string"


def test_time_of_peak_earliest_tie(spark):
    roll = spark.createDataFrame([("s1", "m", dt.datetime(2024, 1, 1, 7), 900.0, "2024-01-01"),
                                  ("s1", "m", dt.datetime(2024, 1, 1, 18), 900.0, "2024-01-01"),
                                  ("s1", "m", dt.datetime(2024, 1, 1, 9), None, "2024-01-01")], ROLLUP)
    r = reports.time_of_peak(roll, None).collect()[0]
    assert r.peak_time == dt.datetime(2024, 1, 1, 7) and r.peak_watts == 900.0


def test_appliance_share_adds_legs(spark):
    d = dt.date(2024, 1, 1)
    t = dt.datetime(2024, 1, 1)
    pieces = spark.createDataFrame([("s1", "sensor.dryer", "circuits", t, t, d, 1.0, 1.0, 1.0),
                                    ("s1", "sensor.dryer_2", "circuits", t, t, d, 1.0, 1.0, 1.0),
                                    ("s1", "sensor.oven", "circuits", t, t, d, 1.0, 1.0, 6.0)], PIECES)
    circuits = spark.createDataFrame([("s1", "CT-1", "DRYER", "sensor.dryer", "dryer"),
                                      ("s1", "CT-2", "DRYER", "sensor.dryer_2", "dryer"),
                                      ("s1", "CT-3", "OVEN", "sensor.oven", "oven")], CIRCUITS)
    got = {r.appliance: r.share_pct for r in reports.appliance_share(pieces, circuits).collect()}
    assert approx(got["dryer"], 25.0) and approx(got["oven"], 75.0)


def test_period_change(spark):
    monthly = spark.createDataFrame([("s1", dt.date(2024, 1, 1), 761.0), ("s1", dt.date(2024, 2, 1), 708.0)],
                                    "site_id string, month date, kwh double")
    r = reports.period_change(monthly, ("2024-01-01", "2024-01-01"), ("2024-02-01", "2024-02-01")).collect()[0]
    assert round(r.change_pct, 2) == -6.96


def test_daily_site_usage_never_adds_meter_and_circuits(spark):
    d, t = dt.date(2024, 1, 1), dt.datetime(2024, 1, 1)
    pieces = spark.createDataFrame([("s1", "m", "meter", t, t, d, 1.0, 1.0, 3.0),
                                    ("s1", "c", "circuits", t, t, d, 1.0, 1.0, 2.0),
                                    ("s2", "c", "circuits", t, t, d, 1.0, 1.0, 2.0)], PIECES)
    got = {r.site_id: r for r in reports.daily_site_usage(pieces).collect()}
    assert got["s1"].kwh == 3.0 and got["s2"].kwh == 2.0 and got["s2"].meter_kwh is None
