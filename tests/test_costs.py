"""Tariffs, batteries, shifted runs, peaks, outages and weather on small hand-made inputs."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import approx, typed, utc
from wattlake.operators import costs, energy, intervals, quality, reports, weather

SITE = "site_id string, site_name string, tz string, meter_entity_id string, meter_poll_seconds int"
PIECE = "site_id string, entity_id string, source string, start_ts timestamp, end_ts timestamp, date date, watts double, seconds double, kwh double"


def site(spark, tz="UTC", name="s1"):
    return spark.createDataFrame([(name, "x", tz, None, 5)], SITE)


def tariff(spark, price_of, name="s1"):
    return spark.createDataFrame([(name, h, price_of(h)) for h in range(24) if price_of(h) is not None],
                                 "site_id string, hour int, price_per_kwh double")


def circuits(spark, rows):
    return spark.createDataFrame([("s1", f"CT-{i}", "x", e, a) for i, (e, a) in enumerate(rows)],
                                 "site_id string, clamp string, label string, entity_id string, appliance string")


def readings(spark, rows, **kw):
    return typed(spark, [(w, f"{t}+00:00") for w, t in rows], **kw)


def test_a_price_change_within_a_hold_splits_its_energy(spark):
    pieces = energy.energy_intervals(readings(spark, [("1000", "2024-10-02T16:30:00"), ("0", "2024-10-02T17:30:00")]), site(spark))
    hours = costs.hourly_usage(pieces, site(spark))
    rows = {r.period: r for r in costs.tariff_cost(hours, tariff(spark, lambda h: 0.1 if h < 17 else 0.3)).collect()}
    assert approx(rows["day"].cost, 0.2) and approx(rows["month"].cost, 0.2) and rows["month"].start == dt.date(2024, 10, 1)
    assert approx(rows["day"].kwh, 1.0) and rows["day"].unpriced_kwh == 0


def test_missing_null_and_nan_prices_leave_energy_unpriced(spark):
    pieces = energy.energy_intervals(readings(spark, [("1000", "2024-10-02T00:00:00"), ("0", "2024-10-02T04:00:00")]), site(spark))
    prices = spark.createDataFrame([("s1", 0, 0.5), ("s1", 1, None), ("s1", 2, float("nan"))], "site_id string, hour int, price_per_kwh double")
    day = costs.tariff_cost(costs.hourly_usage(pieces, site(spark)), prices).filter("period = 'day'").first()
    assert approx(day.cost, 0.5) and approx(day.unpriced_kwh, 3.0) and approx(day.kwh, 4.0)
    none = costs.tariff_cost(costs.hourly_usage(pieces, site(spark)), prices.limit(0)).first()
    assert none.cost is None and approx(none.unpriced_kwh, 4.0)


@pytest.mark.parametrize("tz, day, hours, elapsed, twice", [
    ("Europe/Berlin", "2024-10-27", 25, 25, 2), ("Europe/Berlin", "2024-03-31", 23, 23, None), ("Asia/Kolkata", "2024-10-27", 24, 24, None),
    ("Australia/Lord_Howe", "2024-04-07", 25, 24.5, 1)])
def test_clock_hours_on_days_with_a_clock_change(spark, tz, day, hours, elapsed, twice):
    start = dt.datetime.fromisoformat(day)
    df = (spark.createDataFrame([(tz,)], "tz string")
          .select("tz", F.to_utc_timestamp(F.lit(start), F.col("tz")).alias("start_ts"),
                  F.to_utc_timestamp(F.lit(start + dt.timedelta(days=1)), F.col("tz")).alias("end_ts")))
    parts = intervals.cut_clock_hours(df).collect()
    assert len({(r.hour_start, r.hour) for r in parts}) == hours
    assert all(a.end_ts == b.start_ts for a, b in zip(parts, parts[1:]))
    assert (parts[-1].end_ts - parts[0].start_ts).total_seconds() == elapsed * 3600
    if twice is not None:
        assert len({r.hour_start for r in parts if r.hour == twice}) == 2


def brute_force_cost(needs, prices, capacity):
    """Least cost over all purchases of whole kWh (enough for whole needs and capacities)."""
    best = {0: 0.0}
    for need, price in zip(needs, prices):
        after = {}
        for held, cost in best.items():
            for bought in range(capacity + need + 1):
                left = held + bought - need
                if 0 <= left <= capacity and cost + bought * price < after.get(left, float("inf")):
                    after[left] = cost + bought * price
        best = after
    return min(best.values())


def test_battery_cost_is_the_least_of_all_purchases():
    rng = random.Random(3)
    for _ in range(300):
        n, capacity = rng.randint(1, 8), rng.randint(0, 5)
        needs, prices = [rng.randint(0, 6) for _ in range(n)], [rng.choice([-2, 0, 1, 2, 3, 5]) for _ in range(n)]
        assert approx(costs.least_cost(needs, prices, capacity), brute_force_cost(needs, prices, capacity)), (needs, prices, capacity)


def test_a_battery_stores_cheap_energy_up_to_its_size(spark):
    hours = spark.createDataFrame([("s1", utc("2024-10-01"), dt.date(2024, 10, 1), 0, 1.0), ("s1", utc("2024-10-01T01:00"), dt.date(2024, 10, 1), 1, 8.0),
                                   ("s1", utc("2024-10-01T02:00"), dt.date(2024, 10, 1), 2, 9.0)],
                                  "site_id string, hour_start timestamp, date date, hour int, kwh double")
    rows = {r.capacity_kwh: r for r in costs.battery_savings(hours, tariff(spark, lambda h: {0: .1, 1: .3}.get(h))).collect()}
    assert approx(rows[5].cost_without, 2.5) and approx(rows[5].cost_with, 1.5) and approx(rows[10].cost_with, 0.9)


def test_a_run_moves_to_the_cheapest_hour(spark):
    rows = readings(spark, [("0", "2024-10-02T16:00:00"), ("2000", "2024-10-02T17:00:00"), ("0", "2024-10-02T18:00:00"), ("5", "2024-10-02T19:00:00")])
    prices = tariff(spark, lambda h: 0.1 if h >= 22 else None if h < 3 else 0.3)
    known = circuits(spark, [("sensor.x_power_minute_average", "dryer")])
    got = costs.shift_savings(energy.run_rows(rows), site(spark), known, prices).collect()
    assert len(got) == 1 and got[0].runs == 1  # the last run never ends
    assert approx(got[0].cost, 0.6) and approx(got[0].best_cost, 0.2) and got[0].appliance == "dryer"


def test_peak_minute_adds_up_the_legs_of_an_appliance(spark):
    legs = ["sensor.a", "sensor.b", "sensor.c"]
    held = [readings(spark, [(w, "2024-10-02T11:59:30"), ("0", "2024-10-02T13:00:00")], entity=e) for e, w in zip(legs, ("1500", "1500", "0"))]
    pieces = energy.energy_intervals(held[0].union(held[1]).union(held[2]), site(spark))
    peaks = spark.createDataFrame([("s1", dt.date(2024, 10, 2), 6000.0, utc("2024-10-02T12:00")), ("s1", dt.date(2024, 10, 3), 9.0, utc("2024-10-03T12:00"))],
                                  "site_id string, date date, peak_watts double, peak_time timestamp")
    known = circuits(spark, [(legs[0], "dryer"), (legs[1], "dryer"), (legs[2], None)])
    got = {r.appliance: (r.watts, r.share_pct) for r in reports.peak_load_appliances(pieces, peaks, known).collect()}
    assert got == {"dryer": (3000.0, 50.0), None: (0.0, 0.0)}


def days_of(spark, kwhs, temps, start=dt.date(2024, 10, 1)):
    rows = [("s1", start + dt.timedelta(days=i), k, t) for i, (k, t) in enumerate(zip(kwhs, temps))]
    return spark.createDataFrame(rows, "site_id string, date date, kwh double, mean_temp_c double")


def test_correlation_and_slope_of_use_and_temperature(spark):
    def fit(kwhs, temps):
        days = days_of(spark, kwhs, temps)
        r = weather.weather_usage(days.drop("mean_temp_c"), days.drop("kwh").filter("mean_temp_c IS NOT NULL")).first()
        return r.days, r.correlation, r.slope
    days, correlation, slope = fit([20.0, 16.0, 12.0, 99.0], [0.0, 5.0, 10.0, None])
    assert days == 3 and approx(correlation, -1.0) and approx(slope, -0.8)
    assert fit([1.0, 2.0], [7.1, 7.1]) == (2, None, None)
    assert fit([3.3, 3.3, 3.3], [1.0, 2.0, 4.0]) == (3, None, 0.0)
    assert fit([3.0], [1.0]) == (1, None, None)


def test_daily_temperature_skips_nan_and_repeats(spark):
    rows = [("s1", utc("2024-10-01T10:00"), 4.0)] * 3 + [("s1", utc("2024-10-01T11:00"), 6.0), ("s1", utc("2024-10-01T12:00"), float("nan")),
                                                         ("s1", utc("2024-10-01T13:00"), None), ("s1", utc("2024-10-01T23:00"), 50.0)]
    got = weather.daily_temperature(spark.createDataFrame(rows, "site_id string, hour timestamp, temp_c double"), site(spark, "Europe/Berlin"))
    assert {(str(r.date), r.mean_temp_c) for r in got.collect()} == {("2024-10-01", 5.0), ("2024-10-02", 50.0)}


def test_savings_against_earlier_habits_at_the_same_temperature(spark):
    days = days_of(spark, [30.0, 20.0], [0.0, 10.0]).union(days_of(spark, [22.0], [5.0], dt.date(2024, 11, 5)))
    periods = (("2024-10-01", "2024-10-31"), ("2024-11-01", "2024-11-30"))
    r = weather.weather_adjusted_savings(days, *periods).first()
    assert (r.before_days, r.after_days) == (2, 1) and approx(r.expected_kwh, 25.0) and approx(r.saved_kwh, 3.0) and approx(r.saved_pct, 12.0)
    flat = weather.weather_adjusted_savings(days_of(spark, [3.0, 4.0], [5.0, 5.0]).union(days_of(spark, [2.0], [5.0], dt.date(2024, 11, 5))), *periods).first()
    assert flat.expected_kwh is None and flat.saved_pct is None and flat.actual_kwh == 2.0


def test_overlap_join_finds_each_overlap_once(spark):
    rng = random.Random(4)
    t0 = dt.datetime(2024, 10, 1)

    def spans(n):
        out = []
        for i in range(n):
            a = rng.randint(0, 20_000)
            out.append((i, "s1", t0 + dt.timedelta(seconds=a), t0 + dt.timedelta(seconds=a + rng.choice([0, 5, 700, 9000]))))
        return out
    a, b = spans(40), spans(40)
    left = spark.createDataFrame(a, "x int, site_id string, start_ts timestamp, end_ts timestamp")
    right = spark.createDataFrame(b, "y int, site_id string, start_ts timestamp, end_ts timestamp")
    got = {}
    for r in intervals.overlap_join(left, right, ["site_id"]).collect():
        got[r.x, r.y] = got.get((r.x, r.y), 0) + (r.end_ts - r.start_ts).total_seconds()
    want = {(p[0], q[0]): (min(p[3], q[3]) - max(p[2], q[2])).total_seconds() for p, q in itertools.product(a, b)}
    assert got == {k: v for k, v in want.items() if v > 0}


def test_export_requests_are_unbroken_runs_of_days(spark):
    def days(*numbers):
        return spark.createDataFrame([("s1", "a", dt.date(2024, 11, n)) for n in numbers], "site_id string, entity_id string, date date")
    got = sorted(tuple(r)[2:] for r in quality.export_requests(days(20, 21, 22, 5), days(23, 22), "2024-12-02").collect())
    at = lambda n: dt.date(2024, 11, n)
    assert got == [("fetch", at(22), at(23), 1, 1), ("gone", at(5), at(5), 1, 0), ("gone", at(20), at(21), 2, 0)]
