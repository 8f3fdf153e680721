import datetime as dt

from pyspark.sql import functions as F

from wattlake.operators import energy
from wattlake.operators.sequence import with_neighbor
from tests.helpers import approx, typed

SITES = "site_id string, site_name string, tz string, meter_entity_id string, meter_poll_seconds int"


def _sites(spark, tz):
    return spark.createDataFrame([("s1", "made-up site", tz, None, 15)], SITES)


def test_hold_cut_at_midnight_splits_energy(spark):
    t = typed(spark, [("1000", "2024-01-01T23:30:00+00:00"), ("0", "2024-01-02T00:30:00+00:00")])
    pieces = {r.date: r for r in energy.energy_intervals(t, _sites(spark, "UTC")).collect()}
    assert approx(pieces[dt.date(2024, 1, 1)].kwh, 0.5) and approx(pieces[dt.date(2024, 1, 2)].kwh, 0.5)


def test_sentinel_ends_hold_and_adds_nothing(spark):
    t = typed(spark, [("600", "2024-01-01T10:00:00+00:00"), ("unavailable", "2024-01-01T10:10:00+00:00"),
                      ("0", "2024-01-01T11:00:00+00:00")])
    rows = energy.energy_intervals(t, _sites(spark, "UTC")).collect()
    assert approx(sum(r.kwh for r in rows), 0.1)
    assert approx(sum(r.seconds for r in rows), 600.0)


def test_local_day_of_25_hours(spark):
    # 1000 W held through 2024-11-03 in America/Chicago, the day clocks fall back.
    t = typed(spark, [("1000", "2024-11-03T05:00:00+00:00"), ("0", "2024-11-04T06:00:00+00:00")])
    rows = energy.energy_intervals(t, _sites(spark, "America/Chicago")).collect()
    assert len(rows) == 1 and rows[0].date == dt.date(2024, 11, 3)
    assert approx(rows[0].kwh, 25.0)


def test_pieces_of_a_long_hold_sum_to_its_energy(spark):
    t = typed(spark, [("500", "2024-01-01T12:00:00+00:00"), ("0", "2024-01-04T18:00:00+00:00")])
    rows = energy.energy_intervals(t, _sites(spark, "Europe/Berlin")).collect()
    assert len(rows) == 4
    assert approx(sum(r.kwh for r in rows), 500 * 78 / 1000)


def test_neighbor_across_chunks_equals_plain_window(spark):
    rows = [(str(i), f"2024-01-0{1 + i % 3}T{(i * 7) % 24:02d}:{(i * 13) % 60:02d}:00+00:00") for i in range(120)]
    rows += [("unavailable", "2024-01-02T05:00:00+00:00"), (None, "2024-01-02T05:00:00+00:00")]
    t = typed(spark, rows)
    from pyspark.sql import Window
    w = Window.partitionBy("site_id", "entity_id").orderBy("ts", F.col("state").asc_nulls_first())
    plain = {(r.ts, r.state, r.nts) for r in t.select("ts", "state", F.lead("ts").over(w).alias("nts")).collect()}
    for seconds in (60, 3600, 86400 * 10):
        chunked = with_neighbor(t, ["site_id", "entity_id"], ["ts"], "next", chunk_seconds=seconds)
        assert {(r.ts, r.state, r.next_ts) for r in chunked.collect()} == plain


def test_run_cycles(spark):
    t = typed(spark, [("0", "2024-01-01T10:00:00+00:00"), ("100", "2024-01-01T10:30:00+00:00"),
                      ("200", "2024-01-01T11:30:00+00:00"), ("unknown", "2024-01-01T12:00:00+00:00"),
                      ("50", "2024-01-01T13:00:00+00:00")])
    runs = sorted(energy.run_cycles(t).collect(), key=lambda r: r.run_start)
    assert [r.readings for r in runs] == [2, 1]
    assert runs[0].run_end == dt.datetime(2024, 1, 1, 12, 0) and approx(runs[0].kwh, 0.1 + 0.1)
    assert runs[0].max_watts == 200 and runs[1].run_end is None and runs[1].kwh == 0.0


def test_max_hold_and_until(spark):
    t = typed(spark, [("1000", "2024-01-01T10:00:00+00:00"), ("500", "2024-01-01T14:00:00+00:00")])
    capped = energy.energy_intervals(t, _sites(spark, "UTC"), max_hold_seconds=3600).collect()
    assert [approx(r.kwh, 1.0) for r in capped] == [True]
    extended = energy.energy_intervals(t, _sites(spark, "UTC"), until="2024-01-01 16:00:00").collect()
    assert approx(sum(r.kwh for r in extended), 4.0 + 1.0)


def test_neighbor_with_null_series_key(spark):
    t = typed(spark, [("1", "2024-01-01T10:00:00+00:00"), ("2", "2024-01-01T12:30:00+00:00")], entity=None)
    rows = sorted(with_neighbor(t, ["site_id", "entity_id"], ["ts"], "next").collect(), key=lambda r: r.ts)
    assert rows[0].next_ts == dt.datetime(2024, 1, 1, 12, 30) and rows[1].next_ts is None


def test_following_instants_need_no_second_sort_of_the_readings(spark):
    t = typed(spark, [("1", "2024-01-01T10:00:00+00:00"), ("2", "2024-01-02T12:30:00+00:00")])
    plan = with_neighbor(t, ["site_id", "entity_id"], ["ts"], "next")._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan
