"""Property checks: energy against a brute-force walk, shares that add up, and odd tables."""

from __future__ import annotations

import datetime as dt
import os
from zoneinfo import ZoneInfo

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wattlake.operators import energy
from wattlake.plans import queries
from tests.helpers import typed

SITES = "site_id string, site_name string, tz string, meter_entity_id string, meter_poll_seconds int"
BASE = dt.datetime(2024, 11, 2, 20, 0, tzinfo=dt.timezone.utc)


def _brute_force(rows, tz):
    """kWh per local date by walking the sorted series minute by minute of each hold."""
    zone = ZoneInfo(tz)
    ordered = sorted(rows, key=lambda r: (r[1], r[0] is not None, r[0] or ""))
    out = {}
    for (state, t), (_, nxt) in zip(ordered, ordered[1:]):
        try:
            watts = float(state) if state not in (None, "", "unknown", "unavailable") else None
        except ValueError:
            watts = None
        if watts is None or nxt <= t:
            continue
        cur = t
        while cur < nxt:
            local = cur.astimezone(zone)
            next_midnight = dt.datetime.combine(local.date() + dt.timedelta(days=1), dt.time(), zone)
            end = min(nxt, next_midnight.astimezone(dt.timezone.utc))
            out[local.date()] = out.get(local.date(), 0.0) + watts * (end - cur).total_seconds() / 3.6e6
            cur = end
    return out


steps = st.lists(st.tuples(st.sampled_from(["0", "100", "2500.5", "unavailable", "on", "-5"]),
                           st.integers(min_value=0, max_value=3 * 24 * 60)), min_size=2, max_size=25)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(steps, st.sampled_from(["UTC", "America/Chicago", "Europe/Berlin"]))
def test_energy_matches_a_brute_force_walk(spark, pieces, tz):
    rows = [(s, BASE + dt.timedelta(minutes=m)) for s, m in pieces]
    t = typed(spark, [(s, ts.isoformat()) for s, ts in rows])
    sites = spark.createDataFrame([("s1", "made-up", tz, None, 15)], SITES)
    got = {}
    for r in energy.energy_intervals(t, sites).collect():
        got[r.date] = got.get(r.date, 0.0) + r.kwh
    want = _brute_force(rows, tz)
    assert set(got) <= set(want)
    for d in set(got) | set(want):
        assert abs(got.get(d, 0.0) - want.get(d, 0.0)) < 1e-9


def test_appliance_shares_add_up_to_100(spark, data_dir):
    shares = queries.appliance_share(spark, os.path.join(data_dir, "sf0.001"))
    for r in shares.groupBy("site_id").agg(F.sum("share_pct").alias("s")).collect():
        assert r.s is None or abs(r.s - 100.0) < 1e-6
