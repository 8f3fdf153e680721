"""Queries without an exact statement, checked against brute force on the smallest tables."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F
from wattlake.plans import queries, streams
from tests.helpers import typed


def _root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_active_sensor_count_against_exact(spark, data_dir):
    got = queries.active_sensor_count_approx(spark, _root(data_dir)).toPandas()
    changes = queries.filter_allowed_entities(spark, _root(data_dir)).filter(
        F.col("state").isNotNull() & ~F.col("state").isin("", "unknown", "unavailable"))
    exact = (changes.groupBy("site_id", F.to_date("time_fired").alias("date"))
             .agg(F.count_distinct("entity_id").alias("n"), F.count(F.lit(1)).alias("events")).toPandas())
    merged = got.merge(exact, on=["site_id", "date"], how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    for r in merged.itertuples():
        assert r.events_x == r.events_y
        if r.n < 100:
            assert r.entities == r.n
        else:
            assert abs(r.entities - r.n) <= 0.1 * r.n


def test_approximate_outliers_agree_where_fences_agree(spark, data_dir):
    exact = queries.flag_outliers(spark, _root(data_dir)).toPandas()
    approx = queries.flag_outliers_approx(spark, _root(data_dir)).toPandas()
    assert len(exact) == len(approx)
    keys = ["site_id", "entity_id", "ts", "watts"]
    e = exact.sort_values(keys).reset_index(drop=True)
    a = approx.sort_values(keys).reset_index(drop=True)
    assert (e[keys].astype(str) == a[keys].astype(str)).all().all()
    outside_a = (a.watts < a.lower_fence) | (a.watts > a.upper_fence)
    assert ((a.watts != 0) & outside_a).fillna(False).eq(a.is_outlier).all()
    outside_e = (e.watts < e.lower_fence) | (e.watts > e.upper_fence)
    same_side = outside_a.fillna(False) == outside_e.fillna(False)
    assert (e.is_outlier[same_side] == a.is_outlier[same_side]).all()
    assert not a.is_outlier[a.watts == 0].any()


def test_timer_publisher_sends_what_the_drained_publisher_sends(spark, data_dir):
    timed = streams.publish_stream_trigger(spark, _root(data_dir))
    drained = streams.publish_state_changes(spark, _root(data_dir))
    as_set = lambda df: sorted((r.event_id, bytes(r.value)) for r in df.select("event_id", "value").collect())
    assert as_set(timed) == as_set(drained) and timed.count() == drained.count()
