import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from wattlake.operators import merge
from wattlake.plans import queries
from wattlake.sources import export, history, rawzone

READING = "site_id string, entity_id string, ts timestamp, state string, watts double"
T = dt.datetime(2024, 1, 1, 10)


def test_backfill_prefers_streamed_and_is_idempotent(spark):
    exported = spark.createDataFrame([("s1", "a", T, "0.0", 0.0), ("s1", "a", T + dt.timedelta(minutes=1), "5", 5.0),
                                      ("s1", "a", T + dt.timedelta(minutes=2), None, None)], READING)
    streamed = spark.createDataFrame([("s1", "a", T, "0", 0.0), ("s1", "a", T, "0", 0.0)], READING)
    merged = merge.merge_backfill(merge.union_readings(exported, streamed))
    rows = sorted(merged.collect())
    assert [(r.ts, r.state, r.origin) for r in rows] == [
        (T, "0", "streamed"), (T + dt.timedelta(minutes=1), "5", "exported"), (T + dt.timedelta(minutes=2), None, "exported")]
    as_streamed = merged.filter(F.col("origin") == "streamed").drop("origin")
    as_exported = merged.filter(F.col("origin") == "exported").drop("origin")
    again = merge.merge_backfill(merge.union_readings(exported, as_streamed).unionByName(
        merge.union_readings(as_exported, streamed)))
    assert sorted(again.collect()) == rows


def test_exported_files_read_back_as_their_slices(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    replies = spark.read.parquet(os.path.join(root, "history_responses.parquet"))
    sites = spark.read.parquet(os.path.join(root, "sites.parquet"))
    slices = history.history_sensor_day_slices(replies)
    files = export.export_daily_csv(slices, sites, scratch).collect()
    assert files
    named = export.with_export_names(slices, sites)
    for f in files[:5]:
        folder = os.path.join(scratch, f"site_id={f.site_id}", f"file_name={f.file_name}")
        parts = glob.glob(os.path.join(folder, "*.csv"))
        assert len(parts) == 1
        with open(parts[0], encoding="utf-8") as fh:
            assert fh.readline().strip() == '"entity_id","state","last_changed"'
        back = sorted((r.entity_id, r.state or "", r.last_changed or "") for r in rawzone.read_state_csv(spark, parts[0]).collect())
        want = sorted((r.entity_id, r.state or "", r.last_changed or "") for r in named.filter(
            (F.col("site_id") == f.site_id) & (F.col("file_name") == f.file_name)).collect())
        assert back == want and len(back) == f.rows


def test_label_circuits_keeps_unlisted_readings(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    labelled = queries.label_circuits(spark, root)
    typed = queries.typed_readings(spark, root)
    circuits = spark.read.parquet(os.path.join(root, "circuits.parquet"))
    matches = typed.join(circuits.select("site_id", "entity_id"), ["site_id", "entity_id"]).count()
    unmatched = typed.join(circuits.select("site_id", "entity_id"), ["site_id", "entity_id"], "left_anti").count()
    assert labelled.count() == matches + unmatched
    assert labelled.filter(F.col("clamp").isNull()).count() == unmatched
