"""Streaming plans over a folder of tables.

Each function reads a table as a stream (one micro-batch per file, or
``maxFilesPerTrigger`` files), runs the streaming job to the end of the
available input (``availableNow``) with a checkpoint under the shared work
folder, and returns what the sink holds.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wattlake.config import prepare_session, work_path
from wattlake.operators import energy, events
from wattlake.plans.inputs import Inputs
from wattlake.schemas import BUS_EVENTS, WIRE_MESSAGES
from wattlake.sources.tables import is_folder, load_table, table_path
from wattlake.streaming import jobs, left_on, live_energy
from wattlake.streaming.sources import read_stream


def _stream(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    if is_folder(spark, table_path(root, name)):
        return read_stream(spark, table_path(root, name), schema)
    return read_stream(spark, root, schema, glob=f"{name}.parquet")  # Spark streams folders, not single files


def _changes_stream(spark: SparkSession, root: str) -> DataFrame:
    return events.valid_allowed_changes(_stream(spark, root, "bus_events", BUS_EVENTS),
                                        load_table(spark, root, "stream_filters"))


def _run(*queries) -> None:
    for q in queries:
        q.awaitTermination()


def _parallelism(spark: SparkSession) -> int:
    """State partitions for stateful streams: one per core of the cluster."""
    return spark.sparkContext.defaultParallelism


def stream_state_changes(spark: SparkSession, root: str) -> DataFrame:
    """Stream bus events, keep valid allowed state changes, and return what the sink holds."""
    prepare_session(spark)
    base = work_path(spark, "stream_state_changes")
    out, chk = os.path.join(base, "out"), os.path.join(base, "checkpoint")
    q = (_changes_stream(spark, root).writeStream.format("parquet")
         .option("checkpointLocation", chk).trigger(availableNow=True).start(out))
    _run(q)
    return spark.read.schema(_changes_schema()).parquet(out).select(*events.CHANGE_COLUMNS)


def _changes_schema() -> str:
    return ("event_id bigint, site_id string, time_fired timestamp, sent_at timestamp, entity_id string, "
            "state string, last_changed string")


def publish_state_changes(spark: SparkSession, root: str) -> DataFrame:
    """Run the publisher to the end of the stream and return the messages it sent."""
    prepare_session(spark)
    jobs.use_rocksdb_state(spark)
    base = work_path(spark, "publisher")
    outbox = os.path.join(base, "outbox")
    with jobs.state_partitions(spark, _parallelism(spark)):
        q = jobs.publish_state_changes(_changes_stream(spark, root), outbox, os.path.join(base, "checkpoint"),
                                       available_now=True)
    _run(q)
    return spark.read.schema("event_id bigint, site_id string, value binary, batch_id bigint") \
        .parquet(outbox).select("event_id", "site_id", "value")


def publish_stream_trigger(spark: SparkSession, root: str) -> DataFrame:
    """Run the publisher on its 5-second timer, drain it, and list what each batch sent."""
    prepare_session(spark)
    jobs.use_rocksdb_state(spark)
    base = work_path(spark, "publisher_timer")
    outbox = os.path.join(base, "outbox")
    with jobs.state_partitions(spark, _parallelism(spark)):
        q = jobs.publish_state_changes(_changes_stream(spark, root), outbox, os.path.join(base, "checkpoint"),
                                       trigger_seconds=5)
    q.processAllAvailable()
    q.stop()
    return spark.read.schema("event_id bigint, site_id string, value binary, batch_id bigint").parquet(outbox)


def stream_to_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Land decoded broker messages exactly once by day and return the raw zone."""
    prepare_session(spark)
    jobs.use_rocksdb_state(spark)
    base = work_path(spark, "stream_to_parquet")
    zone, quarantine = os.path.join(base, "zone"), os.path.join(base, "quarantine")
    with jobs.state_partitions(spark, _parallelism(spark)):
        queries = jobs.stream_to_parquet(_stream(spark, root, "wire_messages", WIRE_MESSAGES), zone, quarantine,
                                         os.path.join(base, "checkpoint"), available_now=True)
    _run(*queries)
    return spark.read.schema(
        "message_id bigint, site_id string, enqueued_at timestamp, entity_id string, state string, "
        "last_changed string, ts timestamp, date date").parquet(zone)


def stream_minute_avg(spark: SparkSession, root: str) -> DataFrame:
    """Build one-minute means from the message stream and return the closed windows."""
    prepare_session(spark)
    jobs.use_rocksdb_state(spark)
    base = work_path(spark, "stream_minute_avg")
    out = os.path.join(base, "out")
    with jobs.state_partitions(spark, _parallelism(spark)):
        q = jobs.stream_minute_avg(_stream(spark, root, "wire_messages", WIRE_MESSAGES), out,
                                   os.path.join(base, "checkpoint"), available_now=True)
    _run(q)
    return spark.read.schema("site_id string, entity_id string, window_start timestamp, average_state double") \
        .parquet(out)


def live_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """Keep each sensor's newest state from the event stream and return the current view."""
    prepare_session(spark)
    jobs.use_rocksdb_state(spark)
    base = work_path(spark, "live_latest_state")
    updates = os.path.join(base, "updates")
    with jobs.state_partitions(spark, _parallelism(spark)):
        q = jobs.live_latest_state(_changes_stream(spark, root), updates, os.path.join(base, "checkpoint"),
                                   available_now=True)
    _run(q)
    return jobs.read_latest_state(spark, updates)


def live_energy_usage(spark: SparkSession, root: str) -> DataFrame:
    """Keep every power sensor's energy per local day current from the event stream; return the view."""
    prepare_session(spark)
    jobs.use_rocksdb_state(spark)
    base = work_path(spark, "live_energy")
    updates, sites = os.path.join(base, "updates"), load_table(spark, root, "sites")
    events_ = live_energy.power_events(_stream(spark, root, "bus_events", BUS_EVENTS), sites, load_table(spark, root, "circuits"))
    with jobs.state_partitions(spark, _parallelism(spark)):
        q = live_energy.live_energy_usage(events_, sites, updates, os.path.join(base, "checkpoint"), available_now=True)
    _run(q)
    return live_energy.read_energy_usage(spark, updates, sites)


def appliance_left_on_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alert on runs longer than 95 % of the appliance's earlier ones, from the event stream; return the alerts."""
    jobs.use_rocksdb_state(prepare_session(spark))
    base = work_path(spark, "left_on")
    alerts = os.path.join(base, "alerts")
    limits = left_on.run_limits(energy.run_cycles(Inputs(spark, root).typed("circuits"))).checkpoint()
    watched = left_on.watched_events(_stream(spark, root, "bus_events", BUS_EVENTS), load_table(spark, root, "stream_filters"), limits)
    with jobs.state_partitions(spark, _parallelism(spark)):
        q = left_on.appliance_left_on_alerts(watched, alerts, os.path.join(base, "checkpoint"), available_now=True)
    _run(q)
    return spark.read.schema(left_on.ALERT_SCHEMA).parquet(alerts)


def dedupe_redelivered_events(spark: SparkSession, root: str) -> DataFrame:
    """Remove redelivered bus events from the stream and return one row per event."""
    prepare_session(spark)
    jobs.use_rocksdb_state(spark)
    base = work_path(spark, "dedupe_events")
    out = os.path.join(base, "out")
    with jobs.state_partitions(spark, _parallelism(spark)):
        q = jobs.dedupe_events(_stream(spark, root, "bus_events", BUS_EVENTS), out,
                               os.path.join(base, "checkpoint"), available_now=True)
    _run(q)
    return spark.read.schema(BUS_EVENTS).parquet(out)


def stream_outage_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Track per-site silences on the event stream and return the closed alerts."""
    prepare_session(spark)
    jobs.use_rocksdb_state(spark)
    base = work_path(spark, "outage_alerts")
    alerts = os.path.join(base, "alerts")
    with jobs.state_partitions(spark, _parallelism(spark)):
        q = jobs.stream_outage_alerts(_changes_stream(spark, root), alerts, os.path.join(base, "raised"),
                                      os.path.join(base, "checkpoint"), available_now=True)
    _run(q)
    return spark.read.schema(jobs.ALERT_SCHEMA + ", batch_id bigint").parquet(alerts) \
        .select("site_id", "last_seen", "alert_at", "resumed_at")
