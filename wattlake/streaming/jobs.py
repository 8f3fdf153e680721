"""Streaming jobs.

Each job takes a streaming DataFrame and the paths of its sink and
checkpoint, starts a query and returns the ``StreamingQuery``.  Sinks are
exactly-once: file sinks commit through their metadata log, and
``foreachBatch`` sinks overwrite a folder named by the batch id, so a
batch replayed from the checkpoint after a failure replaces its own output.
Deduplication and aggregation state lives in the checkpoint, so a restart
neither loses nor repeats rows.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wattlake.functions.parsing import is_valid_state, parse_state
from wattlake.operators import events
from wattlake.operators.resample import exact_mean
from wattlake.sources.updates import read_current, write_updates

log = logging.getLogger(__name__)


@contextmanager
def state_partitions(spark, n: int | None):
    """Start stream queries with ``n`` shuffle (and state store) partitions.

    A stream pins its partition count in its checkpoint when it first starts
    and runs on a copy of the session, so the caller's setting is restored
    right after the start.
    """
    if not n:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _trigger(writer, trigger_seconds: float | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    if trigger_seconds:
        return writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer


def start_on_trigger(writer, trigger_seconds: float | None, available_now: bool) -> StreamingQuery:
    """Start a query on a timer, as fast as it can, or once over all that is there."""
    return _trigger(writer, trigger_seconds, available_now).start()


def use_rocksdb_state(spark) -> None:
    """Keep large keyed state (dedupe ids, per-sensor state) in RocksDB unless the cluster chose a store."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


# Publisher ---------------------------------------------------------------------

_STALE_SCHEMA = "checked bigint, stale bigint, batch_id bigint"


def read_stale_drops(spark, stale_counts: str) -> DataFrame:
    """Per batch of a publisher: the events checked and the stale ones among them."""
    return spark.read.schema(_STALE_SCHEMA).parquet(stale_counts).select("batch_id", "checked", "stale")


def publish_state_changes(changes: DataFrame, outbox: str, checkpoint: str, trigger_seconds: float = 5,
                          available_now: bool = False,
                          max_delay: int = events.MAX_DELAY_SECONDS,
                          send_interval: int = events.SEND_INTERVAL_SECONDS,
                          sender: Callable[[DataFrame, int], None] | None = None,
                          stale_counts: str | None = None) -> StreamingQuery:
    """Send fresh, valid, allowed state changes as encoded messages on a timer.

    Redelivered events are removed by id; ids are kept for good, so an event that arrives
    late for the first time is checked then.  Stale events are dropped; each batch logs how many and
    stores the count under ``stale_counts`` (by default ``<outbox>_stale``), where
    :func:`read_stale_drops` finds it.  Each batch's messages go to
    ``outbox/batch_id=<n>``; stopping after ``processAllAvailable`` (or an
    ``availableNow`` run) drains what is pending.  ``sender(batch, batch_id)``
    replaces that write (a broker client, say); when it raises, the query
    stops and the batch is sent again from the checkpoint on restart, so it
    must be idempotent per batch id.
    """
    counts_path = stale_counts or outbox.rstrip("/") + "_stale"
    once = changes.dropDuplicates(["event_id"]).withColumn("_stale", events.is_stale(max_delay, send_interval))

    def send(messages: DataFrame, batch_id: int) -> None:
        messages.write.mode("overwrite").parquet(os.path.join(outbox, f"batch_id={batch_id}"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            checked, stale = batch.agg(F.count(F.lit(1)), F.count_if("_stale")).first()
            log.info("publisher batch %s: checked %s, stale dropped %s", batch_id, checked, stale)
            counts = batch.sparkSession.createDataFrame([(checked, stale)], "checked bigint, stale bigint")
            counts.coalesce(1).write.mode("overwrite").parquet(os.path.join(counts_path, f"batch_id={batch_id}"))
            (sender or send)(events.encode_events(batch.filter(~F.col("_stale"))), batch_id)
        finally:
            batch.unpersist()

    writer = once.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger_seconds, available_now).start()


# Raw zone of decoded messages ------------------------------------------------

def stream_to_parquet(messages: DataFrame, zone: str, quarantine: str, checkpoint: str,
                      available_now: bool = False,
                      trigger_seconds: float | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Append decoded messages to ``zone`` partitioned by day, corrupt ones to ``quarantine``.

    Both sinks deduplicate by ``message_id``.  The seen ids are kept for good,
    so a message that comes late is not lost.
    """
    decoded = events.decode_events(messages, keep=("value",))

    def once(df: DataFrame) -> DataFrame:
        return df.dropDuplicates(["message_id"])

    good = (once(decoded.filter(~F.col("corrupt"))).drop("corrupt", "value")
            .withColumn("date", F.to_date("ts")))
    bad = once(decoded.filter(F.col("corrupt"))).select("message_id", "site_id", "enqueued_at", "value")
    q1 = _trigger(good.writeStream.format("parquet").partitionBy("date")
                  .option("checkpointLocation", os.path.join(checkpoint, "zone")), trigger_seconds,
                  available_now).start(zone)
    q2 = _trigger(bad.writeStream.format("parquet")
                  .option("checkpointLocation", os.path.join(checkpoint, "quarantine")), trigger_seconds,
                  available_now).start(quarantine)
    return q1, q2


# One-minute table from the stream -----------------------------------------------

def stream_minute_avg(messages: DataFrame, out: str, checkpoint: str, lateness: str = "36 seconds",
                      available_now: bool = False, trigger_seconds: float | None = None) -> StreamingQuery:
    """Windowed one-minute means of decoded readings, emitted once the watermark closes a minute."""
    decoded = events.decode_events(messages)
    valid = (decoded.filter(~F.col("corrupt") & F.col("ts").isNotNull() & is_valid_state("state"))
             .withColumn("watts", parse_state("state")))
    once = valid.withWatermark("ts", lateness).dropDuplicatesWithinWatermark(["message_id"])
    agg = (once.groupBy("site_id", "entity_id", F.window("ts", "1 minute").alias("_w"))
           .agg(exact_mean("watts", 2).alias("average_state"))
           .select("site_id", "entity_id", F.col("_w.start").alias("window_start"), "average_state"))
    writer = (agg.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger_seconds, available_now).start(out)


# Live latest state ---------------------------------------------------------------

_LATEST_SCHEMA = ("site_id string, entity_id string, time_fired timestamp, state string, last_changed string, "
                  "event_id bigint")


def live_latest_state(changes: DataFrame, updates: str, checkpoint: str, available_now: bool = False,
                      trigger_seconds: float | None = None) -> StreamingQuery:
    """Keep each sensor's newest state (greatest time_fired, then event_id) in update mode.

    Each trigger writes the sensors that changed under ``updates``;
    :func:`read_latest_state` gives the current view.
    """
    latest = (changes.groupBy("site_id", "entity_id")
              .agg(F.max(F.struct("time_fired", "event_id", "state", "last_changed")).alias("_m"))
              .select("site_id", "entity_id", "_m.time_fired", "_m.state", "_m.last_changed", "_m.event_id"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_updates(batch, batch_id, updates, _LATEST_SCHEMA, ["site_id", "entity_id"])

    writer = (latest.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger_seconds, available_now).start()


def read_latest_state(spark, updates: str) -> DataFrame:
    """Each sensor's newest state as of the last trigger."""
    return read_current(spark, updates, _LATEST_SCHEMA, ["site_id", "entity_id"])


# Redelivery removal ----------------------------------------------------------------

def dedupe_events(bus_events: DataFrame, out: str, checkpoint: str,
                  available_now: bool = False, trigger_seconds: float | None = None) -> StreamingQuery:
    """One row per event id; ids are kept for good, so no late event is lost."""
    once = bus_events.dropDuplicates(["event_id"])
    writer = once.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger_seconds, available_now).start(out)


# Silence alerts ------------------------------------------------------------------------

ALERT_SCHEMA = "site_id string, last_seen timestamp, alert_at timestamp, resumed_at timestamp"
_SILENCE_STATE = "last_seen timestamp, raised boolean"


def _silence_tracker(silence_seconds: int):
    limit = pd.Timedelta(seconds=silence_seconds)

    def track(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        site = key[0]
        if state.hasTimedOut:
            last_seen, _ = state.get
            state.update((last_seen, True))
            last_seen = pd.Timestamp(last_seen)
            yield pd.DataFrame({"site_id": [site], "last_seen": [last_seen],
                                "alert_at": [last_seen + limit], "resumed_at": [pd.NaT]})
            return
        times = [b["time_fired"].dropna() for b in batches]
        seen = pd.Series(pd.concat(times).unique() if times else [], dtype="datetime64[ns]").sort_values()
        last = pd.Timestamp(state.get[0]) if state.exists else None
        if last is not None:
            seen = seen[seen > last]
        rows = []
        prev = last
        for t in seen:
            if prev is not None and t - prev > limit:
                rows.append((site, prev, prev + limit, t))
            prev = t
        if prev is None:
            return
        state.update((prev.to_pydatetime(), False))
        # A site's backlog may lie behind the watermark; its timeout is then due at once.
        due = int((prev + limit).timestamp() * 1000) + 1
        state.setTimeoutTimestamp(max(due, state.getCurrentWatermarkMs() + 1))
        if rows:
            yield pd.DataFrame(rows, columns=["site_id", "last_seen", "alert_at", "resumed_at"])

    return track


def _outer_times(silence_seconds: int):
    """Keep the first and last time per site and stretch of ``silence_seconds``; no silence fits inside one."""
    def thin(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            stretch = batch["time_fired"].astype("datetime64[us]").astype("int64") // (silence_seconds * 1_000_000)
            rows = batch.assign(stretch=stretch, first=batch["time_fired"]).rename(columns={"time_fired": "last"})
            rows = rows if held is None else pd.concat([held, rows])
            held = rows.groupby(["site_id", "stretch"], as_index=False, dropna=False).agg({"first": "min", "last": "max", "sent_at": "max"})
        if held is not None:
            for edge in ("first", "last"):
                yield held[["site_id", edge, "sent_at"]].rename(columns={edge: "time_fired"})

    return thin


def stream_outage_alerts(changes: DataFrame, alerts: str, raised: str, checkpoint: str,
                         silence_seconds: int = 900, lateness: str = "1 hour", available_now: bool = False,
                         trigger_seconds: float | None = None) -> StreamingQuery:
    """Per-site keyed state that raises an alert when a feed is silent for ``silence_seconds``.

    State per site is its last event time.  The watermark follows ``sent_at``, in
    whose order events arrive, so the backlog of a site that was cut off still counts.  An event-time timeout at
    ``last_seen + silence`` raises an open alert (to ``raised``); the next
    event closes it, and the closed silence (with ``resumed_at``) goes to
    ``alerts``.  Silences still open when the stream ends stay in state.

    Before the shuffle every task cuts its events down to the first and last time per site
    and quarter hour (or ``silence_seconds``), so a large site's group stays small.
    """
    thinned = changes.select("site_id", "time_fired", "sent_at").mapInPandas(
        _outer_times(silence_seconds), "site_id string, time_fired timestamp, sent_at timestamp")
    times = thinned.withWatermark("sent_at", lateness)
    out = times.groupBy("site_id").applyInPandasWithState(
        _silence_tracker(silence_seconds), ALERT_SCHEMA, _SILENCE_STATE, "append",
        GroupStateTimeout.EventTimeTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.filter(F.col("resumed_at").isNotNull()).write.mode("overwrite").parquet(
            os.path.join(alerts, f"batch_id={batch_id}"))
        batch.filter(F.col("resumed_at").isNull()).write.mode("overwrite").parquet(
            os.path.join(raised, f"batch_id={batch_id}"))
        batch.unpersist()

    writer = out.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger_seconds, available_now).start()
