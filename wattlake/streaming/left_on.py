"""Alerts for appliances that run longer than they nearly ever do, raised while they still run."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wattlake.functions.parsing import parse_state
from wattlake.functions.timebuckets import seconds_between
from wattlake.operators.events import valid_allowed_changes
from wattlake.streaming.jobs import start_on_trigger

SERIES = ["site_id", "entity_id"]
ALERT_SCHEMA = "site_id string, entity_id string, run_start timestamp, limit_seconds double, alert_at timestamp"
_STATE = "run_start timestamp, alerted boolean, last_ts timestamp, last_id bigint, limit_seconds double"


def run_limits(runs: DataFrame, share: int = 95) -> DataFrame:
    """Per sensor the least duration that ``share`` percent of its ended runs do not exceed."""
    lengths = (runs.filter(F.col("run_end").isNotNull())
               .groupBy(*SERIES, seconds_between("run_start", "run_end").alias("limit_seconds")).agg(F.count(F.lit(1)).alias("_n")))
    up_to = F.sum("_n").over(Window.partitionBy(*SERIES).orderBy("limit_seconds"))
    total = F.sum("_n").over(Window.partitionBy(*SERIES))
    return (lengths.select(*SERIES, "limit_seconds", (100 * up_to >= share * total).alias("_enough")).filter("_enough")
            .groupBy(*SERIES).agg(F.min("limit_seconds").alias("limit_seconds")))


def watched_events(bus_events: DataFrame, allow: DataFrame | None, limits: DataFrame, lateness: str = "0 seconds") -> DataFrame:
    """Valid allowed changes of the sensors with a limit.

    The clock of the alerts follows the newest event of all, ``lateness`` behind it; events
    that come later than that are left out.
    """
    clocked = bus_events.withWatermark("time_fired", lateness)
    # Tied to the event time, filters on the state stay above the clock, which so sees every event.
    clocked = clocked.withColumn("new_state", F.when(F.col("time_fired").isNotNull(), F.col("new_state")))
    return (valid_allowed_changes(clocked, allow).join(limits, SERIES)
            .select(*SERIES, F.col("time_fired").alias("ts"), "event_id", F.coalesce(parse_state("state") > 0, F.lit(False)).alias("is_on"), "limit_seconds"))


def _follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    start, alerted, last, last_id, limit = state.get if state.exists else (None, False, None, None, None)
    alerts = []
    if state.hasTimedOut:
        alerts.append(start)
        alerted = True
    else:
        events = pd.concat(list(batches)).drop_duplicates("event_id").sort_values(["ts", "event_id"])
        limit = float(events["limit_seconds"].iloc[0])
        if last is not None:
            events = events[(events["ts"] > last) | ((events["ts"] == last) & (events["event_id"] > last_id))]
        if events.empty:
            return
        turns = events[events["is_on"] != events["is_on"].shift(fill_value=start is not None)]
        for ts, is_on in zip(turns["ts"], turns["is_on"]):
            if is_on:
                start, alerted = ts, False
            else:
                if not alerted and (ts - pd.Timestamp(start)).total_seconds() > limit:
                    alerts.append(start)
                start = None
        last, last_id = events["ts"].iloc[-1].to_pydatetime(), int(events["event_id"].iloc[-1])
    start = None if start is None else pd.Timestamp(start).to_pydatetime()
    state.update((start, alerted, last, last_id, limit))
    if start is not None and not alerted:
        due = int((pd.Timestamp(start).tz_localize("UTC").timestamp() + limit) * 1000)
        state.setTimeoutTimestamp(max(due, state.getCurrentWatermarkMs() + 1))
    if alerts:
        starts = pd.to_datetime(pd.Series(alerts))
        yield pd.DataFrame({"site_id": key[0], "entity_id": key[1], "run_start": starts, "limit_seconds": limit,
                            "alert_at": starts + pd.Timedelta(microseconds=round(limit * 1e6))})


def appliance_left_on_alerts(watched: DataFrame, alerts: str, checkpoint: str, available_now: bool = False,
                             trigger_seconds: float | None = None) -> StreamingQuery:
    """Follow each sensor's run under way and append an alert once it exceeds the sensor's limit.

    ``watched`` comes from :func:`watched_events`.  The alert comes when the clock of the stream passes the
    limit, without waiting for the sensor's next event.  State is one small row per sensor;
    events older than the newest one seen of their sensor are left out.
    """
    out = watched.groupBy(*SERIES).applyInPandasWithState(_follow, ALERT_SCHEMA, _STATE, "append", GroupStateTimeout.EventTimeTimeout)
    return start_on_trigger(out.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", alerts),
                            trigger_seconds, available_now)
