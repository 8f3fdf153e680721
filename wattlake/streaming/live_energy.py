"""Energy per sensor and local day, kept up to date while events arrive in any order.

An event holds until the sensor's next one, so a late event also shortens the hold before it.
The stream keeps every sensor's events as timelines of one hour: redelivered events fall
together, late ones take their place.  Each trigger writes, for the hours that changed, the
energy between the hour's events and its first and last event.  Readers add the holds from one
hour's last event to the next hour's first.  No task sees more of a sensor than an hour of events
or one small row per hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattlake.functions.parsing import parse_state
from wattlake.functions.timebuckets import day_start_utc, local_date
from wattlake.operators.clean import state_changes
from wattlake.operators.energy import with_energy
from wattlake.operators.intervals import cut_days
from wattlake.operators.joins import with_zone
from wattlake.operators.quality import expected_sensors
from wattlake.streaming.jobs import start_on_trigger
from wattlake.sources.updates import read_current, write_updates

SERIES = ["site_id", "entity_id"]
_HOUR_SCHEMA = ("site_id string, entity_id string, hour timestamp, first_ts timestamp, last_ts timestamp, last_watts double, "
                "days array<struct<date: date, kwh: double, covered_seconds: double>>")


def power_events(bus_events: DataFrame, sites: DataFrame, circuits: DataFrame) -> DataFrame:
    """Events of the listed circuits and meters with their watts (NULL when the state is no number)."""
    rows = state_changes(bus_events).join(expected_sensors(circuits, sites), SERIES, "left_semi")
    return rows.select(*SERIES, "time_fired", "event_id", parse_state("state").alias("watts"))


def hour_timelines(events: DataFrame, lateness: str | None = None) -> DataFrame:
    """The distinct events of each sensor and hour.

    Hours are kept for good unless ``lateness`` says how late events may be at most.
    """
    if lateness:
        events = events.withWatermark("time_fired", lateness)
    return (events.groupBy(*SERIES, F.window("time_fired", "1 hour").alias("_w"))
            .agg(F.collect_set(F.struct("time_fired", "event_id", "watts")).alias("events"))
            .select(*SERIES, F.col("_w.start").alias("hour"), "events"))


def _energy_between(date: Column) -> Column:
    """Energy and coverage of the holds in ``_holds`` that fall on a local day."""
    start, end = day_start_utc(date, "tz"), day_start_utc(F.date_add(date, 1), "tz")

    def add(total: Column, hold: Column) -> Column:
        micros = F.unix_micros(F.least(hold["next_ts"], end)) - F.unix_micros(F.greatest(hold["ts"], start))
        seconds = F.greatest(micros, F.lit(0)) / F.lit(1_000_000.0)
        return F.struct((total["kwh"] + hold["watts"] * seconds / 3_600_000.0).alias("kwh"), (total["covered_seconds"] + seconds).alias("covered_seconds"))

    total = F.aggregate("_holds", F.struct(F.lit(0.0).alias("kwh"), F.lit(0.0).alias("covered_seconds")), add)
    return F.struct(date.alias("date"), total["kwh"].alias("kwh"), total["covered_seconds"].alias("covered_seconds"))


def summarize_hours(timelines: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per sensor and hour: the energy inside it by local day, and its first and last event."""
    holds = F.zip_with("events", F.slice("events", 2, F.size("events")),
                       lambda a, b: F.struct(a["time_fired"].alias("ts"), b["time_fired"].alias("next_ts"), a["watts"].alias("watts")))
    rows = (with_zone(timelines, sites, ["entity_id", "hour"]).withColumn("events", F.array_sort("events"))
            .withColumn("_holds", F.filter(holds, lambda h: h["next_ts"].isNotNull() & h["watts"].isNotNull())))
    day = local_date("hour", "tz")  # an hour touches two local days at most
    return rows.select(*SERIES, "hour", F.col("events")[0]["time_fired"].alias("first_ts"),
                       F.element_at("events", -1)["time_fired"].alias("last_ts"), F.element_at("events", -1)["watts"].alias("last_watts"),
                       F.array(_energy_between(day), _energy_between(F.date_add(day, 1))).alias("days"))


def live_energy_usage(events: DataFrame, sites: DataFrame, updates: str, checkpoint: str, lateness: str | None = None,
                      available_now: bool = False, trigger_seconds: float | None = None) -> StreamingQuery:
    """Keep energy per sensor and local day current; :func:`read_energy_usage` gives the view.

    ``events`` comes from :func:`power_events`.  The result depends neither on the order nor on the
    batches in which events arrive, nor on redeliveries and restarts.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_updates(summarize_hours(batch, sites), batch_id, updates, _HOUR_SCHEMA, [*SERIES, "hour"])

    writer = (hour_timelines(events, lateness).writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return start_on_trigger(writer, trigger_seconds, available_now)


def read_energy_usage(spark: SparkSession, updates: str, sites: DataFrame) -> DataFrame:
    """kWh and covered seconds per sensor and local day, as of the last trigger."""
    hours = read_current(spark, updates, _HOUR_SCHEMA, [*SERIES, "hour"])
    inside = hours.select(*SERIES, F.inline("days"))
    following = F.lead("first_ts").over(Window.partitionBy(*SERIES).orderBy("hour"))  # one row per hour
    across = (hours.select(*SERIES, F.col("last_ts").alias("start_ts"), following.alias("end_ts"), F.col("last_watts").alias("watts"))
              .filter("watts IS NOT NULL AND end_ts > start_ts"))
    bridged = with_energy(cut_days(with_zone(across, sites, ["entity_id", "start_ts"])))
    parts = inside.unionByName(bridged.select(*SERIES, "date", "kwh", F.col("seconds").alias("covered_seconds")))
    return (parts.groupBy(*SERIES, "date").agg(F.sum("kwh").alias("kwh"), F.sum("covered_seconds").alias("covered_seconds"))
            .filter("covered_seconds > 0"))
