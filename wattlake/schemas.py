"""Explicit schemas for every table and stream the jobs read or write."""

from __future__ import annotations

from pyspark.sql import types as T

# Three text columns of an exported history file, in header order.
STATE_CSV = T.StructType([
    T.StructField("entity_id", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("last_changed", T.StringType()),
])

READINGS_RAW = T.StructType([
    T.StructField("site_id", T.StringType()),
    T.StructField("entity_id", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("last_changed", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

NEW_STATE = T.StructType([
    T.StructField("entity_id", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("last_changed", T.StringType()),
])

BUS_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("site_id", T.StringType()),
    T.StructField("time_fired", T.TimestampType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("new_state", NEW_STATE),
])

WIRE_MESSAGES = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("site_id", T.StringType()),
    T.StructField("enqueued_at", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

HISTORY_RESPONSES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("site_id", T.StringType()),
    T.StructField("entity_id", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

SITES = T.StructType([
    T.StructField("site_id", T.StringType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("tz", T.StringType()),
    T.StructField("meter_entity_id", T.StringType()),
    T.StructField("meter_poll_seconds", T.IntegerType()),
])

CIRCUITS = T.StructType([
    T.StructField("site_id", T.StringType()),
    T.StructField("clamp", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("entity_id", T.StringType()),
    T.StructField("appliance", T.StringType()),
])

OUTAGES = T.StructType([
    T.StructField("site_id", T.StringType()),
    T.StructField("start_ts", T.TimestampType()),
    T.StructField("end_ts", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])

STREAM_FILTERS = T.StructType([
    T.StructField("site_id", T.StringType()),
    T.StructField("entity_id", T.StringType()),
])

WEATHER = T.StructType([
    T.StructField("site_id", T.StringType()),
    T.StructField("hour", T.TimestampType()),
    T.StructField("temp_c", T.DoubleType()),
])

TARIFFS = T.StructType([
    T.StructField("site_id", T.StringType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("price_per_kwh", T.DoubleType()),
])

TABLES = {
    "readings_raw": READINGS_RAW,
    "bus_events": BUS_EVENTS,
    "wire_messages": WIRE_MESSAGES,
    "history_responses": HISTORY_RESPONSES,
    "sites": SITES,
    "circuits": CIRCUITS,
    "outages": OUTAGES,
    "stream_filters": STREAM_FILTERS,
    "weather": WEATHER,
    "tariffs": TARIFFS,
}

# Columns of a typed reading, the common shape of batch and stream paths.
TYPED_COLUMNS = ["site_id", "entity_id", "source", "file_name", "ts", "state", "watts", "source_date"]
