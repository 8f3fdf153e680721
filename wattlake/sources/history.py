"""History replies of the hubs: JSON arrays of arrays of state objects.

Bodies are parsed JVM-side into VARIANT values, which tells a string from
a number, an object from an array, and a truncated body from a whole one,
without a Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.parsing import parse_event_time, parse_json

_FIELDS = ("entity_id", "state", "last_changed")


def _string_field(obj: Column, key: str) -> Column:
    """A key's value when it is a JSON string, else NULL."""
    value = F.try_variant_get(obj, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(obj, f"$.{key}", "string"))


def _is_object(o: Column) -> Column:
    return F.coalesce(F.schema_of_variant(o).startswith("OBJECT"), F.lit(False))


def parsed_body(body: Column) -> Column:
    """The body as an array of arrays of objects; NULL unless it is exactly that shape."""
    v = parse_json(body)
    shape = F.schema_of_variant(v)
    arrays = F.when(shape.startswith("ARRAY<ARRAY<") | (shape == "ARRAY<VOID>"),
                    F.try_variant_get(v, "$", "array<array<variant>>"))
    return F.when(F.forall(F.flatten(arrays), _is_object), arrays)


def flatten_history(replies: DataFrame, body_col: str = "body",
                    keep: tuple[str, ...] = ("request_id", "site_id")) -> DataFrame:
    """One row per state object at the second level of each parseable reply.

    Other keys of the objects are ignored; '[]', '[[]]', NULL and invalid
    bodies give no rows.  ``keep`` columns of the reply are carried along.
    """
    inner = (replies.select(*keep, F.explode(parsed_body(F.col(body_col))).alias("_list"))
             .select(*keep, F.explode("_list").alias("_obj")))
    return inner.select(*keep, *[_string_field(F.col("_obj"), k).alias(k) for k in _FIELDS])


def usable_replies(replies: DataFrame) -> DataFrame:
    """Replies whose body parses as a JSON array of arrays of objects."""
    return replies.filter(parsed_body(F.col("body")).isNotNull())


def history_sensor_day_slices(replies: DataFrame) -> DataFrame:
    """Each requested sensor's states for its UTC day, from the latest usable reply.

    The latest reply per (site, entity, day) is chosen on the small metadata
    columns, so bodies are shuffled once, by request id.
    """
    usable = usable_replies(replies)
    latest = (usable.groupBy("site_id", "entity_id", "start_time")
              .agg(F.max_by("request_id", F.struct("fetched_at", "request_id")).alias("request_id")))
    chosen = replies.join(latest.select("request_id"), "request_id", "left_semi")
    states = flatten_history(
        chosen.withColumnRenamed("entity_id", "asked_entity"),
        keep=("request_id", "site_id", "asked_entity", "start_time", "fetched_at"))
    ts = parse_event_time("last_changed")
    day_end = F.col("start_time") + F.expr("interval 1 day")
    return (states
            .filter((F.col("entity_id") == F.col("asked_entity"))
                    & (ts >= F.col("start_time")) & (ts < day_end))
            .select("site_id", "entity_id", F.to_date("start_time").alias("date"), "state",
                    "last_changed", "request_id", "fetched_at"))
