"""Hub event-bus events and broker messages: freshness, encoding and decoding.

All of these are stateless column expressions and work unchanged on batch
DataFrames and on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.parsing import is_valid_state, parse_event_time, parse_json, parse_state
from wattlake.operators.clean import filter_entities, state_changes

# Publisher settings: events older than delay + interval (whole seconds) are not sent.
MAX_DELAY_SECONDS = 30
SEND_INTERVAL_SECONDS = 5

CHANGE_COLUMNS = ["event_id", "site_id", "time_fired", "sent_at", "entity_id", "state", "last_changed"]


def valid_allowed_changes(events: DataFrame, allow: DataFrame | None) -> DataFrame:
    """State changes of allowed entities whose state is a real value (not a sentinel)."""
    return filter_entities(state_changes(events), allow).filter(is_valid_state("state")).select(*CHANGE_COLUMNS)


def age_micros(sent_at: str = "sent_at", fired: str = "time_fired") -> Column:
    """Total age of an event at sending, in microseconds (negative under clock skew)."""
    return F.unix_micros(F.col(sent_at)) - F.unix_micros(F.col(fired))


def is_stale(max_delay: int = MAX_DELAY_SECONDS, send_interval: int = SEND_INTERVAL_SECONDS) -> Column:
    """True when the whole-second age exceeds ``max_delay + send_interval`` (36 s and over by default)."""
    limit = (max_delay + send_interval + 1) * 1_000_000
    return age_micros() >= F.lit(limit)


def drop_stale(df: DataFrame, max_delay: int = MAX_DELAY_SECONDS,
               send_interval: int = SEND_INTERVAL_SECONDS) -> DataFrame:
    """Keep events sent in time; clock-skewed (negative) ages are kept."""
    return df.filter(~is_stale(max_delay, send_interval))


def stale_drop_counts(changes: DataFrame) -> DataFrame:
    """Checked and stale events per site and UTC sending day."""
    return (changes.groupBy("site_id", F.to_date("sent_at").alias("date"))
            .agg(F.count(F.lit(1)).alias("checked"), F.count_if(is_stale()).alias("stale")))


def encode_events(changes: DataFrame) -> DataFrame:
    """One UTF-8 JSON message per change with exactly entity_id, state and last_changed."""
    payload = F.to_json(F.struct("entity_id", "state", "last_changed"), {"ignoreNullFields": "false"})
    return changes.select("event_id", "site_id", F.encode(payload, "UTF-8").alias("value"))


_STATE_KEY = r'"state"\s*:'
_NUMBER_STATE = _STATE_KEY + r'\s*(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*[,}]'
# Any string but the key "state"; what is left of a message is brackets, numbers and that key.
_OTHER_STRING = r'("state"(?=\s*:))|"(?:[^"\\]|\\.)*+"'


def _top_level(text: Column) -> Column:
    """A JSON object's text without its strings and without the objects and arrays inside it."""
    bare = F.regexp_replace(text, _OTHER_STRING, "$1")
    inner = F.regexp_replace(bare, r"^\s*\{|\}\s*\z", "")
    opened = F.length(inner) - F.length(F.translate(inner, "{[", ""))
    flat = F.aggregate(F.sequence(F.lit(0), opened), inner, lambda t, _: F.regexp_replace(t, r"[{\[][^{}\[\]]*+[}\]]", ""))
    return F.concat(flat, F.lit("}"))


def _state_number(text: Column) -> Column:
    """Literal text of a bare number under the top-level key ``state`` (the last one counts), else NULL."""
    several = F.regexp_count(text, F.lit(_STATE_KEY)) > 1
    found = F.regexp_extract_all(F.when(several, _top_level(text)).otherwise(text), F.lit(_NUMBER_STATE), 1)
    return F.try_element_at(found, F.lit(-1))


def decode_events(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode each broker message into entity, state, change time and instant.

    ``corrupt`` marks NULL, non-UTF-8, non-JSON and non-object messages and
    those without a string ``entity_id``.  A bare numeric state keeps its
    literal text.  Parsing is JVM-side (VARIANT), batch or stream.
    ``keep`` names extra message columns to carry (such as ``value``).
    """
    text = F.col("value").cast("string")
    utf8 = F.coalesce(F.is_valid_utf8(text), F.lit(False))
    v = F.when(utf8, parse_json(text))
    is_obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    ent_type = F.schema_of_variant(F.try_variant_get(v, "$.entity_id", "variant"))
    ok = is_obj & F.coalesce(ent_type == "STRING", F.lit(False))
    st_v = F.try_variant_get(v, "$.state", "variant")
    st_type = F.schema_of_variant(st_v)
    literal = _state_number(text)
    number_text = F.when(literal.try_cast("double") == F.try_variant_get(v, "$.state", "double"),
                         literal).otherwise(F.try_variant_get(v, "$.state", "string"))
    state = (F.when(st_type == "STRING", F.try_variant_get(v, "$.state", "string"))
             .when(st_type.startswith("DECIMAL") | st_type.isin("BIGINT", "INT", "SMALLINT", "TINYINT",
                                                               "DOUBLE", "FLOAT"), number_text))
    lc_type = F.schema_of_variant(F.try_variant_get(v, "$.last_changed", "variant"))
    last_changed = F.when(lc_type == "STRING", F.try_variant_get(v, "$.last_changed", "string"))
    staged = messages.select("message_id", "site_id", "enqueued_at", *keep, ok.alias("_ok"),
                             F.try_variant_get(v, "$.entity_id", "string").alias("_e"),
                             state.alias("_s"), last_changed.alias("_l"))
    return staged.select(
        "message_id", "site_id", "enqueued_at",
        F.when(F.col("_ok"), F.col("_e")).alias("entity_id"),
        F.when(F.col("_ok"), F.col("_s")).alias("state"),
        F.when(F.col("_ok"), F.col("_l")).alias("last_changed"),
        F.when(F.col("_ok"), parse_event_time(F.col("_l"))).alias("ts"),
        (~F.col("_ok")).alias("corrupt"), *keep)


def streamed_readings(decoded: DataFrame) -> DataFrame:
    """Decoded, non-corrupt messages as typed readings (watts parsed from the state)."""
    return (decoded.filter(~F.col("corrupt"))
            .select("site_id", "entity_id", "ts", "state", parse_state("state").alias("watts")))


def send_delay_stats(events: DataFrame) -> DataFrame:
    """Delay from firing to sending per site and UTC firing day, one count per event id."""
    once = events.dropDuplicates(["event_id"])
    delay = age_micros() / F.lit(1_000_000.0)
    return (once.groupBy("site_id", F.to_date("time_fired").alias("date"))
            .agg(F.count(F.lit(1)).alias("events"), F.min(delay).alias("min_delay"),
                 F.avg(delay).alias("mean_delay"), F.max(delay).alias("max_delay"),
                 F.count_if(delay >= 36).alias("stale"), F.count_if(delay < 0).alias("skewed")))


def active_sensor_count(changes: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct entities per site and UTC firing day, with the exact event count.

    A mergeable HLL sketch (about 1.6% error at ``lg_k=12``); small
    cardinalities are kept as an exact list of hash coupons.
    """
    return (changes.groupBy("site_id", F.to_date("time_fired").alias("date"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("entity_id", lg_k)).alias("entities"),
                 F.count(F.lit(1)).alias("events")))
