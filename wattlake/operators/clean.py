"""Typing, projecting and filtering readings and state changes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.functions.parsing import is_valid_state, parse_event_time, parse_state, source_date


def typed_readings(current: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Give raw rows a UTC instant ``ts`` and numeric ``watts``; the text is kept.

    ``keep`` names further raw columns to carry (such as ``landed_at``).
    """
    return current.select(
        "site_id", "entity_id", "source", "file_name",
        parse_event_time("last_changed").alias("ts"),
        "state",
        parse_state("state").alias("watts"),
        source_date("last_changed").alias("source_date"),
        *keep,
    )


def project_readings(df: DataFrame, keys: Iterable[str] = ("site_id", "entity_id"),
                     time_col: str = "last_changed", state_col: str = "state",
                     on_missing: str = "raise") -> DataFrame | None:
    """Check for the time and state columns, then select keys, ``ts``, ``state`` and ``watts``.

    A frame lacking either column raises ``ValueError`` (or, with
    ``on_missing="skip"``, gives ``None`` so a caller can report and skip it).
    """
    missing = [c for c in (time_col, state_col) if c not in df.columns]
    if missing:
        if on_missing == "skip":
            return None
        raise ValueError(f"input lacks required column(s) {missing}; found {df.columns}")
    return df.select(*keys, parse_event_time(time_col).alias("ts"), F.col(state_col).alias("state"),
                     parse_state(state_col).alias("watts"))


def drop_invalid_states(df: DataFrame, state_col: str = "state") -> DataFrame:
    """Drop rows whose state is NULL, '', 'unknown' or 'unavailable'; other text passes."""
    return df.filter(is_valid_state(state_col))


def filter_time_range(df: DataFrame, start_day: str, end_day: str, col: str = "window_start") -> DataFrame:
    """Keep rows from 00:00:00 UTC on ``start_day`` through the end of ``end_day``."""
    start = F.to_timestamp(F.lit(str(start_day)))
    end = F.to_timestamp(F.lit(str(end_day))) + F.expr("interval 1 day")
    return df.filter((F.col(col) >= start) & (F.col(col) < end))


def within_days(df: DataFrame, start: str | None, end: str | None, col: str = "date") -> DataFrame:
    """Keep rows whose day lies in an inclusive range; a bound that is None is open."""
    if start:
        df = df.filter(F.col(col) >= F.lit(str(start)).cast("date"))
    return df.filter(F.col(col) <= F.lit(str(end)).cast("date")) if end else df


def around_days(df: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Keep the readings that the figures of local days ``start`` to ``end`` depend on.

    These are the readings of the range, widened by a day on both sides for time zones,
    and of each series the last instant before and the first one after.  The table of
    these instants has one row per series.
    """
    first = F.lit(str(start or "0001-01-02")).cast("timestamp") - F.expr("interval 1 day")
    last = F.lit(str(end or "9999-12-29")).cast("timestamp") + F.expr("interval 2 days")
    ts = F.col("ts")
    edges = df.groupBy("site_id", "entity_id").agg(F.max(F.when(ts < first, ts)).alias("_from"), F.min(F.when(ts > last, ts)).alias("_to"))
    return (df.join(edges, ["site_id", "entity_id"])
            .filter(ts.between(F.coalesce("_from", first), F.coalesce("_to", last))).select(df.columns))


def state_changes(events: DataFrame) -> DataFrame:
    """Bus events that carry a new state, with its fields unwrapped into columns."""
    return (events.filter(F.col("new_state").isNotNull())
            .select("event_id", "site_id", "time_fired", "sent_at",
                    F.col("new_state.entity_id").alias("entity_id"),
                    F.col("new_state.state").alias("state"),
                    F.col("new_state.last_changed").alias("last_changed")))


def filter_entities(df: DataFrame, allow: DataFrame | None) -> DataFrame:
    """Keep rows of allow-listed entities; a site with no allow-list keeps everything.

    ``allow`` holds (site_id, entity_id).  Two left joins against its
    distinct sites and pairs (small, broadcast by adaptive execution when
    their measured size allows) work for batch and stream inputs alike.
    """
    if allow is None:
        return df
    listed = allow.select("site_id").distinct().withColumn("_listed", F.lit(True))
    pairs = allow.select("site_id", "entity_id").distinct().withColumn("_allowed", F.lit(True))
    return (df.join(listed, "site_id", "left")
            .join(pairs, ["site_id", "entity_id"], "left")
            .filter(F.col("_listed").isNull() | F.col("_allowed").isNotNull())
            .drop("_listed", "_allowed"))
