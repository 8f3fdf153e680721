"""Small builders for hand-written inputs."""

from __future__ import annotations

import datetime as dt
import math

from wattlake.operators.clean import typed_readings

RAW_SCHEMA = ("site_id string, entity_id string, state string, last_changed string, file_name string, "
              "source string, landed_at timestamp")
LANDED = dt.datetime(2024, 12, 1, 0, 0, 0)


def utc(text: str) -> dt.datetime:
    """A naive datetime read as UTC (the session zone of the tests)."""
    return dt.datetime.fromisoformat(text)


def raw_rows(spark, rows, site="s1", entity="sensor.x_power_minute_average", source="circuits"):
    """Raw readings from (state, last_changed) pairs, one landing."""
    data = [(site, entity, st, lc, f"{(lc or '2024-01-01')[:10]}_x_power_minute_average.csv", source, LANDED)
            for st, lc in rows]
    return spark.createDataFrame(data, RAW_SCHEMA)


def typed(spark, rows, **kw):
    return typed_readings(raw_rows(spark, rows, **kw))


def approx(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
