"""Parsing of the text fields that hubs export: states and change times.

Everything stays JVM-side: a regular expression gates each cast, so text
that Spark's casts would accept but the export format does not (``NaN``,
``inf``, ``1d``, padded numbers, non-ASCII digits) becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# States that mean "no reading": the hub's unknown and unavailable markers and empty text.
SENTINELS = ("", "unknown", "unavailable")

# A plain decimal number: optional minus, ASCII digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# ISO 8601 instant: date, 'T', time, 1 to 6 fraction digits, then 'Z' or a +HH:MM offset.
INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_state(c: Column | str) -> Column:
    """State text as watts (double) when it is a plain number, else NULL."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def parse_event_time(c: Column | str) -> Column:
    """ISO 8601 change time as a UTC timestamp; other text, empty or NULL gives NULL."""
    c = _col(c)
    return F.when(c.rlike(INSTANT_PATTERN), c.try_cast("timestamp"))


def parse_json(c: Column | str) -> Column:
    """JSON text as VARIANT; NULL unless the whole text is one JSON value (nothing may follow it)."""
    c = _col(c)
    whole = (F.try_parse_json(F.concat(F.lit("["), c, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"v":'), c, F.lit("}"))).isNotNull())
    return F.when(whole, F.try_parse_json(c))


def source_date(c: Column | str) -> Column:
    """First ten characters of the raw change time, NULL when shorter."""
    c = _col(c)
    return F.when(F.length(c) >= 10, F.substring(c, 1, 10))


def is_sentinel(c: Column | str) -> Column:
    """True for NULL, empty, 'unknown' and 'unavailable' (exact, case-sensitive)."""
    c = _col(c)
    return c.isNull() | c.isin(*SENTINELS)


def is_valid_state(c: Column | str) -> Column:
    """Negation of :func:`is_sentinel`, never NULL."""
    return ~is_sentinel(c)


def state_kind(state: Column | str, watts: Column | str) -> Column:
    """Classify a state as 'sentinel', 'number' or 'junk'."""
    return (F.when(is_sentinel(state), F.lit("sentinel"))
            .when(_col(watts).isNotNull(), F.lit("number"))
            .otherwise(F.lit("junk")))
