"""Sensor short names and raw-zone file names.

A meter file is ``<yyyy-MM-dd>_sensor.<name>.csv``; a circuit file is
``<yyyy-MM-dd>_<name>.csv``; a single-day notebook file is
``<name>-<yyyy-MM-dd>.csv``.  ``<name>`` is the entity id without its
leading ``sensor.``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_METER = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})_sensor\.(.+)\.csv\z"
_CIRCUIT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})_(.+)\.csv\z"
_SINGLE_DAY = r"^(.+)-([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sensor_short_name(c: Column | str) -> Column:
    """Drop a leading literal 'sensor.' and every '_power_minute_average'."""
    no_prefix = F.regexp_replace(_col(c), r"^sensor\.", "")
    return F.replace(no_prefix, F.lit("_power_minute_average"), F.lit(""))


def _strict_date(text: Column) -> Column:
    # try_to_date rejects impossible days such as 2024-02-30.
    return F.try_to_date(text, "yyyy-MM-dd")


def file_keys(c: Column | str) -> Column:
    """Struct ``(date, entity_id, layout)`` of a raw file name; all NULL when unknown."""
    name = _col(c)
    meter = name.rlike(_METER)
    circuit = name.rlike(_CIRCUIT) & ~F.regexp_extract(name, _CIRCUIT, 2).startswith("sensor.")
    single = name.rlike(_SINGLE_DAY)
    day_text = (F.when(meter, F.regexp_extract(name, _METER, 1))
                .when(circuit, F.regexp_extract(name, _CIRCUIT, 1))
                .when(single, F.regexp_extract(name, _SINGLE_DAY, 2)))
    short = (F.when(meter, F.regexp_extract(name, _METER, 2))
             .when(circuit, F.regexp_extract(name, _CIRCUIT, 2))
             .when(single, F.regexp_extract(name, _SINGLE_DAY, 1)))
    layout = (F.when(meter, F.lit("meter")).when(circuit, F.lit("circuit"))
              .when(single, F.lit("single_day")))
    day = _strict_date(day_text)
    ok = day.isNotNull()
    return F.struct(
        F.when(ok, day).alias("date"),
        F.when(ok, F.concat(F.lit("sensor."), short)).alias("entity_id"),
        F.when(ok, layout).alias("layout"),
    )


def file_day(c: Column | str) -> Column:
    """The date that starts a raw file name, NULL when it is not a valid day."""
    return _strict_date(F.substring(_col(c), 1, 10))


def file_name_for(date: Column | str, entity_id: Column | str, layout: Column | str) -> Column:
    """Inverse of :func:`file_keys`."""
    d = F.date_format(_col(date), "yyyy-MM-dd")
    short = F.regexp_replace(_col(entity_id), r"^sensor\.", "")
    lay = _col(layout)
    return (F.when(lay == "meter", F.concat(d, F.lit("_sensor."), short, F.lit(".csv")))
            .when(lay == "circuit", F.concat(d, F.lit("_"), short, F.lit(".csv")))
            .when(lay == "single_day", F.concat(short, F.lit("-"), d, F.lit(".csv"))))
