"""Sources and sinks: given tables, the raw zone of daily files, history replies, serving tables."""

from wattlake.sources.tables import load_table
from wattlake.sources.rawzone import (
    current_rows,
    land_raw,
    read_date_range,
    read_landed,
    read_sensor_set,
    read_state_csv,
    write_serving_parquet,
)
from wattlake.sources.history import flatten_history, history_sensor_day_slices, usable_replies
from wattlake.sources.export import export_daily_csv, write_daily_csv

__all__ = [
    "load_table", "current_rows", "land_raw", "read_date_range", "read_landed", "read_sensor_set",
    "read_state_csv", "write_serving_parquet", "flatten_history", "history_sensor_day_slices",
    "usable_replies", "export_daily_csv", "write_daily_csv",
]
