"""Column expressions: parsing text, bucketing time, naming sensors and files."""

from wattlake.functions.names import file_keys, file_name_for, sensor_short_name
from wattlake.functions.parsing import (
    SENTINELS,
    is_sentinel,
    is_valid_state,
    parse_event_time,
    parse_state,
    source_date,
    state_kind,
)
from wattlake.functions.timebuckets import (
    bucket_date,
    date_spine,
    day_start_utc,
    floor_time,
    local_date,
    nearest_time,
    seconds_between,
)

__all__ = [
    "SENTINELS", "is_sentinel", "is_valid_state", "parse_event_time", "parse_state",
    "source_date", "state_kind", "bucket_date", "date_spine", "day_start_utc", "floor_time",
    "local_date", "nearest_time", "seconds_between", "file_keys", "file_name_for",
    "sensor_short_name",
]
