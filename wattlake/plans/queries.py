"""Batch query plans over the given tables.

Every function takes ``(spark, root)``, where ``root`` is a folder holding
the telemetry tables as Parquet, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.names import file_keys, sensor_short_name
from wattlake.functions.parsing import is_valid_state
from wattlake.operators import (clean, costs, energy, events, joins, merge, quality, reports,
                                resample, weather)
from wattlake.plans.inputs import Inputs
from wattlake.sources import history

# Default parameters of the reports.
HISTORY_FIRST_DAY, HISTORY_LAST_DAY = "2024-10-01", "2024-11-30"
GAP_THRESHOLD_SECONDS = 900.0
STEP_THRESHOLD_WATTS = 500.0

TYPED = ["site_id", "entity_id", "source", "file_name", "ts", "state", "watts", "source_date"]
ROLLUP = ["site_id", "entity_id", "window_start", "average_state", "date"]


# Typing and cleaning -------------------------------------------------------

def typed_readings(spark: SparkSession, root: str) -> DataFrame:
    """Current raw readings with a parsed UTC instant and numeric watts; the text is kept."""
    return Inputs(spark, root).typed().select(*TYPED)


def state_value_parsing(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct state text of the raw table with its watts, class and row count."""
    return quality.state_value_parsing(Inputs(spark, root).table("readings_raw"))


def drop_invalid_states(spark: SparkSession, root: str) -> DataFrame:
    """Current raw readings without sentinel states (NULL, '', 'unknown', 'unavailable')."""
    return clean.drop_invalid_states(Inputs(spark, root).current()).select(*quality.RAW_COLUMNS)


def unwrap_state_changes(spark: SparkSession, root: str) -> DataFrame:
    """Bus events that carry a new state, its fields unwrapped into columns."""
    return clean.state_changes(Inputs(spark, root).table("bus_events"))


def filter_allowed_entities(spark: SparkSession, root: str) -> DataFrame:
    """State changes of entities on their site's allow-list (sites without a list keep all)."""
    inp = Inputs(spark, root)
    return clean.filter_entities(clean.state_changes(inp.table("bus_events")),
                                 inp.table("stream_filters")).select(*events.CHANGE_COLUMNS)


def sensor_short_names(spark: SparkSession, root: str) -> DataFrame:
    """Each sensor entity id with the short name used in file names and charts."""
    inp = Inputs(spark, root)
    ids = (inp.table("circuits").select("entity_id")
           .unionByName(inp.table("readings_raw").select("entity_id"))
           .filter(F.col("entity_id").isNotNull()).distinct())
    return ids.select("entity_id", sensor_short_name("entity_id").alias("short_name"))


def file_name_keys(spark: SparkSession, root: str) -> DataFrame:
    """Each raw file name with its day, entity and naming layout."""
    names = Inputs(spark, root).table("readings_raw").select("file_name").distinct()
    return names.select("file_name", file_keys("file_name").alias("k")).select("file_name", "k.*")


def readings_in_date_range(spark: SparkSession, root: str, start: str = "2024-11-01",
                           end: str = "2024-11-07") -> DataFrame:
    """Current readings whose file day lies in a range of days; absent days are skipped."""
    rows = Inputs(spark, root).current_keyed()
    return rows.filter(F.col("date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))


def readings_for_sensors(spark: SparkSession, root: str,
                         appliances: tuple[str, ...] = ("dryer", "water_heater")) -> DataFrame:
    """Typed readings of the circuits of chosen appliances over the whole history."""
    inp = Inputs(spark, root)
    wanted = inp.table("circuits").filter(F.col("appliance").isin(*appliances)).select("site_id", "entity_id")
    return inp.typed().join(wanted.distinct(), ["site_id", "entity_id"], "left_semi").select(*TYPED)


def label_circuits(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings with clamp, label and appliance of their circuit; unlisted ones keep NULLs."""
    inp = Inputs(spark, root)
    return joins.label_circuits(inp.typed(), inp.table("circuits")).select(
        *TYPED, "clamp", "label", "appliance")


def union_readings(spark: SparkSession, root: str) -> DataFrame:
    """Exported and streamed readings stacked by name, duplicates kept, origin marked."""
    inp = Inputs(spark, root)
    return merge.union_readings(inp.typed(), events.streamed_readings(inp.decoded()))


def stream_batch_diff(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and day, the instants each path saw and the ones only one path saw."""
    inp = Inputs(spark, root)
    return merge.stream_batch_diff(inp.typed(), events.streamed_readings(inp.decoded()))


# Rollups -------------------------------------------------------------------

def meter_minute_avg(spark: SparkSession, root: str) -> DataFrame:
    """Mean meter demand per series and floored minute, rounded exactly, with the UTC date."""
    return Inputs(spark, root).meter_rollup().select(*ROLLUP)


def meter_second_avg(spark: SparkSession, root: str) -> DataFrame:
    """Mean meter demand per series and floored second, rounded exactly."""
    return Inputs(spark, root).rollup("meter", 1).select(*ROLLUP)


def meter_quarter_hour_avg(spark: SparkSession, root: str) -> DataFrame:
    """Mean meter demand per series and nearest quarter hour, rounded exactly."""
    return Inputs(spark, root).rollup("meter", 900, "nearest").select(*ROLLUP)


def meter_hour_avg(spark: SparkSession, root: str) -> DataFrame:
    """Mean meter demand per series and nearest hour, rounded exactly."""
    return Inputs(spark, root).rollup("meter", 3600, "nearest").select(*ROLLUP)


def sensor_window_avg(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded one-minute mean power of every circuit sensor."""
    return Inputs(spark, root).rollup("circuits", 60, digits=None, with_date=False)


def rollup_time_range(spark: SparkSession, root: str, first_day: str = "2024-11-30",
                      last_day: str = "2024-11-30") -> DataFrame:
    # The time predicate is stated on the rollup and on the raw instants (widened
    # by a bucket) so that rows outside the range are dropped before the shuffle.
    """The meter minute rollup for a range of whole UTC days."""
    inp = Inputs(spark, root)
    lo = F.to_timestamp(F.lit(first_day)) - F.expr("interval 1 minute")
    hi = F.to_timestamp(F.lit(last_day)) + F.expr("interval 1 day 1 minute")
    typed = inp.typed("meter").filter((F.col("ts") >= lo) & (F.col("ts") < hi))
    return clean.filter_time_range(resample.meter_minute_avg(typed), first_day, last_day).select(*ROLLUP)


def ordered_series(spark: SparkSession, root: str) -> DataFrame:
    """The meter minute rollup ordered by series and time, as a dashboard reads it."""
    return resample.ordered_series(Inputs(spark, root).meter_rollup()).select(*ROLLUP)


# Energy and reports --------------------------------------------------------

def energy_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Energy pieces of every hold, cut at the site's local midnights."""
    return Inputs(spark, root).pieces()


def daily_circuit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Readings, minimum, maximum, energy and covered seconds per circuit and local day."""
    inp = Inputs(spark, root)
    typed = inp.typed("circuits")
    pieces = energy.energy_intervals(typed, inp.table("sites"))
    return reports.daily_circuit_summary(typed, pieces, inp.table("sites"))


def daily_site_usage(spark: SparkSession, root: str) -> DataFrame:
    """Whole-home energy per site and local day: the meter when it reports, else the circuits."""
    return reports.daily_site_usage(Inputs(spark, root).pieces())


def daily_peak_load(spark: SparkSession, root: str) -> DataFrame:
    """Highest one-minute mean load per meter series and local day."""
    inp = Inputs(spark, root)
    return reports.daily_peak_load(inp.meter_rollup(), inp.table("sites"))


def time_of_peak(spark: SparkSession, root: str) -> DataFrame:
    """When each meter's daily peak one-minute load happened (earliest tie)."""
    inp = Inputs(spark, root)
    return reports.time_of_peak(inp.meter_rollup(), inp.table("sites"))


def appliance_share(spark: SparkSession, root: str) -> DataFrame:
    """Each appliance's share of its site's monitored circuit energy, legs added up."""
    inp = Inputs(spark, root)
    pieces = energy.energy_intervals(inp.typed("circuits"), inp.table("sites"))
    return reports.appliance_share(pieces, inp.table("circuits"))


def appliance_trend(spark: SparkSession, root: str) -> DataFrame:
    """Time-weighted load per appliance and UTC hour, legs added up."""
    inp = Inputs(spark, root)
    return reports.appliance_trend(energy.hourly_intervals(inp.typed("circuits")), inp.table("circuits"))


def monthly_usage(spark: SparkSession, root: str) -> DataFrame:
    """Whole-home energy per site and calendar month, with observed days and the site's mean month."""
    return reports.monthly_usage(daily_site_usage(spark, root))


def period_change(spark: SparkSession, root: str, before=("2024-10-01", "2024-10-01"),
                  after=("2024-11-01", "2024-11-01")) -> DataFrame:
    """Change in percent of each site's mean monthly use between two periods."""
    return reports.period_change(monthly_usage(spark, root), before, after)


def appliance_run_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive non-zero circuit readings with their energy."""
    return energy.run_cycles(Inputs(spark, root).typed("circuits"))


def weekday_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean one-minute load by local hour, for weekdays and weekends, per site."""
    inp = Inputs(spark, root)
    return reports.weekday_hour_profile(inp.meter_rollup(), inp.table("sites"))


def peak_load_appliances(spark: SparkSession, root: str) -> DataFrame:
    """Every appliance's load in the minute of its site's daily peak."""
    inp = Inputs(spark, root)
    pieces = energy.energy_intervals(inp.typed("circuits"), inp.table("sites"))
    peaks = reports.site_peaks(reports.time_of_peak(inp.meter_rollup(), inp.table("sites")))
    return reports.peak_load_appliances(pieces, peaks, inp.table("circuits")).select(
        "site_id", "date", "appliance", "peak_time", "peak_watts", "watts", "share_pct")


# Costs and weather -----------------------------------------------------------

def _hourly_usage(inp: Inputs) -> DataFrame:
    return costs.hourly_usage(inp.pieces(), inp.table("sites"))


def tariff_cost(spark: SparkSession, root: str) -> DataFrame:
    """Whole-home energy priced by time of use, per site and local day and month."""
    inp = Inputs(spark, root)
    return costs.tariff_cost(_hourly_usage(inp), inp.table("tariffs"))


def battery_savings(spark: SparkSession, root: str) -> DataFrame:
    """The least cost of each site's energy with batteries of 5, 10 and 20 kWh."""
    inp = Inputs(spark, root)
    return costs.battery_savings(_hourly_usage(inp), inp.table("tariffs"))


def shift_savings(spark: SparkSession, root: str) -> DataFrame:
    """Cost of each appliance's runs, and at best had they started up to 23 hours later."""
    inp = Inputs(spark, root)
    return costs.shift_savings(energy.run_rows(inp.typed("circuits")), inp.table("sites"), inp.table("circuits"), inp.table("tariffs"))


def weather_usage(spark: SparkSession, root: str) -> DataFrame:
    """Daily energy and outdoor temperature of each site, with their correlation and slope."""
    inp = Inputs(spark, root)
    return weather.weather_usage(reports.daily_site_usage(inp.pieces()), weather.daily_temperature(inp.table("weather"), inp.table("sites")))


def weather_adjusted_savings(spark: SparkSession, root: str, before=("2024-10-01", "2024-10-31"),
                             after=("2024-11-01", "2024-11-30")) -> DataFrame:
    """Energy saved in November against October's habits at November's temperatures."""
    return weather.weather_adjusted_savings(weather_usage(spark, root), before, after)


# Quality and outages -------------------------------------------------------

def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor: rows, bad times, sentinels, non-numeric states, negatives, repeats and time span."""
    inp = Inputs(spark, root)
    return quality.quality_report_latest_landing(inp.table("readings_raw"), inp.latest_landings())


def missing_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Minutes missing from each meter series' rollup between its first and last bucket."""
    return quality.missing_buckets(Inputs(spark, root).meter_rollup())


def flag_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Every reading with its series' Tukey fences (exact quartiles) and an outlier flag."""
    return quality.flag_outliers(Inputs(spark, root).typed())


def flag_outliers_approx(spark: SparkSession, root: str) -> DataFrame:
    """As flag_outliers, with approximate quartiles for long histories."""
    return quality.flag_outliers(Inputs(spark, root).typed(), approx=True)


def missing_sensor_days(spark: SparkSession, root: str, start: str = HISTORY_FIRST_DAY,
                        end: str = HISTORY_LAST_DAY) -> DataFrame:
    """Expected sensor-days of a day range that have no raw file."""
    return _missing_sensor_days(Inputs(spark, root), start, end)


def _missing_sensor_days(inp: Inputs, start: str, end: str) -> DataFrame:
    expected = quality.expected_sensors(inp.table("circuits"), inp.table("sites"))
    present = quality.present_sensor_days_latest_landing(inp.table("readings_raw"), inp.latest_landings())
    return quality.missing_sensor_days(expected, present, start, end)


def weekly_export_plan(spark: SparkSession, root: str, now: str = "2024-12-02", start: str = HISTORY_FIRST_DAY,
                       end: str = HISTORY_LAST_DAY) -> DataFrame:
    """Sensor-days to fetch from the hubs, or gone there, because their file is missing or lacks streamed readings."""
    inp = Inputs(spark, root, as_of=now)
    missing = _missing_sensor_days(inp, start, end)
    diff = merge.stream_batch_diff(inp.typed(), events.streamed_readings(inp.decoded())).filter("only_streamed > 0")
    return quality.export_requests(missing, clean.within_days(diff, start, end), now)


def circuit_catalog_audit(spark: SparkSession, root: str) -> DataFrame:
    """Listed circuits against the circuit sensors that report, with a status."""
    inp = Inputs(spark, root)
    seen = quality.circuit_rows_latest_landing(inp.table("readings_raw"), inp.latest_landings())
    return quality.circuit_catalog_audit(inp.table("circuits"), seen=seen)


def duplicate_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw files landed more than once or holding repeated rows."""
    return quality.duplicate_files(Inputs(spark, root).table("readings_raw"))


def late_landings(spark: SparkSession, root: str) -> DataFrame:
    """Raw files that first landed more than a week after their day ended."""
    return quality.late_landings(Inputs(spark, root).table("readings_raw"))


# Events and messages (batch view of the stream tables) -----------------------

def drop_stale(spark: SparkSession, root: str) -> DataFrame:
    """Valid allowed state changes sent less than 36 s after they fired."""
    return events.drop_stale(Inputs(spark, root).changes())


def stale_drop_counts(spark: SparkSession, root: str) -> DataFrame:
    """Checked and stale state changes per site and sending day."""
    return events.stale_drop_counts(Inputs(spark, root).changes())


def encode_events(spark: SparkSession, root: str) -> DataFrame:
    """Each valid allowed state change as one UTF-8 JSON message."""
    return events.encode_events(Inputs(spark, root).changes())


def decode_events(spark: SparkSession, root: str) -> DataFrame:
    """Each broker message decoded into entity, state and time, corrupt ones marked."""
    return Inputs(spark, root).decoded()


def send_delay_stats(spark: SparkSession, root: str) -> DataFrame:
    """Delay from firing to sending per site and day, one count per event."""
    return events.send_delay_stats(Inputs(spark, root).table("bus_events"))


def active_sensor_count_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct entities and exact events per site and day on the event stream."""
    return events.active_sensor_count(Inputs(spark, root).changes())


# History replies -------------------------------------------------------------

def flatten_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per state object of every parseable history reply."""
    return history.flatten_history(Inputs(spark, root).table("history_responses"))


def history_sensor_day_slices(spark: SparkSession, root: str) -> DataFrame:
    """Each requested sensor's states for its UTC day from the latest usable reply."""
    return history.history_sensor_day_slices(Inputs(spark, root).table("history_responses")).drop("fetched_at")


def standby_load(spark: SparkSession, root: str) -> DataFrame:
    """Always-on load per site and local day: the 5th percentile of its one-minute meter means."""
    inp = Inputs(spark, root)
    return reports.standby_load(inp.meter_rollup(), inp.table("sites"))


def unmonitored_load(spark: SparkSession, root: str) -> DataFrame:
    """Whole-home energy per site and local day that the circuit clamps do not explain."""
    return reports.unmonitored_load(reports.daily_site_usage(Inputs(spark, root).pieces()))
