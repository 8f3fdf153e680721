"""Daily, hourly and monthly energy and load reports.

Every report is a grouped aggregate over energy pieces or the minute
rollup, so Spark combines map-side before shuffling and a large site or
sensor adds only its number of groups to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.timebuckets import local_date, seconds_between
from wattlake.operators.intervals import overlap_join
from wattlake.operators.joins import appliance_map, with_zone

SERIES = ["site_id", "entity_id"]


def daily_circuit_summary(typed: DataFrame, pieces: DataFrame, sites: DataFrame | None) -> DataFrame:
    """Readings, min, max, kWh and covered seconds per series and local day.

    Both inputs are reduced to the same (series, date) grain and stacked,
    then combined by one more aggregate instead of a full outer join.
    """
    rows = (with_zone(typed.filter(F.col("ts").isNotNull()), sites, ["entity_id", "ts"])
            .withColumn("date", local_date("ts", "tz"))
            .groupBy(*SERIES, "date")
            .agg(F.count("watts").alias("readings"), F.min("watts").alias("min_watts"),
                 F.max("watts").alias("max_watts"))
            .select(*SERIES, "date", "readings", "min_watts", "max_watts",
                    F.lit(None).cast("double").alias("kwh"),
                    F.lit(None).cast("double").alias("covered_seconds")))
    energy = (pieces.groupBy(*SERIES, "date")
              .agg(F.sum("kwh").alias("kwh"), F.sum("seconds").alias("covered_seconds"))
              .select(*SERIES, "date", F.lit(None).cast("long").alias("readings"),
                      F.lit(None).cast("double").alias("min_watts"),
                      F.lit(None).cast("double").alias("max_watts"), "kwh", "covered_seconds"))
    return (rows.unionByName(energy).groupBy(*SERIES, "date")
            .agg(F.coalesce(F.sum("readings"), F.lit(0)).cast("long").alias("readings"),
                 F.min("min_watts").alias("min_watts"), F.max("max_watts").alias("max_watts"),
                 F.coalesce(F.sum("kwh"), F.lit(0.0)).alias("kwh"),
                 F.coalesce(F.sum("covered_seconds"), F.lit(0.0)).alias("covered_seconds")))


def daily_site_usage(pieces: DataFrame) -> DataFrame:
    """Whole-home kWh per site and local day: the meter when it reports, else the circuits."""
    meter = F.sum(F.when(F.col("source") == "meter", F.col("kwh")))
    circuit = F.sum(F.when(F.col("source") == "circuits", F.col("kwh")))
    return (pieces.groupBy("site_id", "date")
            .agg(meter.alias("meter_kwh"), circuit.alias("circuit_kwh"))
            .withColumn("kwh", F.coalesce("meter_kwh", "circuit_kwh")))


def _local_rollup(rollup: DataFrame, sites: DataFrame | None) -> DataFrame:
    return (with_zone(rollup.filter(F.col("average_state").isNotNull()), sites, ["entity_id", "window_start"])
            .withColumn("date", local_date("window_start", "tz")))


def daily_peak_load(rollup: DataFrame, sites: DataFrame | None) -> DataFrame:
    """Highest one-minute mean per meter series and local day."""
    return (_local_rollup(rollup, sites).groupBy(*SERIES, "date")
            .agg(F.max("average_state").alias("peak_watts")))


def time_of_peak(rollup: DataFrame, sites: DataFrame | None) -> DataFrame:
    """When each series' daily peak happened; the earliest tie wins."""
    best = F.min(F.struct((-F.col("average_state")).alias("neg"), F.col("window_start").alias("t")))
    return (_local_rollup(rollup, sites).groupBy(*SERIES, "date").agg(best.alias("_b"))
            .select(*SERIES, "date", F.col("_b.t").alias("peak_time"),
                    (-F.col("_b.neg")).alias("peak_watts")))


def appliance_share(pieces: DataFrame, circuits: DataFrame) -> DataFrame:
    """Each appliance's percentage of the site's monitored circuit kWh (legs added up)."""
    per = (pieces.filter(F.col("source") == "circuits")
           .join(appliance_map(circuits), SERIES, "left")
           .groupBy("site_id", "appliance").agg(F.sum("kwh").alias("kwh")))
    total = F.sum("kwh").over(Window.partitionBy("site_id"))
    return per.withColumn("share_pct", F.try_divide(F.col("kwh") * 100.0,
                                                    F.when(total != 0, total)))


def appliance_trend(hourly: DataFrame, circuits: DataFrame) -> DataFrame:
    """Time-weighted load per appliance and UTC hour: the sum of its series' hourly means."""
    per_series = (hourly.filter(F.col("source") == "circuits")
                  .groupBy(*SERIES, "window_start")
                  .agg(F.sum("kwh").alias("e"), F.sum("seconds").alias("c"))
                  .filter(F.col("c") > 0)
                  .withColumn("mean", F.col("e") * 3_600_000.0 / F.col("c")))
    return (per_series.join(appliance_map(circuits), SERIES, "left")
            .groupBy("site_id", "appliance", "window_start")
            .agg(F.sum("mean").alias("watts"), F.count(F.lit(1)).alias("circuits")))


def monthly_usage(daily: DataFrame, target_kwh: float | None = None) -> DataFrame:
    """kWh and observed days per site and calendar month, with the site's mean month.

    With ``target_kwh`` a column ``vs_target_kwh`` gives each month's distance from it.
    """
    monthly = (daily.groupBy("site_id", F.trunc("date", "month").alias("month"))
               .agg(F.sum("kwh").alias("kwh"), F.count(F.lit(1)).alias("observed_days")))
    out = monthly.withColumn("site_mean_kwh", F.avg("kwh").over(Window.partitionBy("site_id")))
    if target_kwh is not None:
        out = out.withColumn("vs_target_kwh", F.col("kwh") - F.lit(float(target_kwh)))
    return out


def period_change(monthly: DataFrame, before: tuple[str, str], after: tuple[str, str]) -> DataFrame:
    """Mean monthly kWh in two inclusive month ranges and the change in percent."""
    def in_range(r):
        return F.col("month").between(F.to_date(F.lit(r[0])), F.to_date(F.lit(r[1])))
    out = (monthly.groupBy("site_id")
           .agg(F.avg(F.when(in_range(before), F.col("kwh"))).alias("before_kwh"),
                F.avg(F.when(in_range(after), F.col("kwh"))).alias("after_kwh")))
    change = F.try_divide(100.0 * (F.col("after_kwh") - F.col("before_kwh")),
                          F.when(F.col("before_kwh") != 0, F.col("before_kwh")))
    return out.withColumn("change_pct", change)


def weekday_hour_profile(rollup: DataFrame, sites: DataFrame) -> DataFrame:
    """Mean one-minute load by local hour, for weekdays and weekends, per site."""
    local = (with_zone(rollup.filter(F.col("average_state").isNotNull()), sites, ["entity_id", "window_start"], "inner")
             .withColumn("_local", F.from_utc_timestamp("window_start", F.coalesce("tz", F.lit("UTC")))))
    dow = F.dayofweek("_local")  # 1 = Sunday, 7 = Saturday
    return (local.groupBy("site_id",
                          F.when(dow.isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday")).alias("day_type"),
                          F.hour("_local").alias("hour"))
            .agg(F.avg("average_state").alias("mean_watts"), F.count(F.lit(1)).alias("buckets")))


def site_peaks(peaks: DataFrame) -> DataFrame:
    """Each site's daily peak: the largest over its meters, the earliest minute that reached it."""
    best = F.min(F.struct((-F.col("peak_watts")).alias("neg"), F.col("peak_time").alias("t")))
    return (peaks.groupBy("site_id", "date").agg(best.alias("_b"))
            .select("site_id", "date", (-F.col("_b.neg")).alias("peak_watts"), F.col("_b.t").alias("peak_time")))


def peak_load_appliances(pieces: DataFrame, peaks: DataFrame, circuits: DataFrame) -> DataFrame:
    """What ran at each site's daily peak: the mean load of every appliance in the peak minute.

    ``peaks`` comes from :func:`site_peaks`.  An appliance that was off has 0 W; a day whose
    peak minute no circuit covers has no row.  Energy pieces meet only the peaks of their hour.
    """
    minutes = peaks.select("site_id", F.col("date").alias("_day"), "peak_time", "peak_watts", F.col("peak_time").alias("start_ts"),
                           (F.col("peak_time") + F.expr("interval 1 minute")).alias("end_ts"))
    running = (overlap_join(pieces.filter(F.col("source") == "circuits"), minutes, ["site_id"])
               .groupBy(*SERIES, F.col("_day").alias("date"), "peak_time", "peak_watts")
               .agg(F.sum(F.col("watts") * seconds_between("start_ts", "end_ts") / 60.0).alias("watts")))
    return (running.join(appliance_map(circuits), SERIES, "left")
            .groupBy("site_id", "date", "appliance", "peak_time", "peak_watts").agg(F.sum("watts").alias("watts"))
            .withColumn("share_pct", F.try_divide(100.0 * F.col("watts"), F.when(F.col("peak_watts") != 0, F.col("peak_watts")))))


def counted_source(df: DataFrame) -> DataFrame:
    """Of rows per site, day and source, those that count for whole-home use: the meter's if it has any that day."""
    metered = F.max(F.col("source") == "meter").over(Window.partitionBy("site_id", "date"))
    return (df.withColumn("_counts", F.when(metered, F.lit("meter")).otherwise(F.lit("circuits")))
            .filter(F.col("source") == F.col("_counts")).drop("_counts"))


def daily_energy_report(daily: DataFrame, peaks: DataFrame) -> DataFrame:
    """Daily site usage joined with the day's meter peak (the largest over meters, earliest tie)."""
    return (daily.join(site_peaks(peaks), ["site_id", "date"], "full")
            .select("site_id", "date", "kwh", "meter_kwh", "circuit_kwh", "peak_watts", "peak_time"))


def standby_load(rollup: DataFrame, sites: DataFrame | None, q: float = 0.05) -> DataFrame:
    """Always-on load per site and local day: a low percentile of its one-minute meter means.

    An exact interpolated percentile per (site, day); a group holds at most
    one day of minutes per meter, so its size is bounded whatever the data.
    """
    return (_local_rollup(rollup, sites).groupBy("site_id", "date")
            .agg(F.percentile("average_state", F.lit(q)).alias("standby_watts"),
                 F.count(F.lit(1)).alias("buckets")))


def unmonitored_load(daily: DataFrame) -> DataFrame:
    """Whole-home energy that the circuit clamps do not explain, per site and local day."""
    meter, circuit = F.col("meter_kwh"), F.col("circuit_kwh")
    return (daily.filter(meter.isNotNull())
            .select("site_id", "date", "meter_kwh", F.coalesce(circuit, F.lit(0.0)).alias("circuit_kwh"),
                    (meter - F.coalesce(circuit, F.lit(0.0))).alias("unmonitored_kwh"),
                    F.try_divide(100.0 * F.coalesce(circuit, F.lit(0.0)), F.when(meter != 0, meter))
                    .alias("monitored_pct")))
