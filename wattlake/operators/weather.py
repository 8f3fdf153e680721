"""Daily energy against outdoor temperature."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.timebuckets import local_date
from wattlake.operators.joins import with_zone


def daily_temperature(weather: DataFrame, sites: DataFrame | None) -> DataFrame:
    """Mean of each site's hourly temperatures per local day; repeated rows count once, NULL and NaN not at all."""
    known = weather.filter(F.col("temp_c").isNotNull() & ~F.isnan("temp_c")).dropDuplicates(["site_id", "hour"])
    return (with_zone(known, sites, ["hour"]).groupBy("site_id", local_date("hour", "tz").alias("date"))
            .agg(F.avg("temp_c").alias("mean_temp_c")))


def _differ(column: str, over=None):
    """Whether a column has more than one value (also where rounding gives equal ones a tiny variance)."""
    least, most = F.min(column), F.max(column)
    return (least.over(over) < most.over(over)) if over is not None else (least < most)


def weather_usage(daily: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Each day's kWh and mean temperature, with the site's correlation and kWh per degree.

    A site's figures cover its days with a temperature; they are NULL where these are fewer
    than two or all alike.  The window holds one small row per day of a site.
    """
    site = Window.partitionBy("site_id")
    rows = daily.select("site_id", "date", "kwh").join(temperatures, ["site_id", "date"], "left")
    rows = rows.withColumn("_kwh", F.when(F.col("mean_temp_c").isNotNull(), F.col("kwh")))
    varied = _differ("mean_temp_c", site)
    spread = F.stddev_pop("_kwh").over(site) * F.stddev_pop("mean_temp_c").over(site)
    return rows.select("site_id", "date", "kwh", "mean_temp_c", F.count("mean_temp_c").over(site).alias("days"),
                       F.when(varied & _differ("_kwh", site), F.try_divide(F.covar_pop("_kwh", "mean_temp_c").over(site), spread)).alias("correlation"),
                       F.when(varied, F.regr_slope("_kwh", "mean_temp_c").over(site)).alias("slope"))


def weather_adjusted_savings(days: DataFrame, before: tuple[str, str], after: tuple[str, str]) -> DataFrame:
    """Use in a later period against what the earlier period's habits would have used at its temperatures.

    ``days`` has ``kwh`` and ``mean_temp_c`` per site and day; the periods are inclusive days.  The
    habits are the least-squares line of kWh on temperature over the earlier days.
    """
    def within(period: tuple[str, str]):
        return F.col("date").between(*(F.lit(d).cast("date") for d in period))

    temp, kwh = F.col("mean_temp_c"), F.col("kwh")
    early = days.filter(temp.isNotNull()).select(
        "site_id", F.when(within(before), temp).alias("t0"), F.when(within(before), kwh).alias("k0"),
        F.when(within(after), temp).alias("t1"), F.when(within(after), kwh).alias("k1"))
    # The line goes through the means, so the later days need only their count and their mean temperature.
    expected = F.count("t1") * (F.avg("k0") + F.regr_slope("k0", "t0") * (F.avg("t1") - F.avg("t0")))
    out = (early.groupBy("site_id")
           .agg(F.count("t0").alias("before_days"), F.count("t1").alias("after_days"), F.sum("k1").alias("actual_kwh"),
                F.when(_differ("t0"), expected).alias("expected_kwh"))
           .filter("before_days > 0 AND after_days > 0"))
    saved = F.col("expected_kwh") - F.col("actual_kwh")
    return out.withColumn("saved_kwh", saved).withColumn(
        "saved_pct", F.when(F.col("expected_kwh") > 0, 100.0 * F.col("saved_kwh") / F.col("expected_kwh")))
