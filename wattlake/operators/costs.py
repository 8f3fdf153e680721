"""What energy costs under time-of-use tariffs, and what shifting or storing it would save.

A tariff gives a price per site and hour of the local clock.  Energy is first added up per
clock hour, so prices meet a small table.  Hours without a price, or with a NULL or NaN one,
count as unpriced.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.operators.energy import with_energy
from wattlake.operators.intervals import cut_clock_hours
from wattlake.operators.joins import appliance_map, with_site, with_zone
from wattlake.operators.reports import counted_source

#: A run may start this many hours later at most.
SHIFT_HOURS = 23


def hourly_usage(pieces: DataFrame, sites: DataFrame | None) -> DataFrame:
    """Whole-home kWh per site and hour of the local clock, from the source that counts that day.

    An hour that the clock repeats has two rows, which differ in ``hour_start``.
    """
    parts = with_energy(cut_clock_hours(with_zone(pieces, sites, ["entity_id", "start_ts"])))
    return counted_source(parts.groupBy("site_id", "date", "source", "hour_start", "hour").agg(F.sum("kwh").alias("kwh"))).drop("source")


def prices(tariffs: DataFrame) -> DataFrame:
    """The usable prices: ``site_id``, ``hour`` and ``price``."""
    price = F.col("price_per_kwh")
    return (tariffs.filter(price.isNotNull() & ~F.isnan(price)).dropDuplicates(["site_id", "hour"])
            .select("site_id", "hour", price.alias("price")))


def tariff_cost(hours: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Energy, its cost and the energy without a price, per site and local day and month."""
    day = F.struct(F.lit("day").alias("period"), F.col("date").alias("start"))
    month = F.struct(F.lit("month").alias("period"), F.trunc("date", "month").alias("start"))
    return (hours.join(prices(tariffs), ["site_id", "hour"], "left")
            .select("site_id", "kwh", "price", F.explode(F.array(day, month)).alias("_p"))
            .groupBy("site_id", "_p.period", "_p.start")
            .agg(F.sum("kwh").alias("kwh"), F.sum(F.col("kwh") * F.col("price")).alias("cost"),
                 F.coalesce(F.sum(F.when(F.col("price").isNull(), F.col("kwh"))), F.lit(0.0)).alias("unpriced_kwh")))


def least_cost(needs: Iterable[float], hour_prices: Iterable[float], capacity: float) -> float:
    """The least cost of meeting hourly needs when up to ``capacity`` kWh can be kept for later hours.

    The battery is filled to the brim at every price, but what is in it is paid for only when
    it is used: energy still unused when a lower price comes is taken as never bought.
    """
    cost, held, stored = 0.0, 0.0, []  # stored: [price, kWh], cheapest first
    for need, price in zip(needs, hour_prices):
        while stored and stored[-1][0] >= price:
            held -= stored.pop()[1]
        while need > 0 and stored:
            used = min(need, stored[0][1])
            cost += used * stored[0][0]
            need, held = need - used, held - used
            stored[0][1] -= used
            if stored[0][1] <= 0:
                stored.pop(0)
        cost += need * price
        if held < capacity:
            stored.append([price, capacity - held])
            held = capacity
    return cost + sum(kwh * price for price, kwh in stored if price < 0)


def battery_savings(hours: DataFrame, tariffs: DataFrame, capacities_kwh: Sequence[int] = (5, 10, 20)) -> DataFrame:
    """Cost of each site's priced energy without a battery and with lossless ones of several sizes.

    Hours without a price are skipped, and an hour with negative energy counts as 0.  A site's
    hours go to one task in order of time; that is 8,766 small rows a year.
    """
    needs = (hours.join(prices(tariffs), ["site_id", "hour"])
             .select("site_id", "hour_start", F.greatest("kwh", F.lit(0.0)).alias("kwh"), "price"))

    def costs(site: pd.DataFrame) -> pd.DataFrame:
        site = site.sort_values("hour_start", kind="stable")
        kwh, price = site["kwh"].tolist(), site["price"].tolist()
        return pd.DataFrame({"site_id": site["site_id"].iloc[0], "capacity_kwh": list(capacities_kwh),
                             "cost_without": sum(k * p for k, p in zip(kwh, price)),
                             "cost_with": [least_cost(kwh, price, c) for c in capacities_kwh]})

    return needs.groupBy("site_id").applyInPandas(costs, "site_id string, capacity_kwh int, cost_without double, cost_with double")


def shift_savings(runs: DataFrame, sites: DataFrame, circuits: DataFrame, tariffs: DataFrame) -> DataFrame:
    """What each appliance's runs cost, and at best when each had started up to 23 hours later.

    ``runs`` comes from :func:`wattlake.operators.energy.run_rows`.  Runs that never end, use
    nothing or lack a price at their own time are left out; so is each start that lacks one.
    """
    by_hour = prices(tariffs).groupBy("site_id").agg(F.map_from_entries(F.collect_list(F.struct("hour", "price"))).alias("_prices"))
    facts = sites.select("site_id", "tz").join(by_hour, "site_id", "full")
    # The reading that ends a series has no next one: it gets a moment's hold, which marks its run as open.
    holds = runs.select("site_id", "entity_id", "_run", "watts", F.col("ts").alias("start_ts"), F.col("next_ts").isNull().alias("_open"),
                        F.coalesce("next_ts", F.col("ts") + F.expr("interval 1 microsecond")).alias("end_ts"))
    parts = with_energy(cut_clock_hours(with_site(holds, facts, ["entity_id", "start_ts"]), SHIFT_HOURS))
    quarter = F.timestamp_seconds(F.floor(F.unix_seconds("start_ts") / 900) * 900)
    hours = (parts.groupBy("site_id", "entity_id", "_run", "tz", quarter.alias("_at"))
             .agg(F.sum("kwh").alias("kwh"), F.any_value("_prices").alias("_prices"), F.max("_open").alias("_open")))

    def cost_after(shift: int):
        clock = F.from_utc_timestamp(F.col("_at") + F.make_dt_interval(hours=F.lit(shift)), F.coalesce("tz", F.lit("UTC")))
        cost = F.col("kwh") * F.try_element_at("_prices", F.hour(clock))
        return F.when(F.count(cost) == F.count(F.lit(1)), F.sum(cost))

    per_run = (hours.groupBy("site_id", "entity_id", "_run")
               .agg(F.sum("kwh").alias("kwh"), F.max("_open").alias("_open"), F.array(*map(cost_after, range(SHIFT_HOURS + 1))).alias("_costs")))
    return (per_run.filter(~F.col("_open") & (F.col("kwh") > 0) & F.col("_costs")[0].isNotNull())
            .join(appliance_map(circuits), ["site_id", "entity_id"], "left").groupBy("site_id", "appliance")
            .agg(F.count(F.lit(1)).alias("runs"), F.sum("kwh").alias("kwh"), F.sum(F.col("_costs")[0]).alias("cost"),
                 F.sum(F.array_min("_costs")).alias("best_cost")))
