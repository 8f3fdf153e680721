"""Lookups against the site and circuit dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Shares into which the rows of one site are dealt for the lookup of its zone.
SHARES = 32


def with_site(df: DataFrame, facts: DataFrame, spread: Sequence[str], how: str = "left") -> DataFrame:
    """Add the columns of ``facts``, which has one row per ``site_id``.

    Where ``facts`` is too large to broadcast, both sides shuffle.  ``spread`` names columns
    that deal a site's rows over ``SHARES`` tasks, so a large site is not one task's work,
    and a grouping that follows gets a shuffle of its own.
    """
    dealt = facts.select("*", F.explode(F.sequence(*(F.lit(n).cast("long") for n in (0, SHARES - 1)))).alias("_share"))
    share = F.pmod(F.xxhash64(*spread), F.lit(SHARES).cast("long"))
    return df.withColumn("_share", share).join(dealt, ["site_id", "_share"], how).drop("_share")


def with_zone(df: DataFrame, sites: DataFrame | None, spread: Sequence[str], how: str = "left") -> DataFrame:
    """Add each site's time zone as ``tz`` (NULL when the site is unknown)."""
    if sites is None:
        return df.withColumn("tz", F.lit(None).cast("string"))
    return with_site(df, sites.select("site_id", "tz"), spread, how)


def appliance_map(circuits: DataFrame) -> DataFrame:
    """One appliance per (site_id, entity_id): that of the row with the smallest clamp.

    Two legs of one appliance map to the same appliance, so sums over the
    appliance add up its legs.  A NULL appliance stays NULL.
    """
    return (circuits.groupBy("site_id", "entity_id")
            .agg(F.min_by("appliance", "clamp").alias("appliance")))


def label_circuits(df: DataFrame, circuits: DataFrame) -> DataFrame:
    """Attach clamp, label and appliance; readings of unlisted entities keep NULL labels."""
    dim = circuits.select("site_id", "entity_id", "clamp", "label", "appliance")
    return df.join(dim, ["site_id", "entity_id"], "left")
