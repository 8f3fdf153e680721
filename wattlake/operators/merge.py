"""Combining the exported and streamed paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.functions.parsing import is_valid_state

SERIES = ["site_id", "entity_id"]
READING = ["site_id", "entity_id", "ts", "state", "watts"]


def union_readings(exported: DataFrame, streamed: DataFrame) -> DataFrame:
    """Stack both paths by column name, keeping duplicates and marking the origin."""
    return (exported.select(*READING).withColumn("origin", F.lit("exported"))
            .unionByName(streamed.select(*READING).withColumn("origin", F.lit("streamed"))))


def merge_backfill(unioned: DataFrame) -> DataFrame:
    """One reading per (series, ts): streamed wins; then the least state, NULL last.

    A min over a priority struct is combined map-side, so re-merging the
    result with either input changes nothing and skewed keys cost nothing.
    """
    prio = F.struct(F.when(F.col("origin") == "streamed", 0).otherwise(1).alias("p"),
                    F.col("state").isNull().alias("n"), "state", "watts", "origin")
    return (unioned.filter(F.col("ts").isNotNull()).groupBy(*SERIES, "ts")
            .agg(F.min(prio).alias("_w"))
            .select(*SERIES, "ts", "_w.state", "_w.watts", "_w.origin"))


def stream_batch_diff(exported: DataFrame, streamed: DataFrame) -> DataFrame:
    """Per sensor and UTC day: instants seen by each path, by both, and by one only."""
    def instants(df, bit):
        return (df.filter(F.col("ts").isNotNull() & is_valid_state("state"))
                .select(*SERIES, "ts", F.lit(bit).alias("_side")))
    sides = (instants(exported, 1).unionByName(instants(streamed, 2))
             .groupBy(*SERIES, "ts").agg(F.bit_or("_side").alias("_sides")))
    return (sides.groupBy(*SERIES, F.to_date("ts").alias("date"))
            .agg(F.count_if(F.col("_sides") != 2).alias("exported"),
                 F.count_if(F.col("_sides") != 1).alias("streamed"),
                 F.count_if(F.col("_sides") == 3).alias("both"),
                 F.count_if(F.col("_sides") == 1).alias("only_exported"),
                 F.count_if(F.col("_sides") == 2).alias("only_streamed")))
