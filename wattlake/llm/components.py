"""Connected components of a table of links, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wattlake.llm.storage import discard, store


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: ``node``, ``component``.

    ``links`` has two columns of one type.  Every round points each node's larger
    neighbours, then its smaller ones, to the smallest node it sees, until nothing
    changes; the number of rounds grows with the logarithm of the longest chain.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u > v").distinct()
    edges, state = store(pairs, "edges"), None
    while True:
        made = [edges]
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = store(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "least")
        made.append(least)
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = store(large.filter("u > v").distinct(), "edges")
        least = store(large.groupBy("u").agg(F.min("v").alias("m")), "least")
        made += [large, least]
        small = large.join(least, "u").select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
        edges = store(small.select("e.u", F.col("e.m").alias("v")).filter("u > v").distinct(), "edges")
        discard(*made)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        state = now
