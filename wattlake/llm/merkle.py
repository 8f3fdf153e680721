"""A manifest of a dataset as a Merkle tree, with a proof for every row.

Rows of one group (a language, say) are leaves in the order of their key.  As long as a group
has several nodes, every two neighbours become one, the digest of theirs; the groups' last nodes
are joined up to one root in the same way.

Every node is labelled with the interval of leaf ranks that it covers.  Five levels at a time,
nodes fall into buckets of up to 32 neighbours that share an ancestor.  A node meets its
ancestors in its bucket: their intervals contain its own.  Taken away from an ancestor's interval,
the child's interval leaves the sibling that the proof needs.  So a leaf takes part in one join,
and the buckets above it, of which there are 32 times fewer each time, in the others.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from wattlake.llm.storage import number_rows, store

#: Levels of the tree per bucket.
SPAN = 5
_SHARES = 32


def digest(text: Column) -> Column:
    """Lower-case hexadecimal sha256 of a text in UTF-8."""
    return F.sha2(text, 256)


def row_digest(values: Sequence[Column]) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]))


def _parents(nodes: str, level: Column, depth: Column) -> Column:
    """The nodes of one level, made from pairs of the level below; unchanged above the group's root."""
    def pair(i: Column) -> Column:
        left, right = F.get(nodes, 2 * i), F.get(nodes, 2 * i + 1)
        below = F.concat(left["digest"], F.coalesce(right["digest"], F.lit("")))
        return F.struct(left["lo"].alias("lo"), F.coalesce(right["hi"], left["hi"]).alias("hi"), digest(below).alias("digest"),
                        left["hi"].alias("mid"), left["digest"].alias("left"), F.coalesce(right["digest"], F.lit("")).alias("right"))

    return F.when(level <= depth, F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / 2).cast("int")), pair)).otherwise(F.col(nodes))


def _buckets(nodes: DataFrame, base: int) -> DataFrame:
    """Join the nodes of level ``base`` up by SPAN levels: per bucket its ``ancestors`` and its top node.

    ``nodes`` has ``tree``, ``depth``, ``lo``, ``hi`` and ``digest``.
    """
    none = F.lit(None)
    node = F.struct("lo", "hi", "digest", none.cast("long").alias("mid"), none.cast("string").alias("left"), none.cast("string").alias("right"))
    rows = (nodes.groupBy("tree", "depth", F.shiftright("lo", base + SPAN).alias("bucket"))
            .agg(F.array_sort(F.collect_list(node)).alias("_0")))  # 32 nodes at most
    for k in range(1, SPAN + 1):
        rows = rows.withColumn(f"_{k}", _parents(f"_{k - 1}", F.lit(base + k), F.col("depth")))
    made = [F.when(F.col("depth") >= base + k, F.col(f"_{k}")) for k in range(1, SPAN + 1)]
    ancestors = F.flatten(F.filter(F.array(*made), lambda level: level.isNotNull()))
    top = F.col(f"_{SPAN}")[0]
    return rows.select("tree", "depth", "bucket", ancestors.alias("ancestors"), top["lo"].alias("lo"), top["hi"].alias("hi"), top["digest"].alias("digest"))


def _siblings(rank: Column) -> Column:
    """From the ancestors in a bucket, lowest first, what stands beside the path of leaf ``rank`` on each level."""
    around = F.filter("ancestors", lambda a: (a["lo"] <= rank) & (rank < a["hi"]))
    return F.transform(around, lambda a: F.struct(F.when(rank < a["mid"], F.lit("")).otherwise(a["left"]).alias("left"),
                                                  F.when(rank < a["mid"], a["right"]).otherwise(F.lit("")).alias("right")))


def grow(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the trees over ``leaves`` (``tree``, ``lo`` from 0, ``digest``).

    Returns the roots (``tree``, ``digest``) and the lowest buckets, each with its ``ancestors``
    and ``above``, the siblings from its top node up to the root.
    """
    sizes = leaves.groupBy("tree").agg(F.count("*").alias("_n"))
    depth = F.when(F.col("_n") > 1, F.length(F.bin(F.col("_n") - 1))).otherwise(0)
    depths = store(sizes.select("tree", depth.alias("depth")), "depths")
    shares = depths.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(_SHARES - 1))))
    nodes = (leaves.withColumn("_share", F.pmod("lo", F.lit(_SHARES)).cast("int")).join(shares, ["tree", "_share"])
             .select("tree", "depth", "lo", (F.col("lo") + 1).alias("hi"), "digest"))
    deepest, layers = depths.agg(F.max("depth")).first()[0] or 0, []
    for base in range(0, max(deepest, 1), SPAN):
        layers.append(store(_buckets(nodes, base), "buckets"))
        nodes = layers[-1].drop("bucket", "ancestors")
    above = layers[-1].withColumn("above", F.array().cast("array<struct<left: string, right: string>>"))
    for level in range(len(layers) - 2, -1, -1):
        upper = above.select("tree", F.col("bucket").alias("_upper"), "ancestors", F.col("above").alias("_above"))
        lower = layers[level].withColumn("_upper", F.shiftright("bucket", SPAN)).withColumnRenamed("ancestors", "_own")
        above = store(lower.join(upper, ["tree", "_upper"]).withColumn("above", F.concat(_siblings(F.col("lo")), "_above"))
                      .select("tree", "bucket", F.col("_own").alias("ancestors"), "above"), "paths")
    return layers[-1].select("tree", "digest"), above.select("tree", "bucket", "ancestors", "above")


def _with_path(rows: DataFrame, buckets: DataFrame, tree: str, rank: str, name: str) -> DataFrame:
    """Add the siblings between a leaf and its root as array ``name``."""
    known = buckets.withColumnsRenamed({"tree": "_tree", "bucket": "_bucket"})
    same = (F.col(tree) == F.col("_tree")) & (F.shiftright(rank, SPAN) == F.col("_bucket"))
    return rows.join(known, same).withColumn(name, F.concat(_siblings(F.col(rank)), "above")).drop("_tree", "_bucket", "ancestors", "above")


def manifest(docs: DataFrame, fields: Sequence[str], key: str = "doc_id", group: str = "lang",
             claimed: Mapping[str, Column] | None = None) -> DataFrame:
    """Digest, roots and proof of every row, and whether a presented copy of it verifies.

    ``fields`` are hashed in their order.  ``claimed`` gives columns in which the presented copy of
    a row may differ; by default the row itself is presented.  Returns the key, ``leaf``,
    ``subroot``, ``root``, ``proof_sha256`` (digest of the siblings up to the root), ``folded_root``
    (from the presented copy) and ``verified``.

    Null fields and keys and texts of any length are digested as they are; a null group comes
    first.  Rows with equal keys stand in the order of their digests, equal rows in any.
    An empty table has an empty manifest.
    """
    shown = [(claimed or {}).get(f, F.col(f)) for f in fields]
    rows = docs.select(F.col(key).alias("key"), F.col(group).alias("group"), row_digest([F.col(f) for f in fields]).alias("leaf"),
                       row_digest(shown).alias("shown") if claimed else F.lit(None).cast("string").alias("shown"))
    rows = number_rows(rows, ["group", "key", "leaf"], "at")
    groups = rows.groupBy("group").agg(F.min("at").alias("first"))
    groups = store(groups.withColumn("tree", F.row_number().over(Window.orderBy("group")) - 1), "groups")  # one row per group
    shares = groups.select(F.struct("group").alias("_group"), "first", "tree", F.explode(F.sequence(F.lit(0), F.lit(_SHARES - 1))).alias("_share"))
    leaves = store(rows.withColumns({"_group": F.struct("group"), "_share": F.pmod("at", F.lit(_SHARES)).cast("int")})
                   .join(shares, ["_group", "_share"]).select("key", "leaf", "shown", "tree", (F.col("at") - F.col("first")).alias("lo")), "leaves")
    subroots, buckets = grow(leaves.select("tree", "lo", F.col("leaf").alias("digest")))
    tops = subroots.select(F.lit(0).alias("all"), F.col("tree").cast("long").alias("rank"), F.col("digest").alias("subroot"))
    roots, upper = grow(tops.select(F.col("all").alias("tree"), F.col("rank").alias("lo"), F.col("subroot").alias("digest")))
    tops = _with_path(tops, upper, "all", "rank", "_top").join(roots.select(F.col("tree").alias("all"), F.col("digest").alias("root")), "all")
    # The upper path is the same for a whole tree, so it joins the buckets, not the leaves.
    buckets = (buckets.join(tops.select(F.col("rank").cast("int").alias("tree"), "subroot", "root", "_top"), "tree")
               .withColumn("above", F.concat("above", "_top")).drop("_top"))
    out = _with_path(leaves, buckets, "tree", "lo", "path")
    folded = F.aggregate("path", F.coalesce("shown", "leaf"), lambda h, p: digest(F.concat(p["left"], h, p["right"])))
    return (out.withColumn("folded_root", folded)
            .select(F.col("key").alias(key), "leaf", "subroot", "root",
                    digest(F.array_join(F.transform("path", lambda p: F.concat(p["left"], p["right"])), "")).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))
