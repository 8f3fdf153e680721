"""Exact join of texts whose word-shingle sets have a Jaccard similarity of 0.8 or more.

The Jaccard distance is a metric, and the join divides its space by pivots:

1. Texts with equal sets become one node.  Two nodes within the distance must
   share one of the first fifth (and one more) of their shingles in any common
   order.  Here frequent shingles come last, so passages that many texts share
   bring few texts together.
2. The nodes that share such a shingle choose a pivot, the least of them.  A pivot's
   region is every node that meets it under any shingle; nodes on a border belong to
   several regions.
3. Within each region, set sizes and bit sketches of the sets tell which nodes may be linked.
   What such links connect, across all regions, is a cluster; a node has one cluster.
4. Each cluster's texts meet once, and all their distances are worked out exactly.

Every pair within the distance shares a shingle, hence a region and a cluster, so no link
is lost and none is counted twice.  Regions and clusters with many members are compared in blocks, so a
task holds a bounded number of them; the number of comparisons within a cluster grows with its square.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wattlake.llm.components import connected_components
from wattlake.llm.storage import discard, store
from wattlake.llm.words import WordBatch, in_slices, mix, tally

WORDS = 5
#: Number of frequent shingles that are put last.  Any choice gives the same links.
FREQUENT = 1 << 18
#: Filters of fixed size (16 MB) spare shuffles.  A full one lets more rows pass, never fewer.
FILTER_BITS = 27
#: Large regions and clusters are compared in blocks of about this many members.
MEMBERS = 1000
#: Each set also has a sketch of at least this many bits, and at least two for each of its shingles.
SKETCH_BITS = 2048


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles (hashes) of each text, grouped by row and sorted; their rows; set sizes.

    A text with fewer than five words has its whole sequence as one shingle, a text
    without words none.
    """
    words = WordBatch(column)
    found, at = words.grams(WORDS)
    rows = words.row_of[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < WORDS))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(WORDS - 1):
            there = words.counts[short] > k
            whole[there] = mix(whole[there] + words.hashes[words.first[short[there]] + k])
        found, rows = np.concatenate([found, whole]), np.concatenate([rows, short])
    order = np.lexsort((found, rows))
    found, rows = found[order], rows[order]
    new = np.ones(len(found), bool)
    new[1:] = (np.diff(rows) > 0) | (found[1:] != found[:-1])
    found, rows = found[new], rows[new]
    return found, rows, np.bincount(rows, minlength=len(column))


def node_ids(found: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One number for each set; equal sets have equal numbers."""
    total = np.r_[np.uint64(0), np.cumsum(mix(found))]
    ends = np.cumsum(sizes)
    return mix(total[ends] - total[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def _lists(values: np.ndarray, rows: np.ndarray, n: int) -> pa.ListArray:
    bounds = np.searchsorted(rows, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values.view(np.int64)))


def sketches(values: np.ndarray, rows: np.ndarray, sizes: np.ndarray, levels: np.ndarray) -> pa.ListArray:
    """Bits of sets: one that only one of two sets has stands for a shingle that only it has.

    A level more doubles a sketch.
    """
    width = SKETCH_BITS << levels
    first = np.cumsum(width) - width
    bits = np.zeros(int(width.sum()), bool)
    shift = (64 - SKETCH_BITS.bit_length() + 1 - levels).astype(np.uint64)
    bits[first[rows] + (values >> shift[rows]).astype(np.int64)] = True
    return pa.ListArray.from_arrays(pa.array((np.r_[first, len(bits)] // 64).astype(np.int32)), pa.array(np.packbits(bits).view(np.int64)))


def _slots(df: DataFrame, column: str):
    """Broadcast a filter of fixed size that holds all values of a long column."""
    slot = F.shiftrightunsigned(column, 64 - FILTER_BITS) + 1
    parts = (df.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).toArrow())  # 2**12 rows of 4 KB at most
    packed = np.zeros((1 << FILTER_BITS - 15, 4096), np.uint8)
    for part, bits in zip(parts["part"].to_pylist(), parts["bits"].to_pylist()):
        packed[part - 1] = np.frombuffer(bits, np.uint8)
    return df.sparkSession.sparkContext.broadcast(packed.reshape(-1))


def _in_slots(packed, values: np.ndarray) -> np.ndarray:
    slot = values.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
    return (packed[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def frequent_shingles(texts: DataFrame):
    """Broadcast (sorted shingles, levels) of the shingles that recur most within tasks."""
    def count(batches):
        for keys, counts in tally(shingle_sets(b.column(0))[0] for b in in_slices(batches)):
            often = counts > 1
            yield pa.RecordBatch.from_arrays([pa.array(keys[often].view(np.int64)), pa.array(counts[often])], names=["key", "n"])

    table = (texts.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "key").limit(FREQUENT).toArrow())
    keys, counts = table["key"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.argsort(keys)
    return texts.sparkSession.sparkContext.broadcast((keys[order], np.log2(counts[order] + 1).astype(np.uint8)))


def shingle_prefixes(texts: DataFrame, kind: str) -> DataFrame:
    """Per text: ``key``, ``size``, ``node``, ``sketch`` and ``prefix``, the shingles it must share with a text in reach."""
    frequent = frequent_shingles(texts)

    def prefixes(batches):
        often, levels = frequent.value
        for batch in in_slices(batches):
            found, rows, sizes = shingle_sets(batch.column(1))
            nodes = node_ids(found, sizes)
            level = np.zeros(len(found), np.uint8)
            if len(often):
                at = np.minimum(np.searchsorted(often, found), len(often) - 1)
                level = np.where(often[at] == found, levels[at], 0)
            order = np.lexsort((found, level, rows))
            place = np.arange(len(found)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            first = place <= (sizes // 5)[rows]
            level = np.maximum(np.ceil(np.log2(np.maximum(2 * sizes / SKETCH_BITS, 1))), 0).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(nodes), pa.array(level), sketches(found, rows, sizes, level),
                 sketches(found, rows, sizes, np.maximum(level - 1, 0)), _lists(found[order][first], rows[first], len(sizes))],
                names=["key", "size", "node", "level", "sketch", "low", "prefix"])

    return store(texts.mapInArrow(prefixes, f"key {kind}, size long, node long, level long, sketch array<long>, low array<long>, prefix array<long>")
                 .withColumn("low", F.when(F.col("level") > 0, F.col("low"))), "prefixes")


def _in_blocks(members: DataFrame, group: str) -> DataFrame:
    """Deal the members ``x`` of each group out to blocks, so that every two of them meet in one block.

    A block ``i``, ``j`` compares the members of two shares of the group (``share``), or of one share where they are equal.
    """
    shares = members.groupBy(group).agg((F.floor(F.count("*") / MEMBERS) + 1).cast("int").alias("n"))
    share = F.pmod(F.xxhash64("x"), "n").cast("int")
    dealt = members.join(shares, group).withColumn("share", share).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
    return dealt.select(group, F.least("share", "other").alias("i"), F.greatest("share", "other").alias("j"), "share", "x")


def _whole_blocks(batches):
    """Cut batches, sorted by their first three columns, where a block ends; yields tables and the blocks' numbers by row."""
    held, last = [], None

    def numbered():
        table = pa.Table.from_batches(held).combine_chunks()
        new = np.zeros(table.num_rows, bool)
        for c in range(3):
            new[1:] |= np.diff(table.column(c).to_numpy()) != 0
        return table, np.cumsum(new)

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(c).to_numpy() for c in range(3)])
        other = np.flatnonzero((keys != keys[:, -1:]).any(axis=0))
        end = other[-1] + 1 if len(other) else 0  # the last block may go on in the next batch
        if end:
            held.append(batch.slice(0, end))
        if held and (end or (keys[:, 0] != last).any()):
            yield numbered()
            held = []
        held.append(batch.slice(end))
        last = keys[:, -1]
    if held:
        yield numbered()


def _starts(lists: pa.Array) -> np.ndarray:
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    return np.cumsum(sizes) - sizes


def _possible_links(batches):
    """Links that sizes and sketches leave possible, from rows (p, i, j, share, x, size, level, sketch, low).

    Nodes that are connected already are not compared again, so there are fewer links than nodes.
    Sets of such sizes are one level apart at most; then the larger one's lower sketch counts.
    """
    for table, block in _whole_blocks(batches):
        i, j, share, x, size, level = (table.column(c).to_numpy() for c in range(1, 7))
        sketch, low = (table.column(c).combine_chunks() for c in (7, 8))
        sketch, low = (c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in (sketch, low))
        words = np.concatenate([sketch.flatten().to_numpy(), low.flatten().to_numpy()]).view(np.uint64)
        high_at, low_at = _starts(sketch), _starts(low) + len(sketch.flatten())
        label, links = np.arange(len(x)), []

        def root(row):
            while label[row] != row:
                row = label[row]
            return row

        for step in range(1, len(x)):  # each row with the one so many rows after it
            a = np.flatnonzero(block[:-step] == block[step:])
            if not len(a):
                break
            b = a + step
            fit = (label[a] != label[b]) & ((i[a] == j[a]) | (share[a] != share[b])) & (9 * np.minimum(size[a], size[b]) >= 4 * (size[a] + size[b]))
            a, b = a[fit], b[fit]
            common = np.minimum(level[a], level[b])
            for held in np.unique(common):
                u, v = a[common == held], b[common == held]
                place = np.arange(SKETCH_BITS // 64 << held)
                one, two = (words[np.where(level[r] == held, high_at[r], low_at[r])[:, None] + place] for r in (u, v))
                shared = np.minimum(size[u] - np.bitwise_count(one & ~two).sum(axis=1, dtype=np.int64),
                                    size[v] - np.bitwise_count(two & ~one).sum(axis=1, dtype=np.int64))
                near = 9 * shared >= 4 * (size[u] + size[v])
                for r, t in zip(u[near].tolist(), v[near].tolist()):
                    top, below = sorted((root(r), root(t)))
                    if top != below:
                        label[below] = top
                        links.append((r, t))
            while (label[label] != label).any():
                label = label[label]
        ends = np.array(links, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(x[ends[:, 0]]), pa.array(x[ends[:, 1]])], names=["x", "y"])


def _intersections(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets, given one after the other."""
    _, column, times = np.unique(values, return_inverse=True, return_counts=True)
    place = np.cumsum(times > 1) - 1
    often = times[column] > 1
    rows, columns = np.repeat(np.arange(len(sizes)), sizes)[often], place[column[often]]
    out = np.zeros((len(sizes), len(sizes)), np.float32)  # exact up to 2**24 in each part
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, 4096):
        lo, hi = np.searchsorted(columns, (first, first + 4096))
        part = np.zeros((len(sizes), min(4096, int(columns[-1]) + 1 - first)), np.float32)
        part[rows[lo:hi], columns[lo:hi] - first] = 1
        out += part @ part.T
    return out


def _exact_links(batches):
    """Per node of a block its number of links there and the least node they connect it to, from rows (cluster, i, j, share, x, text)."""
    for table, block in _whole_blocks(batches):
        i, j, share, x = (table.column(c).to_numpy() for c in range(1, 5))
        sets = [shingle_sets(b.column(5)) for b in in_slices(table.to_batches())]
        found, sizes = np.concatenate([s[0] for s in sets]), np.concatenate([s[2] for s in sets])
        ends = np.cumsum(sizes)
        right = np.flatnonzero(node_ids(found, sizes) == x)  # a key may have several texts, and rows may be repeated
        right = right[np.r_[True, (np.diff(x[right]) != 0) | (np.diff(block[right]) != 0)][:len(right)]]
        cuts = np.r_[0, np.flatnonzero(np.diff(block[right])) + 1, len(right)]
        nodes, counts, roots = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for rows in (right[lo:hi] for lo, hi in zip(cuts[:-1], cuts[1:]) if hi - lo > 1):
            size = sizes[rows]
            shared = _intersections(np.concatenate([found[ends[r] - sizes[r]:ends[r]] for r in rows]), size)
            link = 9 * shared.astype(np.int64) >= 4 * (size[:, None] + size)
            if i[rows[0]] != j[rows[0]]:
                link &= share[rows][:, None] != share[rows]
            np.fill_diagonal(link, False)
            label, before = np.arange(len(rows), dtype=np.int32), None
            while before is None or (label != before).any():
                before = label
                label = np.minimum(label, np.where(link, label, np.int32(len(rows))).min(axis=1))
                label = label[label]
            nodes.append(x[rows])
            counts.append(link.sum(axis=1))
            roots.append(x[rows][label])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (nodes, counts, roots)], names=["x", "n", "root"])


def links_in_clusters(texts: DataFrame, clusters: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Compare the texts of each cluster (``node``, ``component``): ``x``, ``n`` links and ``root``, a node that it is connected to."""
    places = store(_in_blocks(clusters.select(F.col("component").alias("cluster"), F.col("node").alias("x")), "cluster"), "places")
    chosen = store(prefixes.join(clusters.select("node"), "node", "left_semi").groupBy("node").agg(F.min("key").alias("key")), "chosen")
    wanted = _slots(chosen.select(F.xxhash64("key").alias("hash")), "hash")

    def pick(batches):
        for batch in batches:
            yield batch.filter(pa.array(_in_slots(wanted.value, batch.column(0).to_numpy())))

    kind = texts.schema["key"].dataType.simpleString()
    picked = texts.select(F.xxhash64("key"), F.struct("key"), "text").mapInArrow(pick, f"hash long, _key struct<key: {kind}>, text string")
    rows = picked.join(chosen.withColumn("_key", F.struct("key")), "_key").select("node", "text")
    placed = (rows.withColumnRenamed("node", "x").join(places, "x").select("cluster", "i", "j", "share", "x", "text")
              .repartition("cluster", "i", "j").sortWithinPartitions("cluster", "i", "j", "x"))
    out = store(placed.mapInArrow(_exact_links, "x long, n long, root long"), "links")
    discard(places, chosen)
    return out


def join_similar(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Connect texts that share at least 0.8 of their five-word shingles (A-Z in lower case).

    Returns per row: the key, ``n_shingles`` (size of its set), ``n_links`` (all other distinct
    sets within the distance) and ``component_id``, the smallest key it reaches.

    Null texts and texts without words reach only themselves; texts of any length count whole.
    Repeated rows and rows with equal keys each get a row of the result.  An empty table gives an empty one.
    """
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    prefixes = shingle_prefixes(texts, kind)
    pivots = store(prefixes.select("node", F.explode("prefix").alias("shingle")).groupBy("shingle")
                   .agg(F.min("node").alias("p"), F.max("node").alias("most")).filter("p < most").select("shingle", "p"), "pivots")
    held = _slots(pivots, "shingle")

    def members(batches):
        for batch in in_slices(batches, 4096):
            lists = batch.column(1)
            values = lists.flatten().to_numpy()
            rows = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
            hit = _in_slots(held.value, values)
            yield pa.RecordBatch.from_arrays([pa.array(values[hit]), batch.column(0).take(pa.array(rows[hit]))], names=["shingle", "x"])

    met = prefixes.select("node", "prefix").mapInArrow(members, "shingle long, x long")
    regions = store(met.join(pivots, "shingle").select("p", "x").distinct(), "regions")
    drawn = store(prefixes.join(regions.select(F.col("x").alias("node")).distinct(), "node", "left_semi").groupBy("node")
                  .agg(F.any_value(F.struct("level", "sketch", "low")).alias("drawn"), F.min("size").alias("size")), "sketches")

    met = (_in_blocks(regions, "p").join(drawn.withColumnRenamed("node", "x"), "x")
           .select("p", "i", "j", "share", "x", "size", "drawn.level", "drawn.sketch", "drawn.low")
           .repartition("p", "i", "j").sortWithinPartitions("p", "i", "j"))
    possible = store(met.mapInArrow(_possible_links, "x long, y long"), "possible")
    discard(pivots, regions, drawn)
    links = links_in_clusters(texts, connected_components(possible), prefixes)
    discard(possible)
    labels = connected_components(links.select("x", "root"))
    counts = links.groupBy(F.col("x").alias("node")).agg(F.sum("n").alias("n_links"))
    nodes = (prefixes.filter("size > 0").groupBy("node").agg(F.min("key").alias("least")).join(labels, "node", "left").join(counts, "node", "left")
             .select("node", "least", F.coalesce("component", "node").alias("component"), F.coalesce("n_links", F.lit(0)).alias("n_links")))
    nodes = store(nodes, "nodes")
    smallest = nodes.groupBy("component").agg(F.min("least").alias("component_id"))
    placed = store(nodes.join(smallest, "component").select("node", "n_links", "component_id"), "placed")
    rows = store(prefixes.select("key", "size", F.when(F.col("size") > 0, F.col("node")).alias("node")), "keys")
    discard(prefixes, nodes, links)
    return (rows.join(placed, "node", "left")
            .select(F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "key").alias("component_id")))
