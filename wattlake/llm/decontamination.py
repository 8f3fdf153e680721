"""Benchmark items found in documents, copied whole, in part or with edits.

Word 4-grams that an item shares with a document are its seeds.  A filter of
fixed size picks the documents' n-grams that may belong to items; nearby ones
form a passage.  Of each item only its rare n-grams count as seeds: those found
in at most twice as many passages as the item's median n-gram, so that common
turns of phrase align nothing.  Passages that share a seed with an item are
aligned with it word by word (Smith-Waterman).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wattlake.llm.storage import store
from wattlake.llm.words import WordBatch, in_slices

GRAM = 4
FILTER_BITS = 24
#: Seeds at most this many words apart belong to one passage, which takes in as many words on both sides.
REACH = 50
MATCH, MISMATCH, GAP = 2, -1, -1
#: Share of the score of an exact copy from which a passage counts as a copy.
COPIED = 0.4


def align(passages: list[np.ndarray], items: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of each passage with its item, and the passage word (index) it ends at."""
    wide, deep = max(map(len, passages), default=0), max(map(len, items), default=0)
    text, query = np.zeros((len(passages), wide), np.int64), np.ones((len(items), deep), np.int64)
    for row, (p, i) in enumerate(zip(passages, items)):
        text[row, :len(p)], query[row, :len(i)] = p, i
    inside = (np.arange(wide) < np.array([len(p) for p in passages])[:, None])
    slope = -GAP * np.arange(wide + 1, dtype=np.int32)
    before = np.zeros((len(passages), wide + 1), np.int32)
    best, end = np.zeros(len(passages), np.int64), np.zeros(len(passages), np.int64)
    lengths = np.array([len(i) for i in items])
    for k in range(deep):
        same = (text == query[:, k:k + 1]) & inside & (k < lengths)[:, None]
        now = np.maximum(before + GAP, 0)
        now[:, 1:] = np.maximum(now[:, 1:], before[:, :-1] + np.where(same, MATCH, MISMATCH))
        before = np.maximum.accumulate(now + slope, axis=1) - slope  # gaps along the passage
        top = before.argmax(axis=1)
        score = before[np.arange(len(top)), top]
        better = score > best
        best[better], end[better] = score[better], top[better] - 1
    return best, end


def find_copies(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
                item_text: str = "text") -> DataFrame:
    """Documents that hold a copy of an item: one row per document and item, and none for clean documents.

    Columns: the document's key, ``item`` (the item's key), ``score`` (share of an exact copy's
    alignment score, the best of the document's passages), ``end_word`` (index of the document's word where that
    copy ends).  Items with fewer than four words, and null or empty texts on either side, are never found.
    Repeated items and rows give one row per pair of keys.
    """
    spark = docs.sparkSession
    kind, item_kind = docs.schema[key].dataType.simpleString(), items.schema[item_key].dataType.simpleString()

    def item_rows(batches):
        for batch in in_slices(batches):
            words = WordBatch(batch.column(1))
            grams, at = words.grams(GRAM)
            bounds = np.searchsorted(words.row_of[at], np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(words.first.astype(np.int32)), pa.array(words.hashes.view(np.int64))),
                 pa.ListArray.from_arrays(pa.array(bounds), pa.array(grams.view(np.int64)))], names=["item", "item_words", "grams"])

    hashed = store(items.select(F.col(item_key), F.col(item_text).cast("string"))
                   .mapInArrow(item_rows, f"item {item_kind}, item_words array<long>, grams array<long>"), "items")
    grams = hashed.select("item", F.explode(F.array_distinct("grams")).alias("gram")).distinct()
    slots = np.zeros(1 << FILTER_BITS, bool)
    slot = F.shiftrightunsigned("gram", 64 - FILTER_BITS)
    slots[grams.select(slot.alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True  # at most 2**24 numbers
    packed = spark.sparkContext.broadcast(np.packbits(slots))

    def passages(batches):
        marked = np.unpackbits(packed.value).astype(bool)
        for batch in in_slices(batches):
            words = WordBatch(batch.column(1))
            found, at = words.grams(GRAM)
            hit = marked[found >> np.uint64(64 - FILTER_BITS)]
            found, at = found[hit].view(np.int64), at[hit]
            row = words.row_of[at]
            if not len(at):
                continue
            opens = np.flatnonzero(np.r_[True, (np.diff(at) > REACH) | (np.diff(row) > 0)])
            closes = np.r_[opens[1:], len(at)] - 1
            first = np.maximum(at[opens] - REACH, words.first[row[opens]])
            last = np.minimum(at[closes] + GRAM + REACH, words.first[row[opens] + 1])
            hashes = words.hashes.view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row[opens])), pa.array(first - words.first[row[opens]]),
                 pa.array([hashes[a:b] for a, b in zip(first, last)], pa.list_(pa.int64())),
                 pa.array([np.unique(found[a:b + 1]) for a, b in zip(opens, closes)], pa.list_(pa.int64()))],
                names=["key", "first_word", "words", "grams"])

    held = store(docs.select(F.col(key), F.col(text).cast("string"))
                 .mapInArrow(passages, f"key {kind}, first_word long, words array<long>, grams array<long>")
                 .withColumn("passage", F.monotonically_increasing_id()), "passages")
    hits = held.select("passage", F.explode("grams").alias("gram"))
    spread = hits.groupBy("gram").count().join(grams, "gram")
    usual = spread.groupBy("item").agg(F.percentile_approx("count", 0.5).alias("usual"))
    seeds = spread.join(usual, "item").filter("count <= 2 * usual + 1").select("gram", "item")
    pairs = hits.join(seeds, "gram").select("passage", "item").distinct()

    def score(batches):
        for batch in in_slices(batches, 128):
            texts, queries = (batch.column(c).to_pylist() for c in (3, 4))
            best, end = align([np.array(x, np.int64) for x in texts], [np.array(x, np.int64) for x in queries])
            whole = np.array([MATCH * len(x) for x in queries])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(best / whole), pa.array(end + batch.column(2).to_numpy())],
                names=["key", "item", "score", "end_word"])

    found = (pairs.join(held.drop("grams"), "passage").join(hashed.drop("grams"), "item")
             .select("key", "item", "first_word", "words", "item_words")
             .mapInArrow(score, f"key {kind}, item {item_kind}, score double, end_word long"))
    return (found.filter(F.col("score") >= COPIED).groupBy("key", "item")
            .agg(F.max(F.struct("score", "end_word")).alias("best")).select(F.col("key").alias(key), "item", "best.*"))
