"""Language-model scores of texts: a context-tree model beside a word-frequency base.

One pass counts the words and the byte contexts of the training texts, and
notes which contexts the other texts hold; another scores every text.  Words
and grams that make up at least 1/``COMMON`` of all, so at most ``COMMON`` of
each in any corpus, are looked up in the tasks; the others are joined with
their counts and probabilities.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from wattlake.llm.context_tree import BRANCH, END, FrequentGrams, Stem, coded_text, grams, weigh_branches
from wattlake.llm.storage import store
from wattlake.llm.words import WordBatch, count_rows, in_slices

COMMON = 1 << 22
WORD = np.uint64(1 << 63)  # marks the keys of words; grams fill 48 bits
HELD = np.uint64(1 << 62)  # marks grams of texts that teach nothing
#: Grams that a task weighs at once, if no branch has more.
WEIGHED = 200_000


def count_keys(docs: DataFrame) -> DataFrame:
    """Words (negative keys) of training texts and grams of all texts: ``key``, ``n`` in training texts, ``used`` in all."""
    def keys(batches):
        for batch in in_slices(batches):
            words = WordBatch(batch.column(1))
            data, bounds = coded_text(words)
            held = batch.column(0).to_numpy(zero_copy_only=False)
            yield np.concatenate([words.hashes[~held[words.row_of]] | WORD, grams(data, bounds) | np.repeat(held * HELD, np.diff(bounds))])

    gram, held = F.col("key") >= 0, F.col("key") >= int(HELD)
    return (docs.select("held_out", "text").mapInArrow(lambda b: count_rows(keys(b)), "key long, n long")
            .select(F.when(gram & held, F.col("key") - int(HELD)).otherwise(F.col("key")).alias("key"),
                    F.when(held, 0).otherwise(F.col("n")).alias("n"), F.col("n").alias("used"))
            .groupBy("key").agg(F.sum("n").alias("n"), F.sum("used").alias("used")))


def _branches(batches):
    """Sorted (keys, n, used) of Arrow batches in arrays of whole branches."""
    parts, size, limit = [], 0, WEIGHED
    for batch in batches:
        parts.append([c.to_numpy() for c in batch.columns])
        size += batch.num_rows
        if size >= limit:
            whole = [np.concatenate(x) for x in zip(*parts)]
            branch = whole[0].view(np.uint64) >> BRANCH
            cut = np.searchsorted(branch, branch[-1])
            if cut:
                yield [x[:cut] for x in whole]
            parts, size = [[x[cut:] for x in whole]], size - cut
            limit = max(WEIGHED, 2 * size)
    if size:
        yield [np.concatenate(x) for x in zip(*parts)]


def gram_scores(counts: DataFrame) -> DataFrame:
    """Log10 probability ``score`` of every counted gram (``key``, ``n``, ``used``) under the context tree of all of them."""
    spark = counts.sparkSession

    def branches(batches):
        for keys, n, used in _branches(batches):
            chances, (choices, *sums) = weigh_branches(keys.view(np.uint64), n)
            for at in range(0, len(keys), 50_000):
                part = chances[at:at + 50_000]
                lists = pa.ListArray.from_arrays(np.arange(0, 8 * len(part) + 1, 8, dtype=np.int32), part.ravel())
                none = pa.nulls(len(part), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(keys[at:at + 50_000]), pa.array(used[at:at + 50_000]), lists,
                                                  pa.nulls(len(part), pa.int64()), none, none, none], names=names)
            none = pa.nulls(len(choices), pa.int64())
            yield pa.RecordBatch.from_arrays([none, none, pa.nulls(len(choices), pa.list_(pa.float64())), pa.array(choices.view(np.int64)),
                                              *map(pa.array, sums)], names=names)

    names = ["key", "used", "chances", "choice", "zeros", "ones", "below"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    weighed = store(counts.select("key", "n", "used").repartition(parts, F.shiftright("key", int(BRANCH))).sortWithinPartitions("key").mapInArrow(
        branches, "key long, used long, chances array<double>, choice long, zeros double, ones double, below double"), "branches")
    sums = (weighed.filter("choice is not null").groupBy("choice")
            .agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "below"))).toArrow())
    stem = spark.sparkContext.broadcast(Stem(sums["choice"].to_numpy().view(np.uint64), *(sums[c].to_numpy() for c in names[4:])))

    def score(batches):
        for batch in batches:
            chances = batch.column(2).flatten().to_numpy().reshape(-1, 8)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(
                stem.value.log10(batch.column(0).to_numpy().view(np.uint64), chances))], names=["key", "used", "score"])

    return store(weighed.filter("key is not null").select("key", "used", "chances").mapInArrow(
        score, "key long, used long, score double"), "grams")


def score_texts(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score all texts by models of those that are not ``held_out``.

    Returns per row: the key, ``held_out``, ``n_tokens`` (words and one end), ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (smoothed word frequencies)
    and ``score`` (context tree), both as log10 probabilities of the words in lower case.
    Null and empty texts hold the end alone.  Keys may repeat or be null.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.col(text).cast("string").alias("text"))
    counts = store(count_keys(rows), "counts")
    words, counted = counts.filter("key < 0"), counts.filter("key >= 0")
    seen, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    used, ends = counted.agg(F.coalesce(F.sum("used"), F.lit(0)), F.coalesce(
        F.sum(F.when(F.col("key").bitwiseAND(255) == END, F.col("n"))), F.lit(0))).first()
    total, distinct = seen + ends, distinct + (ends > 0)
    scores = gram_scores(counted)
    table = scores.filter(F.col("used") * COMMON >= used).toArrow()
    frequent = spark.sparkContext.broadcast(FrequentGrams(table["key"].to_numpy().view(np.uint64), table["used"].to_numpy(), table["score"].to_numpy()))
    table = words.filter(F.col("n") * COMMON >= total).toArrow()
    order = np.argsort(table["key"].to_numpy())
    common = spark.sparkContext.broadcast((table["key"].to_numpy()[order], table["n"].to_numpy()[order]))
    kind = docs.schema[key].dataType.simpleString()

    def score(batches):
        known, many = common.value
        for batch in in_slices(batches):
            parts = WordBatch(batch.column(2))
            data, bounds = coded_text(parts)
            coded = grams(data, bounds)
            frequently, logs = frequent.value.find(coded)
            sums = np.r_[0, np.cumsum(logs)]
            hashes = (parts.hashes | WORD).view(np.int64)
            found = np.zeros(len(hashes), bool)
            gain = np.zeros(len(hashes))
            if len(known):
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                found = known[at] == hashes
                gain[found] = np.log10(many[at[found]] + 0.5)
            n = batch.num_rows
            rare, rare_grams = np.flatnonzero(~found), np.flatnonzero(~frequently)
            lists = [pa.ListArray.from_arrays(pa.array(np.searchsorted(places, cuts).astype(np.int32)), pa.array(keys[places]))
                     for places, cuts, keys in ((rare, parts.first, hashes), (rare_grams, bounds, coded.view(np.int64)))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(parts.counts + 1), pa.array(np.bincount(parts.row_of[found], minlength=n)),
                 pa.array(np.bincount(parts.row_of, gain, minlength=n).astype(np.float64)), pa.array(sums[bounds[1:]] - sums[bounds[:-1]]),
                 *lists], names=["key", "held_out", "n_tokens", "n_common", "gain", "score", "rare", "rare_grams"])

    scored = store(rows.mapInArrow(score, f"key {kind}, held_out boolean, n_tokens long, n_common long, gain double, "
                                          "score double, rare array<long>, rare_grams array<long>")
                   .withColumn("row", F.monotonically_increasing_id()), "scored")
    values = (words.select("key", "n", F.lit(None).cast("double").alias("log"))
              .union(scores.select("key", F.lit(None).cast("long"), "score")))
    others = (scored.select("row", F.explode(F.concat("rare", "rare_grams")).alias("key"))
              .join(values, "key", "left").groupBy("row")
              .agg(F.count("n").alias("n_rare"), F.sum("log").alias("rare_score"),
                   F.sum(F.when(F.col("key") < 0, F.log10(F.coalesce("n", F.lit(0)) + F.lit(0.5)))).alias("rare_gain")))
    none = F.lit(0).cast("long")
    return (scored.drop("rare", "rare_grams").join(others, "row", "left")
            .select(F.col("key").alias(key), "held_out", "n_tokens",
                    (F.col("n_common") + F.coalesce("n_rare", none) + int(ends > 0)).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"),
                    (F.col("gain") + F.coalesce("rare_gain", F.lit(0.0)) + F.log10(F.lit(ends + 0.5))
                     - F.col("n_tokens") * F.log10(F.lit(total + 0.5 * (distinct + 1)))).alias("base_score"),
                    (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score")))
