"""The best documents for each of a set of items, by weighted shared terms.

There is no index of the documents.  One automaton of all terms of the items (Aho-Corasick, every
term between two boundaries) reads each text once and counts how often each of them occurs.
A second pass over these counts weighs them with the corpus' frequencies and scores all items.
Each task keeps only its best documents per item.

A term is a run of letters, digits and non-ASCII characters, with A-Z in lower case.
"""

from __future__ import annotations

from collections import Counter
from math import log
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from wattlake.llm.storage import store

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: A to Z in lower case, other ASCII but letters and digits as a space; bytes of other characters stay.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: About so many (item, term) pairs go into one scan, which bounds what is broadcast; more take more scans.
PAIRS_PER_SCAN = 500_000
#: Scores worked out at once.
_AT_ONCE = 2_000_000
_NO_KEY = -(1 << 63)


def item_terms(items: DataFrame, key: str, text: str) -> DataFrame:
    """Distinct (item, term) of all items; rows that share a key are one item."""
    lower = F.translate(F.col(text).cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return items.select(F.col(key).alias("item"), F.explode(F.regexp_extract_all(lower, F.lit(TERM), 0)).alias("term")).distinct()


def count_terms(docs: DataFrame, terms: list[str], key: str, text: str) -> DataFrame:
    """Per document: ``key``, ``n`` (all its terms) and, of ``terms``, those found (``term``, positions in the list) with their ``tf``."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def scan(batches):
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for i, term in enumerate(shared.value):
            automaton.add_word(f" {term} ", i)
        automaton.make_automaton()
        for batch in batches:
            column = pc.fill_null(batch.column(1).cast(pa.large_string()), "")
            found = [Counter()] * batch.num_rows
            if len(shared.value):
                found = [Counter(map(itemgetter(1), automaton.iter((b" " + t.as_buffer().to_pybytes().translate(_PLAIN) + b" ").decode()))) for t in column]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.count_substring_regex(column, TERM).cast(pa.int64()),
                 pa.array([list(c) for c in found], pa.list_(pa.int32())), pa.array([list(c.values()) for c in found], pa.list_(pa.int64()))],
                names=["key", "n", "term", "tf"])

    return docs.select(F.col(key).cast("long"), F.col(text).cast("string")).mapInArrow(scan, "key long, n long, term array<int>, tf array<long>")


class _Best:
    """The ``k`` highest-scoring keys of each item so far; equal scores by ascending key."""

    def __init__(self, items: int, k: int):
        self.items, self.k = items, k
        self.floor = np.ones(items, np.int64)  # below this score a document can't enter
        self.parts, self.size = [], 0

    def add(self, keys: np.ndarray, scores: np.ndarray) -> None:
        """Offer the scores of documents (rows) for items (columns)."""
        doc, item = np.nonzero(scores >= self.floor)
        self.parts.append((item, scores[doc, item], keys[doc]))
        self.size += len(doc)
        if self.size > 4 * self.items * self.k + 10_000:
            self.parts = [self.result()]
            item, score, _ = self.parts[0]
            self.size = len(item)
            full = np.flatnonzero(np.bincount(item, minlength=self.items) == self.k)
            lowest = np.full(self.items, np.iinfo(np.int64).max)
            np.minimum.at(lowest, item, score)
            self.floor[full] = lowest[full]

    def result(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        item, score, key = (np.concatenate(x) for x in zip(*self.parts)) if self.parts else (np.zeros(0, np.int64),) * 3
        order = np.lexsort((key, -score, item))
        item = item[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        keep = place < self.k
        return item[keep], score[order][keep], key[order][keep]


def _scores(docs: pa.RecordBatch, pairs: tuple[np.ndarray, np.ndarray], weights: np.ndarray, length: np.ndarray, items: int):
    """Scores of documents (rows) for items (columns), some documents at a time, with their place in the batch.

    ``pairs`` holds where each term's items start, and the items.
    """
    starts, members = pairs
    found = docs.column(2).value_lengths().to_numpy()
    row = np.repeat(np.arange(len(found)), found)
    term, tf = (docs.column(c).flatten().to_numpy() for c in (2, 3))
    gain = weights[term] * ((1_000_000_000 * tf) // (1000 * tf + 20 * length[row]))
    fan = starts[term + 1] - starts[term]
    work = np.cumsum(np.bincount(row, fan, len(found)))
    cuts = np.unique(np.r_[0, np.searchsorted(work, np.arange(_AT_ONCE, work[-1] if len(work) else 0, _AT_ONCE)), len(found)])
    ends = np.searchsorted(row, cuts)
    for a, b, lo, hi in zip(cuts[:-1], cuts[1:], ends[:-1], ends[1:]):
        out = np.zeros((b - a) * items, np.int64)
        n = fan[lo:hi]
        place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(starts[term[lo:hi]], n)
        np.add.at(out, np.repeat(row[lo:hi] - a, n) * items + members[place], np.repeat(gain[lo:hi], n))
        yield slice(a, b), out.reshape(b - a, items)


def _search(pairs: pa.Table, docs: DataFrame, k: int, key: str, text: str) -> DataFrame:
    """Best documents for items whose (item number, term) pairs fit in memory: ``number``, ``key`` and ``score``."""
    terms = pairs["term"].unique().to_pylist()
    place = pc.index_in(pairs["term"], pairs["term"].unique()).to_numpy()
    order = np.argsort(place, kind="stable")
    members = pairs["number"].to_numpy()[order]
    starts = np.searchsorted(place[order], np.arange(len(terms) + 1))
    counts = store(count_terms(docs, terms, key, text), "term_counts")
    n_docs, total = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = counts.select(F.explode("term").alias("term")).groupBy("term").agg(F.count("*").alias("df")).toArrow()  # one row a term
    df = np.zeros(len(terms), np.int64)
    df[held["term"].to_numpy()] = held["df"].to_numpy()
    weights = np.array([int(1000 * log((2 * n_docs + 2) / (2 * d + 1))) for d in df.tolist()], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((starts, members, weights))
    items = int(members.max()) + 1 if len(members) else 0

    def rank(batches):
        starts, members, weights = shared.value
        best = _Best(items, k)
        for batch in batches:
            length = 50 + (50 * batch.column(1).to_numpy() * n_docs) // max(total, 1)
            keys = pc.fill_null(batch.column(0), _NO_KEY).to_numpy()
            for rows, scores in _scores(batch, (starts, members), weights, length, items):
                best.add(keys[rows], scores)
        number, score, key = best.result()
        yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (number, key, score)], names=["number", "key", "score"])

    return counts.filter("size(term) > 0").mapInArrow(rank, "number long, key long, score long")


def search(items: DataFrame, docs: DataFrame, k: int = 50, item_key: str = "item_id", item_text: str = "text", key: str = "doc_id",
           text: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents of each item: the item's key, ``rank`` from 1, the document's key and ``score``.

    A term found tf times in a document of n terms adds w * (1000000000 * tf div (1000 * tf + 20 * m)),
    with w = floor(1000 * ln((2 N + 2) / (2 df + 1))) and m = 50 + 50 n N div L, where N documents have
    terms, L in all, and df hold this one.  Each term of an item counts once.

    Keys of documents are integers; equal scores are ranked by ascending key, a null one first.
    Null and empty texts have no terms and are never found, and items without terms find nothing.
    Repeated rows are documents of their own.  Empty tables give an empty result.
    """
    pairs = store(item_terms(items, item_key, item_text), "item_terms")
    scans = pairs.count() // PAIRS_PER_SCAN + 1
    pairs = pairs.withColumn("scan", F.pmod(F.xxhash64("item"), F.lit(scans)))
    found = []
    for scan in range(scans):
        part = pairs.filter(F.col("scan") == scan)
        numbered = store(part.select("item").distinct().withColumn("number", F.row_number().over(Window.orderBy("item")) - 1), "items")
        same = F.col("p.item").eqNullSafe(F.col("i.item"))
        held = part.alias("p").join(numbered.alias("i"), same).select(F.col("number").cast("long"), "term").toArrow()
        found.append(_search(held, docs, k, key, text).join(numbered, "number").select("item", "key", "score"))
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "key"))
    return (every.withColumn("rank", place).filter(F.col("rank") <= k)
            .select(F.col("item").alias(item_key), "rank", F.when(F.col("key") != _NO_KEY, F.col("key")).alias(key), "score"))
