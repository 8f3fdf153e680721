"""Ranked search against a plain count over all documents."""

from __future__ import annotations

import math
import random
import re

import pytest

from wattlake.llm import ranked_search

TERM = re.compile(ranked_search.TERM)


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(items, docs, k):
    held = [(i, terms(t)) for i, t in docs]
    n_docs, total = sum(1 for _, w in held if w), sum(len(w) for _, w in held)
    out = []
    for item, text in items:
        scores = []
        for i, w in held:
            score = 0
            for term in set(terms(text)) & set(w):
                df, tf, m = sum(term in v for _, v in held), w.count(term), 50 + (50 * len(w) * n_docs) // total
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * ((1_000_000_000 * tf) // (1000 * tf + 20 * m))
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.fixture(scope="module")
def texts():
    """Made-up documents and items with odd separators, other scripts, ties and repeats."""
    rng = random.Random(8)
    words = ["The", "cat", "CAT", "é", "É", "x1", "straße", "日本", "a", "Iİ", "no break", "\U0001f600"] + [f"w{i}" for i in range(60)]
    gap = lambda: rng.choice([" ", "\n", "--", ", ", "\x00", "_", "\x7f"])
    make = lambda n: "".join(rng.choice(words) + gap() for _ in range(n))
    docs = [make(rng.randint(1, 80)) for _ in range(150)] + ["cat"] * 9 + ["cat " * 5000, None, "", " ,.\n", "cat"]
    return [(i, make(rng.randint(1, 9))) for i in range(12)] + [(98, "..."), (99, None), (100, "cat cat")], [(7 * i % 997, t) for i, t in enumerate(docs)]


@pytest.mark.parametrize("pairs_per_scan", [500_000, 20])
def test_ranks_match_a_plain_count(spark, texts, monkeypatch, pairs_per_scan):
    monkeypatch.setattr(ranked_search, "PAIRS_PER_SCAN", pairs_per_scan)
    items, docs = texts
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, score int, term string").repartition(3)
    got = ranked_search.search(spark.createDataFrame(items, "item_id int, text string"), table, k=10).collect()
    assert sorted(map(tuple, got)) == expected(items, docs, 10)


def test_best_documents_survive_many_rounds():
    import numpy as np

    rng = np.random.default_rng(2)
    best, every = ranked_search._Best(3, 5), []
    for at in range(0, 60_000, 1000):
        keys, scores = np.arange(at, at + 1000)[::-1].copy(), rng.integers(0, 50, (1000, 3))
        best.add(keys, scores)
        every += [(i, -int(s), int(k)) for k, row in zip(keys, scores) for i, s in enumerate(row) if s]
    want = [x for i in range(3) for x in sorted(e for e in every if e[0] == i)[:5]]
    assert [(int(i), -int(s), int(k)) for i, s, k in zip(*best.result())] == want


def test_empty_tables_and_null_keys(spark):
    items = spark.createDataFrame([(1, "cat")], "item_id int, text string")
    docs = spark.createDataFrame([(None, "cat"), (3, "cat"), (4, "dog")], "doc_id long, text string")
    assert [r["doc_id"] for r in ranked_search.search(items, docs).orderBy("rank").collect()] == [None, 3]
    assert ranked_search.search(items, docs.limit(0)).count() == 0 and ranked_search.search(items.limit(0), docs).count() == 0
