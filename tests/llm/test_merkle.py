"""The manifest against a tree built in plain Python."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from wattlake.llm import merkle

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def h(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes):
    """Root of a list of digests and each one's siblings on the way, as (left, right)."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, place):
            path.append((nodes[at - 1], "") if at % 2 else ("", "".join(nodes[at + 1:at + 2])))
        nodes, place = [h("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)], [at // 2 for at in place]
    return nodes[0], paths


def expected(rows, changed):
    trees = {}
    for row in sorted(rows, key=lambda r: r[0]):
        trees.setdefault(row[2], []).append(row)
    order = sorted(trees, key=lambda g: (g is not None, (g or "").encode()))
    tops = {g: climb([leaf(r) for r in trees[g]]) for g in order}
    root, upper = climb([tops[g][0] for g in order])
    out = {}
    for g, above in zip(order, upper):
        for row, path in zip(trees[g], tops[g][1]):
            folded = leaf(changed(row))
            for left, right in path + above:
                folded = h(left + folded + right)
            out[row[0]] = (leaf(row), tops[g][0], root, h("".join(a + b for a, b in path + above)), folded, folded == root)
    return out


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 33, None: 1, "é": 2, "zz": 5}, {"a": 32, "b": 64, "c": 31}, {"a": 1100, "b": 3, "": 7}])
def test_manifest_matches_a_plain_tree(spark, sizes):
    rng = random.Random(1)
    ids = rng.sample(range(10_000), sum(sizes.values()))
    rows = [(ids.pop(), rng.choice(["s1", None]), g, rng.choice([None, 5, 12]), rng.choice(["", None, "tëxt", "long " * 3000])) for g, n in sizes.items() for _ in range(n)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, source string, lang string, n_chars int, text string, tree int, leaf string")
    claimed = {"n_chars": F.when(F.col("doc_id") % 3 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}
    got = {r["doc_id"]: tuple(r)[1:] for r in merkle.manifest(docs.repartition(4), FIELDS, claimed=claimed).collect()}
    assert got == expected(rows, lambda r: (*r[:3], r[3] + 1 if r[3] is not None and r[0] % 3 == 0 else r[3], r[4]))


def test_repeated_rows_null_keys_and_an_empty_table(spark):
    schema = "doc_id long, source string, lang string, n_chars int, text string"
    rows = spark.createDataFrame([(1, "s", "en", 1, "a")] * 3 + [(None, None, None, None, None)] * 2, schema)
    got = merkle.manifest(rows, FIELDS).collect()
    assert len(got) == 5 and all(r["verified"] for r in got) and len({r["root"] for r in got}) == 1
    assert merkle.manifest(rows.limit(0), FIELDS).count() == 0
