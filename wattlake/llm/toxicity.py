"""Toxicity of texts, also where insults are disguised.

Writing is taken as a noisy channel: it swaps letters for digits and signs ("1d10t"), spaces them
out ("i d i o t") or repeats them ("idiooot").  Each such place becomes a lattice of characters
that may have been meant, and a Viterbi search finds the likeliest path under a character model of
the corpus.  The restored words count beside the written ones.

Features are how words begin, up to eight bytes, so endings don't hide a stem.  A logistic
regression learns from labelled documents which of them mark toxic texts.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from wattlake.llm.quality import TrigramModel, fit_models
from wattlake.llm.storage import store
from wattlake.llm.words import LOWER, in_slices, utf8

#: The classifier learns from at most this many labelled documents.
SAMPLE = 20_000
#: It uses at most this many features, those with the most evidence.
FEATURES = 4096
PREFIXES = (3, 4, 5, 6, 7, 8)
#: Letters that a sign may stand for.
STANDS_FOR = {b"0": b"o", b"1": b"il", b"3": b"e", b"4": b"a", b"5": b"s", b"7": b"t", b"8": b"b", b"9": b"g", b"@": b"a", b"$": b"s", b"!": b"i",
              b"|": b"il", b"+": b"t"}
#: What a disguise costs in bits: another sign for a letter, a repeated letter, a gap between letters.  A sign that means
#: itself costs more, as the corpus that the character model learns from holds disguised words too.
SWAP, REPEAT, GAP, ITSELF = 2.0, 1.0, 0.5, 8.0

_LETTER = np.zeros(256, bool)
_LETTER[[*range(97, 123), *range(128, 256)]] = True
_SIGN = np.zeros(256, bool)
_SIGN[[s[0] for s in STANDS_FOR]] = True
_GAPS = np.zeros(256, bool)
_GAPS[list(b" .-_*")] = True


def prefixes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The first 3 to 8 bytes of each word (rows) as numbers; 0 where a word is shorter."""
    at = starts[:, None] + np.arange(8)
    first = np.where(at < ends[:, None], np.r_[data, np.zeros(8, np.uint8)][at], 0).astype(np.uint8)
    whole, size = np.ascontiguousarray(first).view("<u8")[:, 0], ends - starts
    return np.stack([np.where(size >= k, whole & np.uint64((1 << 8 * k) - 1), 0) for k in PREFIXES], axis=1)


def disguises(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the places in lower-case texts that may hold disguised words."""
    if len(data) < 7:
        data = np.r_[data, np.full(7 - len(data), 32, np.uint8)]
    letter, sign, gap = _LETTER[data], _SIGN[data], _GAPS[data]
    digit, plain = (data >= 48) & (data < 58), letter & (data < 128)
    odd = np.zeros(len(data), bool)
    odd[:-1] = (sign[:-1] & letter[1:]) | (letter[:-1] & digit[1:])
    odd[:-2] |= plain[:-2] & (data[:-2] == data[1:-1]) & (data[:-2] == data[2:])
    # Four single letters or signs, each with one gap before the next.
    mark = plain | sign
    row = mark[:-6] & gap[1:-5] & mark[2:-4] & gap[3:-3] & mark[4:-2] & gap[5:-1] & mark[6:]
    row[1:] &= ~letter[:-7]
    row[:-1] &= ~letter[7:]
    part = data > 32
    for k in range(7):
        place = np.flatnonzero(row) + k
        odd[place] = part[place] = True
    opens, closes = part.copy(), part.copy()
    opens[1:] &= ~part[:-1]
    closes[:-1] &= ~part[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    opens[cuts], closes[cuts - 1] = part[cuts], part[cuts - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    total = np.r_[0, np.cumsum(odd)]
    hit = total[ends] > total[starts]
    return starts[hit], ends[hit]


def _options(written: bytes, at: int) -> list[tuple[bytes, float]]:
    """What may have been meant by one byte: (bytes, cost in bits)."""
    c = written[at:at + 1]
    out = [(c, ITSELF if c in STANDS_FOR else 0.0)]
    if c in STANDS_FOR:
        out += [(bytes([m]), SWAP) for m in STANDS_FOR[c]]
    if at and c == written[at - 1:at] and c.isalpha():
        out.append((b"", REPEAT))
    if _GAPS[c[0]] and 0 < at < len(written) - 1:
        out.append((b"", GAP))
    return out


def restore(written: bytes, model: TrigramModel) -> bytes:
    """The likeliest text behind a written one: the cheapest path through its lattice."""
    paths = {(32, 32): (0.0, b"")}  # the last two bytes meant: cost, all bytes meant
    for at in range(len(written)):
        steps = [(pair, cost + extra, text, meant) for pair, (cost, text) in paths.items() for meant, extra in _options(written, at)]
        keys = np.array([p[0] << 16 | p[1] << 8 | (m[0] if m else 0) for p, _, _, m in steps], np.uint32)
        paths = {}
        for (pair, cost, text, meant), bits in zip(steps, -model.log2(keys)):
            if meant:
                pair, cost, text = (pair[1], meant[0]), cost + float(bits), text + meant
            if pair not in paths or (cost, text) < paths[pair]:
                paths[pair] = (cost, text)
    last = list(paths)
    ends = -model.log2(np.array([a << 16 | b << 8 | 32 for a, b in last], np.uint32))
    return min((paths[p][0] + float(e), paths[p][1]) for p, e in zip(last, ends))[1]


def words_of(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the runs of letters in texts."""
    letter = _LETTER[data]
    opens, closes = letter.copy(), letter.copy()
    opens[1:] &= ~letter[:-1]
    cuts = bounds[:-1][bounds[:-1] < len(data)]
    opens[cuts] = letter[cuts]
    closes[:-1] &= ~letter[1:] | opens[1:]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def _pieces(written: bytes) -> list[bytes]:
    """A place in pieces of 64 bytes at most, each overlapping the next by 16."""
    return [written[at:at + 64] for at in range(0, max(len(written) - 16, 1), 48)]


def feature_finder(model: TrigramModel):
    """A function from a column of texts to their (features, rows), each pair once."""
    restored = lru_cache(maxsize=100_000)(lambda written: restore(written, model))

    def find(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = utf8(column)
        data = LOWER[data]
        starts, ends = disguises(data, bounds)
        raw = data.tobytes()
        places = [_pieces(raw[a:b]) for a, b in zip(starts, ends)]
        meant = [restored(piece) for place in places for piece in place]
        rows = np.repeat(np.searchsorted(bounds, starts, side="right") - 1, [len(p) for p in places]).astype(np.int64)
        size = np.r_[0, np.cumsum([len(m) for m in meant])].astype(np.int64)
        out = []
        for text, cuts, owner in ((data, bounds, np.arange(len(column))), (np.frombuffer(b"".join(meant), np.uint8), size, rows)):
            a, b = words_of(text, cuts)
            if len(a):
                keys = prefixes(text, a, b)
                full = keys > 0
                owners = owner[np.searchsorted(cuts, a, side="right") - 1]
                out.append((keys[full], np.broadcast_to(owners[:, None], keys.shape)[full]))
        if not out:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        keys, rows = (np.concatenate(x) for x in zip(*out))
        order = np.lexsort((keys, rows))
        keys, rows = keys[order], rows[order]
        new = np.r_[True, (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])]
        return keys[new], rows[new]

    return find


def fit_weights(rows: np.ndarray, columns: np.ndarray, toxic: np.ndarray, features: int, penalty: float = 0.3, rounds: int = 400) -> tuple[float, np.ndarray]:
    """Logistic regression on yes/no features: the intercept and a weight for each feature.

    (rows, columns) are the features that each document has.  Every weight moves by its own step,
    small enough for the document with the most features, and with momentum.
    """
    share = min(max(toxic.mean(), 1e-3), 1 - 1e-3) if len(toxic) else 0.01
    # The intercept is a feature that every document has.
    rows, columns = np.r_[rows, np.arange(len(toxic))], np.r_[columns, np.full(len(toxic), features)].astype(np.int64)
    shrink = np.r_[np.full(features, penalty), 0.0]
    weights = np.r_[np.zeros(features), np.log(share / (1 - share))]
    most = np.bincount(rows, minlength=1).max()
    step = 1 / (0.25 * most * np.bincount(columns, minlength=features + 1) + shrink + 1e-9)
    ahead = weights
    for turn in range(rounds if features else 0):
        p = 1 / (1 + np.exp(-np.bincount(rows, ahead[columns], len(toxic))))
        moved = ahead - step * (np.bincount(columns, (p - toxic)[rows], features + 1) + shrink * ahead)
        ahead, weights = moved + turn / (turn + 3) * (moved - weights), moved
    return float(weights[-1]), weights[:-1]


def score_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", label: str = "toxic") -> DataFrame:
    """A toxicity score from 0 to 1 for every row: the key and ``score``.

    ``labels`` has the key and a 0/1 ``label``; the classifier learns from at most ``SAMPLE`` of its
    rows for which ``learn``, a condition on the key, holds.  The character model is that of prose.

    Null and empty texts get the score of a text without any sign of toxicity.  Rows with a null
    label or key teach nothing.  Texts count whole, repeated rows each on its own; without labels
    all scores are low and alike, and an empty table gives an empty result.
    """
    context, kind = docs.sparkSession.sparkContext, docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    find = context.broadcast(fit_models(texts)[0])
    chosen = (labels.filter(learn & F.col(label).isNotNull() & F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(label).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("key"), "key").limit(SAMPLE))
    sample = texts.join(F.broadcast(chosen), "key")  # SAMPLE small rows

    def list_features(batches):
        finder = feature_finder(find.value)
        for batch in in_slices(batches):
            keys, rows = finder(batch.column(2))
            bounds = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys.view(np.int64)))],
                                             names=["toxic", "features"])

    known = store(sample.select("key", "toxic", "text").mapInArrow(list_features, "toxic int, features array<long>"), "toxic_features")
    n, n_toxic = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    counts = known.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(F.sum("toxic").alias("a"), F.count_if(F.col("toxic") == 0).alias("b"))
    # Evidence: by how many standard errors the feature is likelier in toxic documents.
    a, b = F.col("a") / max(n_toxic, 1), F.col("b") / max(n - n_toxic, 1)
    evidence = (a - b) / F.sqrt((F.col("a") + F.col("b") + 1) / max(n, 1) * (1 / max(n_toxic, 1) + 1 / max(n - n_toxic, 1)))
    best = counts.filter("a >= 3").withColumn("evidence", evidence).filter("evidence > 3").orderBy(F.desc("evidence"), "feature").limit(FEATURES)
    features = np.sort(best.select("feature").toArrow()["feature"].to_numpy().view(np.uint64))
    listed = known.select("toxic", F.array_intersect("features", F.lit(features.view(np.int64).tolist()) if len(features) else F.array().cast("array<long>")).alias("f"))
    table = listed.toArrow()  # SAMPLE rows at most
    found = table["f"].combine_chunks()
    rows = np.repeat(np.arange(len(found)), found.value_lengths().to_numpy())
    columns = np.searchsorted(features, found.flatten().to_numpy().view(np.uint64))
    fitted = context.broadcast((features, *fit_weights(rows, columns, table["toxic"].to_numpy().astype(float), len(features))))

    def score(batches):
        finder, (features, bias, weights) = feature_finder(find.value), fitted.value
        for batch in in_slices(batches):
            total = np.full(batch.num_rows, bias)
            if len(features):
                keys, rows = finder(batch.column(1))
                at = np.minimum(np.searchsorted(features, keys), len(features) - 1)
                hit = features[at] == keys
                total += np.bincount(rows[hit], weights[at[hit]], batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-total)))], names=["key", "score"])

    return texts.mapInArrow(score, f"key {kind}, score double").withColumnRenamed("key", key)
