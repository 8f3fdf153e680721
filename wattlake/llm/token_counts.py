"""Token counts of whole texts with a SentencePiece model, without token ids per text.

A text is cut into pre-tokens: runs of spaces with what follows them.  No piece
of the model may hold a space after another character, so pieces never cross
pre-tokens.  Each block of documents counts the pieces of every distinct
pre-token once, joins them to the documents' pre-token frequencies and sums.
The join stays inside the block: shuffling one row per document and distinct
pre-token would move more than the texts themselves.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wattlake.llm.words import in_slices

SPACE = "▁"  # the model's mark for a space
PRE_TOKEN = re.compile(f"{SPACE}+[^{SPACE}]*")
CACHED = 300_000
LONGEST_CACHED = 64


class PieceCounter:
    """Number of pieces that a SentencePiece model gives a text."""

    def __init__(self, model: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(SPACE in p.lstrip(SPACE) for p in pieces) or len(self.model.encode(" a")) < 2:
            raise ValueError("the model joins words or drops spaces; its pre-tokens can't be counted apart")
        self.known: dict[str, int] = {SPACE: 1}

    def count(self, texts: list[str | None]) -> list[int]:
        """Pieces of each text; a null or empty text has none."""
        tables = [Counter(PRE_TOKEN.findall(SPACE + t.replace(" ", SPACE))) if t else {} for t in texts]
        new = list(set().union(*tables).difference(self.known))
        sizes = dict(zip(new, map(len, self.model.encode([p[1:] for p in new], num_threads=1))))  # it adds one space
        if len(self.known) + len(new) > CACHED:
            sizes |= {p: self.known[p] for p in set().union(*tables).intersection(self.known)}
            self.known = {SPACE: 1}
        else:
            self.known.update(sizes)
            sizes = self.known
        out = [sum(n * sizes[p] for p, n in t.items()) for t in tables]
        if sizes is not self.known:
            self.known.update((p, n) for p, n in sizes.items() if len(p) <= LONGEST_CACHED)
        return out


def count_tokens(docs: DataFrame, model: str, limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the key, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Null and empty texts have 0 bytes and 0 tokens.
    """
    kind = docs.schema[key].dataType.simpleString()

    def count(batches):
        counter = PieceCounter(model)
        for batch in in_slices(batches, 256):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counter.count(batch.column(2).to_pylist()), pa.int64())],
                names=["key", "n_bytes", "n_tokens"])

    value = F.col(text).cast("string")
    counts = docs.select(F.col(key), F.coalesce(F.octet_length(value).cast("long"), F.lit(0).cast("long")),
                         value).mapInArrow(count, f"key {kind}, n_bytes long, n_tokens long")
    return counts.withColumnRenamed("key", key).withColumn("over_limit", F.col("n_tokens") > limit)
