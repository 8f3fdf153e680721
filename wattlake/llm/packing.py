"""Best-fit packing of documents into fixed-length token sequences.

Items and gaps are matched in bulk, longest items first.  Items of one length
are interchangeable, and so are gaps of one size, so a sweep step takes the
smallest gap size that holds the length (its successor in the sorted gaps),
gives the gaps to the items by rank, and moves the gaps to their new size.  The
steps depend on counts per length alone: at most ``capacity`` numbers leave the
cluster, however many items there are.  Spark ranks the items and gives each
its place.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wattlake.llm.storage import number_rows, store
from wattlake.llm.tokens import encoder as encoder_for
from wattlake.llm.words import in_slices


def sweep(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int]]:
    """Place ``counts[length]`` items of each length; items are ranked by ascending length.

    Returns runs (first rank, first sequence, offset): from the first rank on,
    each next item goes to the next sequence at the same offset, until the next run.
    """
    first_rank, rank = {}, 0
    for length in sorted(counts):
        first_rank[length] = rank
        rank += counts[length]
    gaps: dict[int, list[tuple[int, int]]] = {}  # size -> runs of sequences (first, how many)
    sizes: list[int] = []
    runs, opened = [], 0

    def free(size: int, first: int, many: int) -> None:
        if size and many:
            if size not in gaps:
                gaps[size] = []
                insort(sizes, size)
            gaps[size].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = first_rank[length], counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                size = sizes[at]
                first, many = gaps[size].pop()
                if not gaps[size]:
                    del gaps[size], sizes[at]
            else:
                size, first, many = capacity, opened, -(-left // (capacity // length))
                opened += many
            each = size // length
            used = min(many, -(-left // each))
            free(size, first + used, many - used)
            last = used
            for layer in range(each):  # the last layer may fill only some of the gaps
                last = min(used, left)
                if not last:
                    break
                runs.append((rank, first, capacity - size + layer * length))
                rank, left = rank + last, left - last
                if last < used:
                    free(size - layer * length, first + last, used - last)
                    used = last
            else:
                layer = each
            free(size - layer * length, first, used)
    return sorted(runs)


def best_fit(items: DataFrame, capacity: int, length: str = "length", order: list[str] | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: items share sequences of at most ``capacity`` without gaps.

    ``length`` must lie between 1 and ``capacity``; ``order`` names columns that
    tell items of equal length apart, so that a rerun gives the same places.
    Columns called ``sequence_id`` or ``offset`` are replaced; an empty table stays empty.
    """
    ranked = number_rows(items.drop("sequence_id", "offset"), [length, *(order or [])], "_rank")
    counts = {int(r[0]): r[1] for r in ranked.groupBy(length).count().collect()}  # at most `capacity` rows
    if counts and not 0 < min(counts) <= max(counts) <= capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    runs = np.array(sweep(counts, capacity) or [(0, 0, 0)], np.int64)

    @F.pandas_udf("sequence_id long, offset long")
    def place(rank: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(runs[:, 0], rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": runs[run, 1] + rank.to_numpy() - runs[run, 0], "offset": runs[run, 2]})

    return ranked.withColumn("_place", place("_rank")).select(*items.drop("sequence_id", "offset").columns, "_place.*")


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut those over ``capacity``.

    Returns per piece: the key, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length`` and ``ids`` (little-endian unsigned 32-bit).  Every
    piece but the first is full.  A null text is empty: its one piece is the end id.
    """
    end = int(end_id).to_bytes(4, "little")
    kind = docs.schema[key].dataType.simpleString()

    def cut(batches):
        encoder = encoder_for(tokenizer)
        for batch in in_slices(batches, 256):
            rows = []
            for name, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                ids += end
                n = len(ids) // 4
                first = (n - 1) % capacity + 1
                for piece, stop in enumerate(range(first, n + 1, capacity)):
                    start = max(0, stop - capacity) if piece else 0
                    rows.append((name, piece, start, stop - start, ids[4 * start:4 * stop]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows), (batch.schema.field(0).type, pa.int32(), pa.int64(),
                                                            pa.int64(), pa.binary()))],
                names=["key", "piece", "start", "length", "ids"])

    out = docs.select(F.col(key), F.col(text).cast("string")).mapInArrow(
        cut, f"key {kind}, piece int, start long, length long, ids binary")
    return out.withColumnRenamed("key", key)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Where each piece of each document goes, with the checksum of its ids in place of the ids."""
    pieces = token_pieces(docs, tokenizer, capacity, end_id).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return best_fit(store(pieces, "pieces"), capacity, order=["doc_id", "piece"])  # sorting reads its input twice
