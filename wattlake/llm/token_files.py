"""Token-id files in patched frame-of-reference blocks.

Layout of one segment (little-endian): the magic ``PFR1``, the counts of tokens
and blocks, then per block its start in the payload, minimum, width and number
of exceptions, then the payload.  A block holds 128 ids as offsets from its
minimum, packed at the width that fits the ``PERCENTILE`` share of them; larger
offsets are stored whole in the block's exception list.  The index of block
starts lets a reader decode any range of ids alone.

Segments are written by Spark's Parquet writer, one row each, with the keys and
lengths of the documents they hold: failed tasks leave nothing behind, and any
store that Spark can write to will do.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark import TaskContext

from wattlake.llm.tokens import encoder as encoder_for
from wattlake.llm.words import in_slices

BLOCK = 128
PERCENTILE = 0.9
SEGMENT_TOKENS = 1 << 20
MAGIC = b"PFR1"
INDEX = np.dtype([("start", "<u4"), ("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1")])


def _bits(values: np.ndarray, width: int) -> np.ndarray:
    """The low ``width`` bits of each value, packed row by row."""
    size = 16 if width <= 16 else 32
    whole = np.unpackbits(values.astype(f">u{size // 8}").view(np.uint8).reshape(len(values), -1), axis=1)
    return np.packbits(whole.reshape(len(values), BLOCK, size)[:, :, size - width:].reshape(len(values), -1), axis=1)


def _unbits(packed: np.ndarray, width: int) -> np.ndarray:
    """Values of rows packed by :func:`_bits`."""
    size = 16 if width <= 16 else 32
    whole = np.zeros((len(packed), BLOCK, size), np.uint8)
    whole[:, :, size - width:] = np.unpackbits(packed, axis=1).reshape(len(packed), BLOCK, width)
    return np.packbits(whole, axis=2).reshape(len(packed), -1).view(f">u{size // 8}").astype(np.uint32)


def encode_segment(ids: np.ndarray) -> bytes:
    """Pack unsigned 32-bit ids; any number of them, none included."""
    blocks = -(-len(ids) // BLOCK)
    grid = np.full(blocks * BLOCK, ids[-1] if len(ids) else 0, np.uint32)
    grid[:len(ids)] = ids
    grid = grid.reshape(blocks, BLOCK)
    index = np.zeros(blocks, INDEX)
    parts: list[bytes] = [b""] * blocks
    if blocks:
        index["minimum"] = grid.min(axis=1)
        rest = grid - index["minimum"][:, None]
        common = np.partition(rest, int(PERCENTILE * (BLOCK - 1)), axis=1)[:, int(PERCENTILE * (BLOCK - 1))]
        index["width"] = np.maximum(1, np.frexp(common.astype(np.float64))[1])  # bits of the value
        over = (rest >> (index["width"] - 1)[:, None]) > 1
        index["exceptions"] = over.sum(axis=1)
        for width in np.unique(index["width"]):
            rows = np.flatnonzero(index["width"] == width)
            for row, packed in zip(rows, _bits(np.where(over[rows], 0, rest[rows]), int(width))):
                parts[row] = packed.tobytes()
        for row in np.flatnonzero(index["exceptions"]):
            at = np.flatnonzero(over[row])
            parts[row] += at.astype(np.uint8).tobytes() + rest[row, at].astype("<u4").tobytes()
        index["start"][1:] = np.cumsum([len(p) for p in parts[:-1]])
    return b"".join([MAGIC, np.array([len(ids), blocks], "<u4").tobytes(), index.tobytes(), *parts])


def decode_segment(data: bytes, first: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``first`` to ``stop`` (all by default), reading only the blocks that hold them."""
    if data[:4] != MAGIC:
        raise ValueError("not a token-id segment")
    total, blocks = np.frombuffer(data, "<u4", 2, 4)
    stop = int(total) if stop is None else min(stop, int(total))
    index = np.frombuffer(data, INDEX, int(blocks), 12)
    payload = np.frombuffer(data, np.uint8, offset=12 + index.nbytes)
    low, high = first // BLOCK, -(-stop // BLOCK)
    if first >= stop:
        return np.zeros(0, np.uint32)
    index = index[low:high]
    out = np.empty((len(index), BLOCK), np.uint32)
    for width in np.unique(index["width"]):
        rows = np.flatnonzero(index["width"] == width)
        size = BLOCK * int(width) // 8
        out[rows] = _unbits(payload[index["start"][rows].astype(np.int64)[:, None] + np.arange(size)], int(width))
    for row in np.flatnonzero(index["exceptions"]):
        at = int(index["start"][row]) + BLOCK * int(index["width"][row]) // 8
        n = int(index["exceptions"][row])
        out[row, payload[at:at + n]] = np.frombuffer(payload[at + n:at + 5 * n].tobytes(), "<u4")
    out += index["minimum"][:, None]
    return out.reshape(-1)[first - low * BLOCK:stop - low * BLOCK]


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, path: str, key: str = "doc_id",
                      text: str = "text") -> None:
    """Encode whole texts, end each with ``end_id`` and write them in ascending order of ``key``.

    A null text is empty, a null key comes first, and rows with equal keys follow
    each other.  An empty table writes no segments.
    """
    kind = docs.schema[key].dataType.simpleString()

    def segments(batches):
        encoder, end, part = encoder_for(tokenizer), int(end_id).to_bytes(4, "little"), TaskContext.get().partitionId()
        keys, lengths, ids, held, first = [], [], [], 0, 0

        def segment():
            data = np.frombuffer(b"".join(ids), "<u4")
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([first], pa.int64()), pa.array([len(data)], pa.int64()),
                 pa.array([keys], pa.list_(key_type)), pa.array([lengths], pa.list_(pa.int64())),
                 pa.array([encode_segment(data)], pa.binary())],
                names=["part", "first", "n_tokens", "keys", "lengths", "ids"])

        for batch in in_slices(batches, 256):
            key_type = batch.schema.field(0).type
            for name, found in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                keys.append(name)
                ids.append(found + end)
                lengths.append(len(ids[-1]) // 4)
                held += lengths[-1]
                if held >= SEGMENT_TOKENS:
                    yield segment()
                    keys, lengths, ids, held, first = [], [], [], 0, first + held
        if keys:
            yield segment()

    (docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
     .repartitionByRange("key").sortWithinPartitions("key")
     .mapInArrow(segments, f"part int, first long, n_tokens long, keys array<{kind}>, lengths array<long>, ids binary")
     .write.parquet(path))


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Per document: the key, ``start`` (ids of all documents before it), ``n_tokens`` and its ``ids``.

    ``ids`` are little-endian unsigned 32-bit.
    """
    files = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    kind = files.schema["keys"].dataType.elementType.simpleString()

    def documents(batches):
        for batch in in_slices(batches, 1):
            names, lengths = batch.column(1).to_pylist()[0], batch.column(2).to_pylist()[0]
            ids = decode_segment(batch.column(3)[0].as_py()).astype("<u4").tobytes()
            ends = np.cumsum(lengths)
            starts = ends - lengths
            for low in range(0, len(names), 512):
                cut = slice(low, low + 512)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[cut], batch.schema.field(1).type.value_type),
                     pa.array(starts[cut] + batch.column(0)[0].as_py()), pa.array(lengths[cut], pa.int64()),
                     pa.array([ids[4 * a:4 * b] for a, b in zip(starts[cut], ends[cut])], pa.binary())],
                    names=["key", "start", "n_tokens", "ids"])

    return (files.join(parts, "part").select(F.col("base") + F.col("first"), "keys", "lengths", "ids")
            .mapInArrow(documents, f"key {kind}, start long, n_tokens long, ids binary").withColumnRenamed("key", key))
