"""Reproducible shuffle into shards: a keyed permutation of global row numbers.

A four-round Feistel network permutes the smallest even-bit range that holds
all row numbers; numbers that leave the table's range walk on along their cycle
until they return.  The permuted number n gives shard ``n % shards`` and slot
``n // shards``, so shard sizes differ by at most one, and the place of any row
can be computed from its number and the key alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from wattlake.llm.storage import number_rows
from wattlake.llm.words import mix

ROUNDS = 4


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A permutation of 0 to ``size`` - 1, applied to ``numbers``."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    bits, mask = np.uint64(half), np.uint64((1 << half) - 1)
    keys = mix(np.uint64(key % (1 << 64)) + np.arange(1, ROUNDS + 1, dtype=np.uint64))
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> bits, out[walking] & mask
        for k in keys:
            left, right = right, left ^ (mix(right ^ k) & mask)
        out[walking] = left << bits | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def assign_shards(rows: DataFrame, shards: int, order: list[str], key: int = 0) -> DataFrame:
    """Add ``shard`` (int) and ``slot`` (long, gapless from 0 in each shard).

    ``order`` must tell rows apart for a rerun to give the same places; equal rows
    share adjacent numbers in any order.  Columns called ``shard`` or ``slot`` are replaced.
    """
    numbered = number_rows(rows.drop("shard", "slot"), order, "_number")
    size = numbered.count()

    @F.pandas_udf("long")
    def place(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), size, key))

    return (numbered.withColumn("_number", place("_number"))
            .withColumn("shard", (F.col("_number") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("_number") / shards).cast("long")).drop("_number"))
