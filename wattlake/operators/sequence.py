"""Neighbouring rows of long series without one task per series.

A plain ``Window.partitionBy(series).orderBy(ts)`` sends a whole series to
one task; one sensor of a large site can hold a large share of all rows.
Here each series is cut into fixed time chunks (a day by default: many sensors
report only a few times an hour, so shorter chunks would be as many as rows).  The
window runs per (series, chunk), and the neighbour across a chunk edge
comes from a small table with one row per non-empty chunk (the chunk's
first or last row, a map-side combined aggregate), ordered by chunk.
Joining that table back reuses the window's partitioning, so the big side
is shuffled once.  The series key is carried as one struct column so that
NULL key fields still match.

Rows are ordered by ``ts``, then ``state`` with NULL first; exact
duplicates get an arbitrary but consistent order through ``_rn``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK_SECONDS = 86400


def chunk_of(ts_col: str = "ts", seconds: int = CHUNK_SECONDS):
    micros = F.lit(seconds * 1_000_000)
    return F.floor(F.unix_micros(F.col(ts_col)) / micros).cast("long")


def with_neighbor(df: DataFrame, keys: Sequence[str], cols: Sequence[str], direction: str = "next",
                  ts_col: str = "ts", tie_col: str | None = "state",
                  chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Add ``<direction>_<c>`` for each column ``c`` of the following (or preceding) row.

    Also adds ``_series`` (the key as one struct), ``_chunk`` and ``_rn``
    (position within the chunk); the result stays partitioned by
    (``_series``, ``_chunk``), so further work per chunk needs no shuffle.  The last
    (first) row of a series gets NULLs.  ``ts_col`` must not be NULL.
    """
    if direction not in ("next", "prev"):
        raise ValueError("direction must be 'next' or 'prev'")
    keys = list(keys)
    # The series key travels as one struct: struct equality treats NULL fields as equal, so a
    # series with a NULL key keeps its neighbours, and the equi-join keeps the window's partitioning.
    series = F.struct(*[F.col(k) for k in keys])
    order = [F.col(ts_col)] + ([F.col(tie_col).asc_nulls_first()] if tie_col else [])
    w = Window.partitionBy("_series", "_chunk").orderBy(*order)
    shift = F.lead if direction == "next" else F.lag
    staged = (df.withColumn("_series", series).withColumn("_chunk", chunk_of(ts_col, chunk_seconds))
              .withColumn("_rn", F.row_number().over(w)))
    for c in cols:
        staged = staged.withColumn(f"_in_{c}", shift(c).over(w))
    staged = staged.withColumn("_in_has", shift(F.lit(True)).over(w))

    # One row per non-empty chunk: its first row (for 'next') or last row (for 'prev'), a map-side
    # combined aggregate, then each chunk's neighbour over that small table.
    best = F.min if direction == "next" else F.max
    if list(cols) == [ts_col]:  # a plain minimum needs no order among equal instants, and no sort of the rows
        pick = F.struct(best(ts_col).alias(ts_col))
    else:
        tie = [F.col(tie_col).isNotNull().alias("_n"), F.col(tie_col).alias("_s")] if tie_col else []
        pick = best(F.struct(F.col(ts_col).alias("_t"), *tie, F.struct(*[F.col(c) for c in cols]).alias("_row")))["_row"]
    edge = (df.groupBy(series.alias("_series"), chunk_of(ts_col, chunk_seconds).alias("_chunk"))
            .agg(pick.alias("_edge")))
    cw = Window.partitionBy("_series").orderBy("_chunk")
    across = edge.select("_series", "_chunk", shift("_edge").over(cw).alias("_across"))

    out = staged.join(across, ["_series", "_chunk"], "left")
    has_inside = F.col("_in_has").isNotNull()
    for c in cols:
        out = out.withColumn(f"{direction}_{c}",
                             F.when(has_inside, F.col(f"_in_{c}")).otherwise(F.col(f"_across.{c}")))
    return out.drop("_across", "_in_has", *[f"_in_{c}" for c in cols])


def collapse_copies(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per distinct ``cols`` with its multiplicity ``_copies`` (combined map-side).

    Exact copies of a reading sit next to each other in series order, so they
    add nothing to holds or steps; collapsing them first keeps a reading
    repeated many times from filling one window task.
    """
    # The filter is always true.  It keeps the optimizer from merging this step into a later
    # aggregate, so all that builds on the distinct rows shares one scan and one shuffle.
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")).filter("_copies > 0")
