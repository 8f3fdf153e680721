"""Shared inputs of the query plans: the given tables and the frames derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.config import prepare_session
from wattlake.operators import clean, energy, events, resample
from wattlake.sources import rawzone
from wattlake.sources.tables import load_table


class Inputs:
    """Lazily built frames over one folder of tables (nothing runs until an action).

    With ``as_of`` files that landed and messages that arrived from that instant on are left out.
    """

    _ARRIVAL = {"readings_raw": "landed_at", "wire_messages": "enqueued_at"}

    def __init__(self, spark: SparkSession, root: str, as_of: str | None = None):
        self.spark = prepare_session(spark)
        self.root = root
        self.as_of = as_of

    def table(self, name: str) -> DataFrame:
        df = load_table(self.spark, self.root, name)
        if self.as_of and name in self._ARRIVAL:
            df = df.filter(F.col(self._ARRIVAL[name]) < F.lit(self.as_of).cast("timestamp"))
        return df

    def current(self, source: str | None = None) -> DataFrame:
        """Rows of the latest landing of every raw file (of one source when given).

        All landings of a file share its source, so filtering the source first
        is exact and lets both scans push the predicate into Parquet.
        """
        raw = self.table("readings_raw")
        if source is not None:
            raw = raw.filter(F.col("source") == source)
        return rawzone.current_rows(raw)

    def current_keyed(self) -> DataFrame:
        return rawzone.with_file_keys(self.current())

    def typed(self, source: str | None = None) -> DataFrame:
        return clean.typed_readings(self.current(source))

    def typed_all_landings(self, source: str | None = None) -> DataFrame:
        """Typed readings of every landing, with ``landed_at`` (for landing-aware aggregates)."""
        raw = self.table("readings_raw")
        if source is not None:
            raw = raw.filter(F.col("source") == source)
        return clean.typed_readings(raw, keep=("landed_at",))

    def latest_landings(self, source: str | None = None) -> DataFrame:
        raw = self.table("readings_raw")
        if source is not None:
            raw = raw.filter(F.col("source") == source)
        return raw.groupBy("site_id", "file_name").agg(F.max("landed_at").alias("landed_at"))

    def rollup(self, source: str, seconds: int, align: str = "floor", digits: int | None = 2,
               with_date: bool = True) -> DataFrame:
        """Bucket means over current rows, aggregated before the landing filter."""
        return resample.resample_latest_landing(self.typed_all_landings(source), self.latest_landings(source),
                                                seconds, align, digits, with_date=with_date)

    def meter_rollup(self) -> DataFrame:
        return self.rollup("meter", 60)

    def pieces(self) -> DataFrame:
        return energy.energy_intervals(self.typed(), self.table("sites"))

    def changes(self) -> DataFrame:
        """Valid state changes of allowed entities, from the event table."""
        return events.valid_allowed_changes(self.table("bus_events"), self.table("stream_filters"))

    def decoded(self) -> DataFrame:
        return events.decode_events(self.table("wire_messages"))
