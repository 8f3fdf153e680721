"""Export of history slices as daily CSV files, one per site, sensor and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.functions.names import file_name_for
from wattlake.sources.rawzone import CSV_WRITE, SMALL_FILES, writer_tasks


def with_export_names(slices: DataFrame, sites: DataFrame) -> DataFrame:
    """Add ``file_name`` and ``source``: the meter layout for a site's meter, else the circuit layout."""
    meters = sites.select("site_id", "meter_entity_id")
    is_meter = F.coalesce(F.col("entity_id") == F.col("meter_entity_id"), F.lit(False))
    return (slices.join(meters, "site_id", "left")
            .withColumn("file_name", file_name_for(
                "date", "entity_id", F.when(is_meter, F.lit("meter")).otherwise(F.lit("circuit"))))
            .withColumn("source", F.when(is_meter, F.lit("meter")).otherwise(F.lit("circuits")))
            .drop("meter_entity_id"))


def write_daily_csv(named: DataFrame, root: str) -> None:
    """Write ``root/site_id=<site>/file_name=<name>/`` holding one headed, fully quoted UTF-8 CSV.

    Rows are clustered by file first, so each sensor-day is written by one
    task into one file; NULL fields are written empty.
    """
    (named.repartition(writer_tasks(named.sparkSession), "site_id", "file_name")
     .sortWithinPartitions("site_id", "file_name")
     .select("entity_id", "state", "last_changed", "site_id", "file_name")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("site_id", "file_name").options(**{**CSV_WRITE, **SMALL_FILES, "nullValue": ""}).csv(root))


def export_daily_csv(slices: DataFrame, sites: DataFrame, root: str | None) -> DataFrame:
    """Write the daily files (when ``root`` is given) and return one row per file."""
    named = with_export_names(slices, sites)
    if root is not None:
        write_daily_csv(named, root)
    return (named.groupBy("site_id", "entity_id", "date", "file_name")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("site_id", "entity_id", "date", "file_name", "rows"))
