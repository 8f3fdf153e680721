"""The raw zone: exported daily files as landed, and the rows that are current.

Layout on disk (all under one root)::

    files/source=<s>/date=<d>/sensor=<entity>/site_id=<site>/part-*.csv
    landings/batches/batch_id=<n>/part-*.parquet

``files`` holds the three text columns of each exported file (header,
every field quoted, UTF-8).  ``landings`` is a small log: each landing adds one row per
sensor-day it wrote, with the original file name, when it landed and how many rows it had.  A re-landed
sensor-day replaces only its own partition (dynamic partition overwrite),
so other sites, sensors and days are untouched.  Empty text is written as a
quoted empty field and a missing value as ``\\N`` so both survive a round
trip.

A zone that only batch jobs read can hold whole days instead::

    days/source=<s>/date=<d>/part-*.csv

Its files have the same three text columns and, as they hold many sites, the
site.  Their number grows with the days, not with the sensors.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.config import shared_dir
from wattlake.functions.names import file_day
from wattlake.schemas import STATE_CSV
from wattlake.sources.tables import exists, subfolders
from wattlake.sources.updates import read_current, write_updates

log = logging.getLogger(__name__)

PARTITION_COLUMNS = ("source", "date", "sensor", "site_id")
DAY_COLUMNS = ("source", "date")
NULL_MARK = "\u0001NULL\u0001"  # control characters: no state text equals it
CSV_WRITE = {"header": "true", "quoteAll": "true", "encoding": "UTF-8", "nullValue": NULL_MARK, "escape": '"',
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# On a local disk Hadoop starts a process for the mode of every file it creates, and another for its
# checksum file; with many small files that is most of the work.  Other stores ignore these settings.
SMALL_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}
_CSV_READ = {"header": "true", "encoding": "UTF-8", "nullValue": NULL_MARK, "escape": '"', "multiLine": "true",
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def current_rows(raw: DataFrame) -> DataFrame:
    """Rows of the latest landing of each (site_id, file_name); repeats within it stay.

    The latest landing time per file is a partial aggregate over two key
    columns; the semi join keeps raw rows of that landing.  Adaptive
    execution broadcasts the per-file table when it is small and shuffles
    otherwise.
    """
    latest = (raw.groupBy("site_id", "file_name")
              .agg(F.max("landed_at").alias("landed_at")))
    return raw.join(latest, ["site_id", "file_name", "landed_at"], "left_semi").select(*raw.columns)


def with_file_keys(df: DataFrame) -> DataFrame:
    """Add ``date`` (the file day) and ``sensor`` (the entity id) to raw rows."""
    return df.withColumn("date", file_day("file_name")).withColumn("sensor", F.col("entity_id"))


def read_state_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read headed, quoted CSV files as three text columns.

    The header must name the columns (a file lacking the time or state
    column is rejected); a byte-order mark is tolerated.
    """
    return (spark.read.schema(STATE_CSV).options(**_CSV_READ)
            .option("enforceSchema", "false").csv(path))


def writer_tasks(spark: SparkSession) -> int:
    """Number of tasks that write many small files.

    An explicit count keeps adaptive execution from folding little data into one task: the cost is
    per file, not per byte.  Several tasks a core even out how many files each has.
    """
    return max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), 4 * spark.sparkContext.defaultParallelism)


def _layout(spark: SparkSession, root: str, by_day: bool = False) -> tuple[str, tuple[str, ...]]:
    """Where a zone keeps its files, and the columns that name their folders.

    A zone keeps the layout of its first landing; ``by_day`` decides for a new one.
    """
    files, days = os.path.join(root, "files"), os.path.join(root, "days")
    if exists(spark, days) or by_day and not exists(spark, files):
        return days, DAY_COLUMNS
    return files, PARTITION_COLUMNS


def land_raw(raw: DataFrame, root: str, by_day: bool = False) -> DataFrame:
    """Land raw readings so that each re-landed sensor-day replaces its earlier copy.

    ``raw`` has the columns of ``readings_raw``.  The plan works on a small
    log first: one row per file version (a map-side combined aggregate),
    reduced to the latest landing of each file and to files whose landing
    is not older than what the zone holds.  That log is checkpointed (it is
    also what is added to the zone's landing log); the readings are then
    semi-joined to it and written once, in ranges of the partition columns, so
    that few tasks create the same folders.  Errors propagate.  One landing runs at a time.  Returns the landed rows (with ``date`` and
    ``sensor``), lazily.

    A new zone gets a folder for each sensor-day, or with ``by_day`` one for each day.  There a
    re-landed sensor-day is replaced too, by writing its day again with the other sensors' rows.
    """
    spark = raw.sparkSession
    shared_dir(spark)
    (files_root, folders), landings_root = _layout(spark, root, by_day), os.path.join(root, "landings")
    keys = list(PARTITION_COLUMNS)
    versions = (raw.groupBy("site_id", "file_name", "source", "entity_id", "landed_at")
                .agg(F.count(F.lit(1)).alias("rows")))
    latest = versions.groupBy("site_id", "file_name").agg(F.max("landed_at").alias("landed_at"))
    entries = (with_file_keys(versions.join(latest, ["site_id", "file_name", "landed_at"], "left_semi"))
               .select(*keys, "file_name", "landed_at", "rows"))
    landed_before = [int(n) for n in subfolders(spark, os.path.join(landings_root, "batches"), "batch_id")]
    if landed_before:
        # Never replace a sensor-day with an older landing than the one it holds.
        kept = read_landings(spark, root).select(*keys, F.col("landed_at").alias("_kept"))
        older = entries.join(kept, keys).filter(F.col("_kept") > F.col("landed_at")).select(*keys)
        entries = entries.join(older, keys, "left_anti")
    entries = entries.checkpoint()
    if entries.filter(F.col("date").isNull()).limit(1).count() > 0:
        raise ValueError("raw files without a yyyy-MM-dd day at the start of their name")
    incoming = with_file_keys(raw.join(entries.select("site_id", "file_name", "landed_at"),
                                       ["site_id", "file_name", "landed_at"], "left_semi"))
    # A new zone has nothing to replace, so its folders need not be moved in one by one.
    replace = "dynamic" if exists(spark, files_root) else "static"
    rows = incoming.select("entity_id", "state", "last_changed", *keys)
    if folders == DAY_COLUMNS:
        if replace == "dynamic":
            rows = rows.unionByName(_others_of_days(read_zone_files(spark, root), entries)).checkpoint()
        rows = rows.drop("sensor").hint("rebalance", *folders)
    else:
        rows = rows.repartitionByRange(writer_tasks(spark), *keys)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", replace)
     .partitionBy(*folders).options(**CSV_WRITE, **SMALL_FILES).csv(files_root))
    write_updates(entries, max(landed_before, default=-1) + 1, landings_root, _LANDING_SCHEMA, keys)
    return incoming.select(*raw.columns, "date", "sensor")


def _others_of_days(held: DataFrame, entries: DataFrame) -> DataFrame:
    """Held rows of the days that ``entries`` touch, without the sensor-days that they replace."""
    same = [F.col(f"held.{k}").eqNullSafe(F.col(f"new.{k}")) for k in PARTITION_COLUMNS]
    touched = held.join(entries.select(*DAY_COLUMNS).distinct(), list(DAY_COLUMNS), "left_semi")
    return touched.alias("held").join(entries.alias("new"), same, "left_anti").select(*held.columns)


_PARTITION_SCHEMA = "source string, date date, sensor string, site_id string"


_LANDING_SCHEMA = _PARTITION_SCHEMA + ", file_name string, landed_at timestamp, rows bigint"


def read_landings(spark: SparkSession, root: str) -> DataFrame:
    """The landing log: one row per sensor-day file that the zone holds."""
    return read_current(spark, os.path.join(root, "landings"), _LANDING_SCHEMA, PARTITION_COLUMNS)


def read_zone_files(spark: SparkSession, root: str, source: str | None = None, days: list[str] | None = None) -> DataFrame:
    """Landed file rows with their partition columns; only the folders of ``source`` and its ``days`` are listed."""
    path, folders = _layout(spark, root)
    partitions = _PARTITION_SCHEMA if folders == PARTITION_COLUMNS else "site_id string, source string, date date"
    reader = (spark.read.schema(
        "entity_id string, state string, last_changed string, " + partitions)
        .options(**_CSV_READ).option("enforceSchema", "false").option("basePath", path))
    folder = os.path.join(path, f"source={source}")
    rows = reader.csv(path if source is None else [os.path.join(folder, f"date={d}") for d in days] if days else folder)
    if folders == DAY_COLUMNS:
        rows = rows.withColumn("sensor", F.col("entity_id"))
    return rows.select("entity_id", "state", "last_changed", *PARTITION_COLUMNS)


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """Current rows of the raw zone in the shape of ``readings_raw`` plus ``date`` and ``sensor``."""
    files = read_zone_files(spark, root)
    landings = read_landings(spark, root).select(*PARTITION_COLUMNS, "file_name", "landed_at")
    return (files.join(landings, list(PARTITION_COLUMNS))
            .select("site_id", "entity_id", "state", "last_changed", "file_name", "source",
                    "landed_at", "date", "sensor"))


def present_days(spark: SparkSession, root: str, source: str) -> set[str]:
    """Day partitions present for one source, from a directory listing (metadata only)."""
    return set(subfolders(spark, os.path.join(_layout(spark, root)[0], f"source={source}"), "date"))


def read_date_range(spark: SparkSession, root: str, source: str, start: str, end: str) -> DataFrame:
    """Landed rows of one source for file days ``start``..``end`` inclusive.

    Only the folders of these days are listed and opened.  Absent days are logged, not fatal.
    """
    import datetime as dt
    first, last = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    have = present_days(spark, root, source)
    wanted = [str(first + dt.timedelta(days=i)) for i in range(max((last - first).days + 1, 0))]
    missing = [d for d in wanted if d not in have]
    if missing:
        log.warning("no %s files for %d day(s) of %s..%s: %s", source, len(missing), start, end,
                    ", ".join(missing))
    present = [d for d in wanted if d in have]
    if not present:
        return spark.createDataFrame([], "entity_id string, state string, last_changed string, "
                                     + _PARTITION_SCHEMA)
    return read_zone_files(spark, root, source, present).filter(F.col("date").between(F.lit(first), F.lit(last)))


def read_sensor_set(spark: SparkSession, root: str, source: str, sensors: DataFrame,
                    start: str, end: str) -> DataFrame:
    """Landed rows of a set of (site_id, entity_id) sensors over a day range.

    Sensors are a DataFrame, so the set may be large; a listed sensor with
    no files contributes nothing.
    """
    keys = sensors.select("site_id", F.col("entity_id").alias("sensor")).distinct()
    return read_date_range(spark, root, source, start, end).join(keys, ["site_id", "sensor"], "left_semi")


def write_serving_parquet(df: DataFrame, path: str, partition_by: str | None = "date",
                          single_file: bool = False, gathered: bool = False) -> None:
    """Replace the served table; partitioned by ``partition_by`` unless ``single_file``.

    Rows that are ``gathered`` by their partition already are written where they are.
    """
    # Rebalancing gathers each day in few files, however many tasks made its rows, and splits large days.
    writer_df = df.coalesce(1) if single_file else df.hint("rebalance", partition_by) if partition_by and not gathered else df
    writer = writer_df.write.mode("overwrite")
    if partition_by and not single_file:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
