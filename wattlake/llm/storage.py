"""Intermediate tables in the cluster's shared folder, and global row numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from wattlake.config import work_path


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back.

    This cuts the lineage: a lost executor costs no earlier stage, and rows keep
    the values they had when written.
    """
    spark = df.sparkSession
    path = work_path(spark, "llm", name)
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    table.stored_at = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`store` made, once all that was built on them is stored itself."""
    for table in tables:
        where = table.sparkSession._jvm.org.apache.hadoop.fs.Path(table.stored_at)
        where.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(where, True)


def number_rows(df: DataFrame, order: list[str], name: str = "row_number") -> DataFrame:
    """Add each row's place (from 0) in the order of the columns ``order``.

    Rows are sorted in ranges, one task each; only the ranges' row counts meet in
    one place.  Rows that are equal in all of ``order`` get adjacent places.  A
    column called ``name``, ``_range`` or ``_place`` is replaced.
    """
    at = F.monotonically_increasing_id()
    rows = store(df.drop(name, "_range", "_place").repartitionByRange(*order).sortWithinPartitions(*order)
                 .withColumns({"_range": F.shiftright(at, 33), "_place": at.bitwiseAND((1 << 33) - 1)}), "numbered")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("_range").agg(F.count("*").alias("_n"))
    first = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    return (rows.join(first, "_range").withColumn(name, F.col("_first") + F.col("_place"))
            .drop("_range", "_place", "_first"))
