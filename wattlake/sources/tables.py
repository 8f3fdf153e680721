"""Loading the telemetry tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wattlake.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def _file_system(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is a folder of part files, in any store that Spark reads."""
    fs, where = _file_system(spark, path)
    return fs.getFileStatus(where).isDirectory()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark reaches."""
    fs, where = _file_system(spark, path)
    return fs.exists(where)


def subfolders(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of the partition column ``column`` directly under a folder, from its listing alone."""
    fs, where = _file_system(spark, path)
    if not fs.exists(where):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(where) if st.isDirectory()]
    return [n.split("=", 1)[1] for n in names if n.startswith(f"{column}=")]


def check_columns(spark: SparkSession, root: str, name: str) -> None:
    """Fail if the files of a table lack a declared column; a read with the schema would fill it with NULL."""
    lacking = set(TABLES[name].fieldNames()) - set(spark.read.parquet(table_path(root, name)).columns)
    if lacking:
        raise ValueError(f"table {name} lacks {sorted(lacking)}")


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema (no inference)."""
    schema = TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))
