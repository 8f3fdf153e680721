"""Streaming sources with fixed schemas.

The broker and event bus are reached through Spark's source formats
(``kafka`` and the like, when their connector is installed); files are the
portable default and what the tests use.  Every source declares its schema,
so a stream never infers one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_stream(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                glob: str | None = None, max_files_per_trigger: int | None = None,
                **options: str) -> DataFrame:
    """Read ``path`` (a folder) as a stream of ``fmt`` files with ``schema``."""
    reader = spark.readStream.format(fmt).schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.options(**options).load(path)
