"""Session conventions shared by every job.

All instants are UTC.  Date and hour arithmetic in the operators assumes a
UTC session time zone; jobs call :func:`prepare_session` before planning.
Work folders (raw zone, serving tables, stream checkpoints) live under the
shared folder that the cluster names in ``spark.checkpoint.dir``; only when
that setting is absent (a local session, a test) is a private folder made.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
# Readings compress well: in a task that sorts or groups them they take 20 times the room or more.
# So tasks get small shares, and more of them as tables grow.
_SHARES = {"spark.sql.files.maxPartitionBytes": "32m", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m"}
#: Parts of a shuffle, at least, before adaptive execution joins the small ones; it cannot divide large ones.
PARTS = 256


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC and switch on adaptive execution, with small shares of work for each task.

    Shares that the session sets itself stay as they are.
    """
    chosen = spark.conf.getAll
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # valid JSON; the last value counts
    if spark.conf.get("spark.sql.adaptive.enabled", "true") != "true":
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    parts = max(PARTS, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    for key, value in (_SHARES | {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(parts)}).items():
        if key not in chosen:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, creating a local one if unset."""
    path = spark.conf.get(_CHECKPOINT_KEY, None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = jdir.get() if jdir.isDefined() else None
    if not path:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="wattlake-")
        spark.conf.set(_CHECKPOINT_KEY, path)
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def work_path(spark: SparkSession, *parts: str, fresh: bool = True) -> str:
    """A folder under the shared directory; ``fresh`` adds a unique run id."""
    base = os.path.join(shared_dir(spark), "wattlake", *parts)
    return os.path.join(base, uuid.uuid4().hex) if fresh else base
