"""From raw documents to packed token sequences, one stage after the other.

Each stage is a function of (spark, docs, root): it works on all documents that the
stage before it kept and returns a DataFrame.  All but the last return the columns
of ``docs``.  ``run`` writes each stage's result as Parquet in the cluster's shared
folder and hands what it reads back to the next, so a lost executor repeats no
finished stage.

Documents with a null key are judged like others; rows with equal keys share one
fate, as they are the same document.  An empty table passes through empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from wattlake.llm import decontamination, jaccard, packing, pseudonyms, quality, queries
from wattlake.llm.storage import store


def _among(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """``docs`` whose ``doc_id`` is (left_semi) or isn't (left_anti) in ``keys``."""
    keys = keys.select(F.col("doc_id").alias("_key"))
    return docs.join(keys, F.col("doc_id").eqNullSafe(F.col("_key")), how)


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return _among(docs, quality.judge_quality(docs).filter("kept"), "left_semi")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return _among(docs, jaccard.join_similar(docs).filter("doc_id <=> component_id"), "left_semi")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    items = queries.table(spark, root, "benchmark")
    return _among(docs, decontamination.find_copies(docs, items).select("doc_id").distinct(), "left_anti")


def hide_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by linked pseudonyms."""
    out = pseudonyms.pseudonymise(docs, queries.pseudonym_key())
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give every piece of the remaining documents its place in a training sequence."""
    return packing.pack_documents(docs, queries.tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", keep_good),
    ("near_copies", drop_near_copies),
    ("benchmark_copies", drop_benchmark_copies),
    ("personal_data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = queries.table(spark, root, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, root), name)
    return docs
