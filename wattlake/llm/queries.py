"""The operators of this package applied to the tables of a folder, as functions of (spark, root)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from wattlake.config import work_path
from wattlake.llm import (decontamination, jaccard, merkle, packing, pseudonyms, ranked_search, scoring, sharding, token_counts,
                          token_files, toxicity, urls)

SITE_RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"),
              ("com", "/de/", "block"))


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key() -> str:
    """The secret behind the pseudonyms: WATTLAKE_PSEUDONYM_KEY, or a public one for trials."""
    return os.environ.get("WATTLAKE_PSEUDONYM_KEY", "wattlake")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 0.8 of their five-word shingles."""
    return jaccard.join_similar(table(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Places of all documents' tokens in sequences of at most 2048."""
    return packing.pack_documents(table(spark, root, "documents"), tokenizer("byte_bpe_50k.json"))


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids to files, read them back, and give each document's place and checksum."""
    path = work_path(spark, "llm", "tokens")
    token_files.write_token_files(table(spark, root, "documents"), tokenizer("word_bpe_49k.json"), 1, path)
    return token_files.read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4096 tokens."""
    return token_counts.count_tokens(table(spark, root, "documents"), tokenizer("piece_bpe_32k.model"), 4096)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of every document, learnt from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return scoring.score_texts(table(spark, root, "documents"), held_out)


def pseudonymous_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with the personal data in their texts replaced by linked pseudonyms."""
    return pseudonyms.pseudonymise(table(spark, root, "documents"), pseudonym_key(), count="n_values")


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible shuffle of all documents into 40 shards whose counts differ by at most one."""
    text = F.col("text").cast("string")
    rows = table(spark, root, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"), F.lit("rows").alias("law"))
    return sharding.assign_shards(rows, 40, ["doc_id", "text_crc32", "size"]).withColumn("grown_shard", F.lit(None).cast("int"))


def benchmark_copies(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold whole or edited benchmark passages; clean documents have no row."""
    return decontamination.find_copies(table(spark, root, "documents"), table(spark, root, "benchmark"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, by site rules first and patterns for unwanted content else."""
    rules = [urls.site_rule(*r) for r in SITE_RULES] + [urls.pattern_rule(p) for p in urls.UNWANTED]
    return urls.judge_urls(table(spark, root, "pages").select("page_id", "url"), rules).drop("url")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learnt from four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = toxicity.score_toxicity(table(spark, root, "documents"), table(spark, root, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Digests, roots and proofs of all documents; copies of a seventh are presented with a wrong length and must fail."""
    wrong = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    claimed = {"n_chars": F.when(wrong, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}
    return merkle.manifest(table(spark, root, "documents"), ["doc_id", "source", "lang", "n_chars", "text"], claimed=claimed)


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that share the most telling terms with each benchmark item."""
    return ranked_search.search(table(spark, root, "benchmark"), table(spark, root, "documents"), 50)
