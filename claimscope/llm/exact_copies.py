"""Exact copies among documents, found by progressive refinement.

Texts can be equal only if they have the same length, and then only if they begin
alike. So rows are grouped by length, then by a hash of their beginning, and only
documents that still share both with another one have their whole text hashed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.llm.graph import stored

# Characters of a text whose hash is compared before whole texts are.
BEGINNING = 128


def _with_company(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows that share ``keys`` with another row."""
    shared = rows.groupBy(*keys).agg(F.count("*").alias("rows")).filter("rows > 1").select(*keys)
    return rows.join(shared, list(keys), "left_semi")


def exact_copies(docs: DataFrame, beginning: int = BEGINNING) -> DataFrame:
    """Groups of documents (doc_id, text) with equal texts, compared without any
    change; a null text counts as empty.

    Returns a row per document: doc_id, keep_id (the largest doc_id of its group,
    which stays), group_size and kept. Rows that repeat both doc_id and text count
    once, and rows without a doc_id are left out.

    Whole texts are shuffled by doc_id and only where many are left to compare, so
    a text that a large share of all documents repeats is spread evenly.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).filter("doc_id is not null")
    size = F.octet_length("text")
    rows = stored(texts.select("doc_id", size.alias("size"), F.xxhash64(F.substring("text", 1, beginning)).alias("begins")))
    left = stored(_with_company(_with_company(rows, "size"), "size", "begins").select("doc_id").distinct())
    alone = rows.join(left, "doc_id", "left_anti").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), F.lit(True).alias("kept"))
    whole = stored(texts.join(left, "doc_id", "left_semi").select("doc_id", F.sha2("text", 256).alias("hash")).distinct())
    groups = whole.groupBy("hash").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return alone.unionByName(whole.join(groups, "hash").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept")))
