"""The operators of this subpackage applied to the tables of a folder.

Each job takes (spark, folder) and reads the whole table. The folder of public
tokenizer vocabularies defaults to the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import json
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.llm.contamination import benchmark_passages
from claimscope.llm.duplicates import near_duplicates
from claimscope.llm.exact_copies import exact_copies
from claimscope.llm.html_text import visible_text
from claimscope.llm.language_model import language_model_scores
from claimscope.llm.packing import pack_sequences
from claimscope.llm.quality import fit_quality, score_quality
from claimscope.llm.ranked_search import ranked_documents
from claimscope.llm.samples import fold
from claimscope.llm.token_links import token_links
from claimscope.llm.toxicity import fit_toxicity, score_toxicity


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary(folder: str | None = None) -> str:
    """The byte-level vocabulary file (token and rank on each line)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_text()


def added_tokens(folder: str | None = None) -> dict[str, int]:
    """The tokens that the byte-level vocabulary has beside its ranks, and their ids."""
    listed = json.loads(Path(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text())["added_tokens"]
    return {token["content"]: token["id"] for token in listed}


def page_texts(spark: SparkSession, path: str) -> DataFrame:
    """The visible text of all pages."""
    return visible_text(table(spark, path, "pages"))


def document_likelihoods(spark: SparkSession, path: str) -> DataFrame:
    """Log-probability of all documents; a tenth is kept from training for evaluation."""
    docs, held_out = table(spark, path, "documents"), fold("doc_id", 10) == 0
    scored = language_model_scores(docs, docs.filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packed_documents(spark: SparkSession, path: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 ids, a row a piece."""
    return pack_sequences(table(spark, path, "documents"), vocabulary(), with_ids=False, added=added_tokens()).drop("ids")


def contaminated_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every occurrence of a benchmark text in the documents."""
    return benchmark_passages(table(spark, path, "documents"), table(spark, path, "benchmark"))


def near_duplicate_documents(spark: SparkSession, path: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates(table(spark, path, "documents"))


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """Quality scores of all documents; a fifth is kept from the fit for evaluation."""
    docs = table(spark, path, "documents")
    model = fit_quality(docs.filter(fold("doc_id", 5) != 0), table(spark, path, "labels"))
    return score_quality(docs, model).withColumn("held_out", fold("doc_id", 5) == 0)


def document_toxicity(spark: SparkSession, path: str) -> DataFrame:
    """Toxicity scores of all documents; a fifth is kept from the fit for evaluation."""
    docs = table(spark, path, "documents")
    model = fit_toxicity(docs.filter(fold("doc_id", 5) != 0), table(spark, path, "labels"))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted", "passages")


def benchmark_neighbours(spark: SparkSession, path: str) -> DataFrame:
    """The ten best documents for each benchmark text."""
    return ranked_documents(table(spark, path, "documents"), table(spark, path, "benchmark"))


def copied_documents(spark: SparkSession, path: str) -> DataFrame:
    """The group of exact copies that each document belongs to, with the SHA-256 of
    its text (ids are unique in the table)."""
    docs = table(spark, path, "documents")
    digests = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return exact_copies(docs).join(digests, "doc_id")


def tokenizer_links(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """How the ids of a byte-level and a piece vocabulary correspond in each document."""
    model = Path(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    return token_links(table(spark, path, "documents"), vocabulary(folder), model)
