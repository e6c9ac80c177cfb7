"""From raw documents to packed training sequences.

``STAGES`` are applied in order. Each takes (spark, docs, folder), where ``docs``
is what the stage before kept and ``folder`` holds the tables labels and
benchmark, and returns the documents that it keeps; the last returns the packed
pieces. ``run`` writes each result as Parquet and reads it again for the next
stage, so a lost executor never costs more than the stage that is running.

Rows without a doc_id can't be judged by id and stay until packing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.llm.contamination import LEAST_LENGTH, benchmark_passages
from claimscope.llm.duplicates import near_duplicates
from claimscope.llm.jobs import added_tokens, table, vocabulary
from claimscope.llm.packing import pack_sequences
from claimscope.llm.quality import fit_quality, score_quality
from claimscope.llm.toxicity import fit_toxicity, score_toxicity
from claimscope.session import settled, work_dir


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without those whose doc_id is in ``rejected``."""
    return docs.join(settled(rejected.select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    model = fit_toxicity(docs, table(spark, folder, "labels"))
    return without(docs, score_toxicity(docs, model).filter("predicted = 1"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are more likely of low quality than not."""
    model = fit_quality(docs, table(spark, folder, "labels"))
    return without(docs, score_quality(docs, model).filter("not good"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return without(docs, near_duplicates(docs).filter("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that contain a benchmark text. A short text, such as an
    answer of one word, counts only where it is most of the document."""
    found = benchmark_passages(docs, table(spark, folder, "benchmark"))
    return without(docs, found.filter((F.col("end") - F.col("start") >= LEAST_LENGTH) | (F.col("share") > 0.5)))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences of at most 2048 ids."""
    return pack_sequences(docs, vocabulary(), added=added_tokens())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """Apply all stages to the documents in ``path``; stage results are written
    under the session's shared checkpoint folder, a new folder for each run."""
    out = f"{work_dir(spark)}/corpus/{uuid.uuid4().hex}"
    docs = table(spark, path, "documents")
    for number, (name, stage) in enumerate(STAGES):
        stage(spark, docs, path).write.parquet(f"{out}/{number}-{name}")
        docs = spark.read.parquet(f"{out}/{number}-{name}")
    return docs
