"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.session import settled


def fold(doc_id: str, folds: int) -> Column:
    """The document's fold, 0 to ``folds`` - 1, from the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds


def labels_of(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The labels of documents in ``docs``: no others may shape what is fitted on them."""
    ids = docs.select(F.col("doc_id").cast("bigint").alias("doc_id")).distinct()
    return settled(labels.withColumn("doc_id", F.col("doc_id").cast("bigint")).join(ids, "doc_id", "left_semi"))


def _labelled(labels: DataFrame, label: str) -> DataFrame:
    """_id and _label of every id with the label 0 or 1 in column ``label``."""
    known = (labels.select(F.col("doc_id").cast("bigint").alias("_id"), F.col(label).cast("int").alias("_label"))
             .filter("_id is not null and _label in (0, 1)"))
    known = known.groupBy("_id").agg(F.min("_label").alias("_label"), F.max("_label").alias("_most"))
    return known.filter("_label = _most").drop("_most")


def label_weights(labels: DataFrame, label: str, per_class: int) -> np.ndarray:
    """What a document of ``labelled_sample`` counts for with label 0 and with label
    1, so that both have the proportion that they have in all of ``labels``. The
    label that is sampled more densely counts 1."""
    sizes = {row["_label"]: row["count"] for row in _labelled(labels, label).groupBy("_label").count().collect()}
    stands_for = np.array([max(sizes.get(value, 0) / per_class, 1.0) for value in (0, 1)])
    return stands_for / stands_for.min()


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Documents with label 0 or 1 in column ``label``, at most ``per_class`` of
    each: those whose ids have the smallest hashes. The chosen ids, at most twice
    ``per_class``, are broadcast, so the documents are only scanned.

    The result has the columns of ``docs`` and _label. Labels that are null or
    neither 0 nor 1, and ids with contradicting labels, are left out.
    """
    known = _labelled(labels, label)
    chosen = reduce(DataFrame.unionByName, [
        known.filter(F.col("_label") == value).orderBy(F.xxhash64("_id"), "_id").limit(per_class) for value in (0, 1)])
    return docs.join(F.broadcast(chosen), docs["doc_id"] == F.col("_id")).drop("_id")


def logistic_fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, ridge: float = 1.0) -> np.ndarray:
    """Coefficients of a logistic regression, the constant last, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))]).astype(np.float64)
    weight = np.ones(len(y)) if weight is None else weight
    beta = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(25):
        p = sigmoid(x @ beta)
        slope = x.T @ (weight * (p - y)) + penalty * beta
        curve = (x * (weight * p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        beta -= step * min(1.0, 5.0 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return beta


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
