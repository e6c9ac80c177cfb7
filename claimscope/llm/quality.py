"""Document quality by co-training two views of each document.

One classifier sees only the text's content (character and word statistics), the
other only the metadata (source, language, length). Each starts from the labelled
sample; round after round, each labels the unlabelled documents it is surest of
for the other. Both are then calibrated on labelled documents that neither was
trained on, and a third small regression combines the calibrated views.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.llm.samples import fold, label_weights, labelled_sample, labels_of, logistic_fit, sigmoid
from claimscope.llm.words import hash_words, text_bytes

PER_CLASS = 4_000
POOL = 4_000
ROUNDS = 4
SOURCE_SLOTS = 64
LANGUAGE_SLOTS = 16
FEATURES = ["text", "source", "lang"]


@dataclass
class QualityModel:
    """Coefficients over the text view, the metadata view, and both together
    (log-odds of each view); None when the sample lacks one of the labels."""

    text: np.ndarray | None = None
    metadata: np.ndarray | None = None
    combined: np.ndarray | None = None


def text_view(column: pa.Array) -> np.ndarray:
    """Shares of the byte values (square roots), and how often words repeat, end
    in a symbol or are long, for each text."""
    data, rows = text_bytes(column)
    words, first = hash_words(column)
    out = np.zeros((len(column), 260))
    for k in range(len(column)):
        n = rows[k + 1] - rows[k]
        if n:
            out[k, :256] = np.sqrt(np.bincount(data[rows[k]:rows[k + 1]], minlength=256) / n)
        own = words[first[k]:first[k + 1]]
        if len(own):
            out[k, 256:] = (len(np.unique(own)) / len(own), np.mean(own[1:] == own[:-1]) if len(own) > 1 else 0,
                            min(n / len(own) / 10, 3), 1 / len(own))
    return out


def metadata_view(source: pa.Array, language: pa.Array, column: pa.Array) -> np.ndarray:
    """Hashed source and language, and the length of the text by powers of two."""
    _, rows = text_bytes(column)
    out = np.zeros((len(column), SOURCE_SLOTS + LANGUAGE_SLOTS + 24))
    for k, (s, code) in enumerate(zip(source.to_pylist(), language.to_pylist())):
        out[k, zlib.crc32((s or "").encode()) % SOURCE_SLOTS] = 1
        out[k, SOURCE_SLOTS + zlib.crc32((code or "").encode()) % LANGUAGE_SLOTS] = 1
        out[k, SOURCE_SLOTS + LANGUAGE_SLOTS + min(int(rows[k + 1] - rows[k]).bit_length(), 23)] = 1
    return out


def _views(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    text, source, language = (batch.column(name) for name in FEATURES)
    return text_view(text), metadata_view(source, language, text)


def _log_odds(x: np.ndarray, beta: np.ndarray) -> np.ndarray:
    return np.clip(x @ beta[:-1] + beta[-1], -12, 12)


def co_train(views: list[np.ndarray], labels: np.ndarray, held_out: np.ndarray, weights: np.ndarray,
             rounds: int = ROUNDS) -> QualityModel:
    """``labels``: 0, 1, or -1 where unknown; ``held_out`` rows only calibrate.
    ``weights``: what a row with label 0, and one with label 1, counts for."""
    known = (labels >= 0) & ~held_out
    if len(set(labels[known])) < 2:
        return QualityModel()
    given = [np.where(known, labels, -1) for _ in views]
    weight = np.where(labels >= 0, weights[labels], 0.5)  # A pseudo-label counts half of a label.
    models = [logistic_fit(x[known], labels[known], weight[known]) for x in views]
    step = max(1, int((labels < 0).sum()) // (4 * rounds))
    good = np.average(labels[known], weights=weight[known])
    for _ in range(rounds):
        for k, other in ((0, 1), (1, 0)):
            p = sigmoid(_log_odds(views[k], models[k]))
            for value, sure, share in ((1, p, good), (0, 1 - p, 1 - good)):
                open_rows = np.flatnonzero((labels < 0) & (given[other] < 0) & (sure > 0.9))
                best = open_rows[np.argsort(-sure[open_rows], kind="stable")[:max(1, int(step * share))]]
                given[other][best] = value
        models = [logistic_fit(x[y >= 0], y[y >= 0], weight[y >= 0]) for x, y in zip(views, given)]
    rest = held_out & (labels >= 0)
    rest = rest if len(set(labels[rest])) == 2 else known
    odds = [_log_odds(x[rest], m) for x, m in zip(views, models)]
    for k, model in enumerate(models):
        slope, shift = logistic_fit(odds[k][:, None], labels[rest], weight[rest], ridge=0.1)
        models[k] = np.append(model[:-1] * slope, model[-1] * slope + shift)
    both = np.column_stack([_log_odds(x[rest], m) for x, m in zip(views, models)])
    return QualityModel(*models, logistic_fit(both, labels[rest], weight[rest], ridge=0.1))


def _inputs(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       *(F.col(name).cast("string").alias(name) for name in FEATURES))


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS, pool: int = POOL) -> QualityModel:
    """Fit on at most ``per_class`` documents of each label, weighted to the
    proportion of the labels among ``docs``, and about ``pool`` unlabelled ones, chosen
    by the hash of their ids. ``docs``: doc_id, text,
    source, lang; ``labels``: doc_id, quality (1 is good), of which those of other
    documents play no part."""
    labels = labels_of(docs, labels)
    rows = _inputs(docs)
    sample = labelled_sample(rows, labels, "quality", per_class)
    unlabelled = rows.select("doc_id").join(labels.select(F.col("doc_id").cast("bigint").alias("doc_id")), "doc_id", "left_anti")
    chosen = unlabelled.filter("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(pool)
    extra = rows.join(F.broadcast(chosen), "doc_id").withColumn("_label", F.lit(-1))
    sample = sample.unionByName(extra).withColumn("_held_out", fold("doc_id", 4) == 0)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.hstack(_views(batch)).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("_label"), batch.column("_held_out"), pa.array([v.tobytes() for v in values], pa.binary())],
                names=["label", "held_out", "features"])

    found = sample.mapInArrow(features, "label int, held_out boolean, features binary").toPandas()
    if found.empty:
        return QualityModel()
    x = np.stack([np.frombuffer(v, np.float32) for v in found["features"]]).astype(float)
    return co_train([x[:, :260], x[:, 260:]], found["label"].to_numpy(int), found["held_out"].to_numpy(bool),
                    label_weights(labels, "quality", per_class))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """A row for each row of ``docs``: doc_id, text_score, metadata_score and
    score (each 0 to 1, higher is better) and good (score of 0.5 or more). Nulls
    count as empty; without a fitted model all scores are 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            if own.combined is None:
                scores = [np.ones(batch.num_rows)] * 3
            else:
                odds = np.column_stack([_log_odds(x, beta) for x, beta in zip(_views(batch), (own.text, own.metadata))])
                scores = [sigmoid(odds[:, 0]), sigmoid(odds[:, 1]), sigmoid(_log_odds(odds, own.combined))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, scores), pa.array(scores[2] >= 0.5)],
                names=["doc_id", "text_score", "metadata_score", "score", "good"])

    return _inputs(docs).mapInArrow(
        score, "doc_id bigint, text_score double, metadata_score double, score double, good boolean")
