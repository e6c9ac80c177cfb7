"""Toxic passages by maximum-scoring segments of token log-odds.

Every word, and every beginning of four or six bytes (for inflected words), has a
log-odds of toxic against clean text, smoothed by a Dirichlet prior in proportion
to its overall frequency. What counts is the lower end of its confidence range (two
standard errors); at 2 or more the word gains it, all other words cost a little,
so that words merely more frequent in one language or topic add nothing. One linear scan then finds all
maximal segments of a text. The score of a segment is judged by the
extreme-value law of maximal segment scores in clean text of that length
(expected number K * n * exp(-lambda * score)), and a logistic curve turns what
the significant segments add up to into the probability of the label.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.llm.samples import label_weights, labelled_sample, labels_of, logistic_fit, sigmoid
from claimscope.llm.words import IS_PUNCTUATION, hash_beginnings, hash_words
from claimscope.session import settled

PER_CLASS = 10_000
PRIOR_SHARE = 0.05
LEAST_ODDS = 2.0
LEXICON = 20_000
COST = 0.1
BEGINNINGS = (4, 6)


@dataclass
class ToxicityModel:
    """words: sorted hashes; gains: their log-odds; decay and scale: lambda and K
    of the extreme-value law; curve: logistic coefficients."""

    words: np.ndarray
    gains: np.ndarray
    decay: float = 1.0
    scale: float = 1.0
    curve: np.ndarray | None = None


def maximal_segments(at: np.ndarray, gains: np.ndarray, cost: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, last word, score) of a text in
    which the words ``at`` (ascending) gain ``gains`` and every other word costs
    ``cost``. Linear: a segment remembers the nearest earlier one that begins lower."""
    found: list[list] = []  # first, last, sum before, sum after, nearest earlier segment that begins lower
    total, last = 0.0, -1
    for k, gain in zip(at.tolist(), gains.tolist()):
        total -= cost * (k - last - 1)
        first, below, total, last = k, total, total + gain, k
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= below:
                j = found[j][4]
            if j < 0 or found[j][3] >= total:
                found.append([first, k, below, total, j])
                break
            first, below = found[j][0], found[j][2]
            del found[j:]
    return [(a, b, high - low) for a, b, low, high, _ in found]


def _tokens(column: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of all words, then of their beginnings; where each row's words begin."""
    words, rows = hash_words(column, IS_PUNCTUATION)
    return [words, *(hash_beginnings(column, n, IS_PUNCTUATION) for n in BEGINNINGS)], rows


def _passages(model: ToxicityModel, column: pa.Array) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
    """For each text: its number of words and its maximal segments."""
    tokens, rows = _tokens(column)
    gains = np.zeros(len(tokens[0]))
    for hashes in tokens if len(model.words) else []:
        slot = np.minimum(np.searchsorted(model.words, hashes), len(model.words) - 1)
        gains = np.maximum(gains, model.gains[slot] * (model.words[slot] == hashes))
    hits = np.flatnonzero(gains)
    bounds = np.searchsorted(hits, rows)
    for k in range(len(rows) - 1):
        at = hits[bounds[k]:bounds[k + 1]]
        yield int(rows[k + 1] - rows[k]), maximal_segments(at - rows[k], gains[at], COST) if len(at) else []


def _evidence(model: ToxicityModel, n_words: int, segments: list) -> tuple[float, list[tuple[int, int, float]]]:
    """Sum of -ln(expected number in clean text) over the significant segments."""
    strong = [(a, b, model.decay * s - np.log(model.scale * max(n_words, 1))) for a, b, s in segments]
    strong = [x for x in strong if x[2] > 0]
    return sum(x[2] for x in strong), strong


def _curve_input(evidence: np.ndarray) -> np.ndarray:
    return np.column_stack([np.log1p(evidence), evidence > 0])


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> ToxicityModel:
    """Fit on at most ``per_class`` documents of each label (columns doc_id, text;
    labels: doc_id, toxic), weighted to the proportion of the labels among ``docs``.
    Labels of other documents play no part. Only a bounded lexicon and a number for
    each sampled document reach the driver. Without both labels, nothing is ever toxic."""
    labels = labels_of(docs, labels)
    sample = labelled_sample(docs.select("doc_id", F.col("text").cast("string").alias("text")), labels, "toxic", per_class)
    sample = settled(sample.groupBy(F.sha2("text", 256).alias("_text")).agg(
        F.max("_label").alias("_label"), F.first("text").alias("text")).select("_label", "text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, rows = _tokens(batch.column(1))
            toxic = np.repeat(batch.column(0).to_numpy(), np.diff(rows))
            for words, label in itertools.product(tokens, (0, 1)):
                word, n = np.unique(words[toxic == label], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(word.view(np.int64)), pa.array(n * (label == 0)), pa.array(n * (label == 1))],
                    names=["word", "clean", "toxic"])

    counts = sample.mapInArrow(count, "word bigint, clean bigint, toxic bigint").groupBy("word").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    totals = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    n_clean, n_toxic = (float(x or 0) for x in totals)
    if not n_clean or not n_toxic:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0))
    weights = label_weights(labels, "toxic", per_class)
    of_clean, of_toxic = (float(w) for w in weights)
    prior = (F.col("clean") * of_clean + F.col("toxic") * of_toxic) * PRIOR_SHARE
    all_prior = (n_clean * of_clean + n_toxic * of_toxic) * PRIOR_SHARE
    toxic, clean = F.col("toxic") * of_toxic + prior, F.col("clean") * of_clean + prior
    odds = F.log(toxic / (n_toxic * of_toxic + all_prior - toxic)) - F.log(clean / (n_clean * of_clean + all_prior - clean))
    # A weight makes no count more certain: the variance of a weighted count has its square.
    variance = ((F.col("toxic") * of_toxic ** 2 + prior) / (toxic * toxic)
                + (F.col("clean") * of_clean ** 2 + prior) / (clean * clean))
    lexicon = (counts.filter("toxic > 1").withColumn("odds", odds - 2 * F.sqrt(variance))
               .filter(F.col("odds") >= LEAST_ODDS).orderBy(F.desc("odds"), "word").limit(LEXICON).toPandas())
    words = lexicon["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    model = ToxicityModel(words[order], np.minimum(lexicon["odds"].to_numpy(float)[order], 8.0))
    if not len(words):
        return model

    # lambda solves: mean of exp(lambda * score) over the words of clean text = 1.
    share = (lexicon["clean"].to_numpy(float)[order] + 0.5) / (n_clean + 1)
    low, high = 1e-6, 50.0
    for _ in range(80):
        middle = (low + high) / 2
        mean = (share * np.exp(middle * model.gains)).sum() + (1 - share.sum()) * np.exp(-middle * COST)
        low, high = (middle, high) if mean < 1 else (low, middle)
    model.decay = low

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(n, [x[2] for x in found]) for n, found in _passages(model, batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.list_(pa.float64()))],
                names=["label", "n", "scores"])

    seen = sample.mapInArrow(best, "label int, n bigint, scores array<double>").toPandas()
    clean = seen[seen["label"] == 0]
    # K: as many segments above the typical score in clean text as were seen there.
    scores = np.concatenate([*clean["scores"], np.zeros(0)])
    level = np.median(scores) if len(scores) else 1.0
    model.scale = max((scores >= level).sum(), 0.5) / max(clean["n"].sum(), 1) * np.exp(model.decay * level)
    evidence = np.array([_evidence(model, n, [(0, 0, s) for s in found])[0] for n, found in zip(seen["n"], seen["scores"])])
    label = seen["label"].to_numpy(int)
    model.curve = logistic_fit(_curve_input(evidence), label, weights[label], ridge=0.1)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """A row for each row of ``docs`` (doc_id, text): doc_id, score (0 to 1),
    predicted (1 at a score of 0.5 or more) and passages, the significant ones:
    first and last word (from 0; words are runs of letters and digits) and minus
    the logarithm of the number expected by chance. Null and empty texts have no
    passages and the lowest score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            found = [_evidence(own, n, segments) for n, segments in _passages(own, batch.column(1))]
            evidence = np.array([x[0] for x in found], float)
            scores = (np.zeros(len(found)) if own.curve is None
                      else sigmoid(_curve_input(evidence) @ own.curve[:-1] + own.curve[-1]))
            passages = [[{"first": a, "last": b, "strength": float(s)} for a, b, s in x[1]] for x in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32)),
                 pa.array(passages, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("strength", pa.float64())])))],
                names=["doc_id", "score", "predicted", "passages"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        score, "doc_id bigint, score double, predicted int, "
               "passages array<struct<first: bigint, last: bigint, strength: double>>")
