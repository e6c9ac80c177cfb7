"""Exact ranked search of documents for a set of queries, with ball trees.

A document is a sparse vector of its terms' scores, a query the set of its terms,
and a document's score their inner product. Each few megabytes of documents become a tree
of balls: a node has the centroid of its documents and the largest distance from
it, which bound the score of everything below. A query visits the nodes with the
highest bound first, scores documents in integers at the leaves, and stops once no
bound reaches the worst of its best documents so far.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.llm.contamination import _slices
from claimscope.llm.words import IS_PUNCTUATION, hash_words

# Documents in a leaf of a tree.
LEAF = 64
# Queries are searched for in blocks of about this many bytes of text.
BLOCK_BYTES = 1 << 19
# Room for rounding, as a share of what is rounded; doubles round at 1e-16 a step.
SLACK = 1e-9
TERMS, TOKENS = -1, -2


@dataclass
class Queries:
    """terms: sorted hashes of all terms; own: each query's terms as places in it;
    weights: of each term, once the corpus is counted; with its documents and tokens."""

    ids: list[int | None]
    terms: np.ndarray
    own: list[np.ndarray]
    weights: np.ndarray | None = None
    documents: int = 0
    tokens: int = 0

    @classmethod
    def read(cls, rows: list) -> Queries:
        words: dict = {}
        for item_id, text in rows:
            words.setdefault(item_id, []).append(hash_words(pa.array([text], pa.string()), IS_PUNCTUATION)[0])
        each = [np.unique(np.concatenate(x)) for x in words.values()]
        terms = np.unique(np.concatenate([*each, np.zeros(0, np.uint64)]))
        return cls(list(words), terms, [np.searchsorted(terms, x) for x in each])

    def count(self, docs: DataFrame) -> Queries:
        """Weigh the terms by how few of ``docs`` hold them."""
        shared = docs.sparkSession.sparkContext.broadcast(self.terms)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in (part for batch in batches for part in _slices(batch)):
                sizes, _, term, _ = term_counts(shared.value, part.column(1))
                held = np.bincount(term, minlength=len(shared.value))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([TERMS, TOKENS, *np.flatnonzero(held)], pa.int64()),
                     pa.array([np.count_nonzero(sizes), sizes.sum(), *held[held > 0]], pa.int64())], names=["term", "n"])

        found = {r["term"]: r["n"] for r in docs.mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect()}
        self.documents, self.tokens = found.get(TERMS, 0), found.get(TOKENS, 0)
        self.weights = np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * found.get(k, 0) + 1)))
                                 for k in range(len(self.terms))], np.int64)
        return self


def term_counts(terms: np.ndarray, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(number of terms of each text, text, term, times): the last three for each of
    ``terms`` that a text holds, text by text."""
    words, rows = hash_words(column, IS_PUNCTUATION)
    sizes = np.diff(rows)
    if not len(terms):
        return sizes, *(np.zeros(0, np.int64) for _ in range(3))
    slot = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
    known = terms[slot] == words
    keys, times = np.unique(np.repeat(np.arange(len(sizes)), sizes)[known] * len(terms) + slot[known], return_counts=True)
    return sizes, keys // len(terms), keys % len(terms), times


class BallTree:
    """Documents in the order of the leaves, as rows of a sparse matrix: those of a
    node are neighbours. ``values`` are whole numbers, to be multiplied by the weight
    of their term."""

    def __init__(self, doc_ids: np.ndarray, row: np.ndarray, term: np.ndarray, values: np.ndarray, weights: np.ndarray):
        held, starts = np.unique(row, return_index=True)
        self.width, ends = len(weights), np.append(starts[1:], len(row))
        weighted = values * weights[term].astype(np.float64)
        squares = np.add.reduceat(weighted ** 2, starts) if len(held) else np.zeros(0)

        def entries(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Where the entries of ``rows`` are, and where each row's begin among them."""
            n = ends[rows] - starts[rows]
            first = np.cumsum(n) - n
            return np.repeat(starts[rows] - first, n) + np.arange(n.sum()), first

        def dense(k: int) -> np.ndarray:
            out = np.zeros(self.width)
            out[term[starts[k]:ends[k]]] = weighted[starts[k]:ends[k]]
            return out

        order = np.arange(len(held))
        self.nodes: list[tuple] = []  # (first row, last row + 1, centroid, radius, left child, right child)
        waiting = [(0, len(held), None)] if len(held) else []
        while waiting:
            a, z, parent = waiting.pop()
            rows = order[a:z]
            at, first = entries(rows)
            columns, own = term[at], weighted[at]
            centroid = np.bincount(columns, own, self.width) / len(rows)
            length = centroid @ centroid
            distance = squares[rows] - 2 * np.add.reduceat(own * centroid[columns], first) + length
            radius = math.sqrt(max(distance.max(), 0) + SLACK * (squares[rows].max() + length))
            if parent is not None:
                self.nodes[parent][4 if self.nodes[parent][4] is None else 5] = len(self.nodes)
            self.nodes.append([a, z, centroid, radius, None, None])
            if len(rows) > LEAF:
                # Halve the documents along the line between two that lie far apart.
                far = dense(rows[np.argmax(distance)])
                from_far = squares[rows] - 2 * np.add.reduceat(own * far[columns], first)
                line = far - dense(rows[np.argmax(from_far)])
                half = len(rows) // 2
                order[a:z] = rows[np.argpartition(np.add.reduceat(own * line[columns], first), half)]
                waiting += [(a, a + half, len(self.nodes) - 1), (a + half, z, len(self.nodes) - 1)]
        at, first = entries(order)
        self.doc_ids, self.term, self.values = doc_ids[held[order]], term[at], values[at]
        self.starts = np.append(first, len(at))

    def search(self, own: np.ndarray, weights: np.ndarray, best: dict[int, int], k: int) -> dict[int, int]:
        """The ``k`` best of ``best`` and the documents here (doc_id: score), for the
        query with the terms ``own``."""
        if not self.nodes:
            return best
        mask = np.zeros(self.width, np.int64)
        mask[own] = weights[own]
        reach = math.sqrt(np.count_nonzero(mask))

        def bound(node: int) -> float:
            _, _, centroid, radius, _, _ = self.nodes[node]
            return (centroid[own].sum() + reach * radius) * (1 + SLACK) + 1

        least = min(best.values()) if len(best) == k else 1
        heap = [(-bound(0), 0)]
        while heap and -heap[0][0] >= least:
            a, z, _, _, left, right = self.nodes[heapq.heappop(heap)[1]]
            if left is not None:
                for child in (left, right):
                    if (most := bound(child)) >= least:
                        heapq.heappush(heap, (-most, child))
                continue
            first = self.starts[a]
            part = slice(first, self.starts[z])
            scores = np.add.reduceat(self.values[part] * mask[self.term[part]], self.starts[a:z] - first)
            for at in np.flatnonzero(scores >= least):
                doc_id = int(self.doc_ids[a + at])
                best[doc_id] = max(int(scores[at]), best.get(doc_id, 0))
            best = dict(sorted(best.items(), key=lambda x: (-x[1], x[0]))[:k])
            least = min(best.values()) if len(best) == k else 1
        return best


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents (doc_id, text) for each query (item_id, text).

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased. With N documents that have terms and L terms in them, a term that
    df of them hold weighs w = floor(1000 * ln((2N + 2) / (2 df + 1))). Held tf times
    by a document of n terms it adds w * (10**9 tf div (1000 tf + 8 m)), where
    m = 10 + 90 n N div L; a query's terms count once.

    Returns item_id, rank (from 1), doc_id and score, equal scores by ascending
    doc_id; documents without a term of the query have no rank, and a query without
    terms has no rows. Texts with the same item_id are one query. Rows that repeat a
    doc_id all count in N and L, but are ranked once, by the best of them; rows
    without a doc_id are left out. Queries are sent to all tasks in blocks of
    bounded size, each of which reads the documents twice.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).filter("doc_id is not null")
    items = queries.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("string").alias("text")).filter("text <> ''")
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1

    def search(block: int) -> DataFrame:
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast(Queries.read(rows).count(texts))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = shared.value
            best: list[dict[int, int]] = [{} for _ in own.ids]
            for part in (part for batch in batches for part in _slices(batch)):
                sizes, row, term, times = term_counts(own.terms, part.column(1))
                m = 10 + 90 * sizes * own.documents // max(own.tokens, 1)
                tree = BallTree(part.column(0).to_numpy(), row, term, 10**9 * times // (1000 * times + 8 * m[row]), own.weights)
                best = [tree.search(terms, own.weights, found, k) for terms, found in zip(own.own, best)]
            found = [(item, doc, score) for item, each in zip(own.ids, best) for doc, score in each.items()]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["item_id", "doc_id", "score"])

        return texts.mapInArrow(find, "item_id bigint, doc_id bigint, score bigint")

    found = reduce(DataFrame.unionByName, [search(block) for block in range(blocks)])
    found = found.groupBy("item_id", "doc_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.select("item_id", rank.alias("rank"), "doc_id", "score").filter(F.col("rank") <= k)
