"""Benchmark passages inside documents, also with some edits.

A passage of m characters that occurs with at most k edits shares at least
m - q + 1 - k*q of its q-grams with the document, all on nearby diagonals
(position in the document less position in the passage). So each document is
scanned once for q-grams of the benchmark, hits are counted per passage in
overlapping bands of diagonals, and only bands that reach the bound are aligned.

Texts are compared with A-Z lower-cased and each run of white space as one space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.llm.words import BASE, BASE_INVERSE, IS_PUNCTUATION, IS_SPACE, powers, text_bytes

Q = 8
EDIT_SHARE = 0.08
LEAST_LENGTH = 40
ITEMS_PER_BLOCK = 20_000
TABLE_BITS = 22
# Bytes of text searched at once; only a single longer text takes more. With more than
# about ITEMS_AT_ONCE passages to find, fewer bytes, since each of them can match.
BYTES_AT_ONCE = 1 << 22
ITEMS_AT_ONCE = 500
_bytes = np.arange(256, dtype=np.uint8)
PLAIN = np.where(IS_SPACE, 32, np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes)).astype(np.uint8)


def normalized(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(plain bytes, start of each row in them, original position of each byte)."""
    plain = PLAIN[data]
    keep = np.ones(len(plain), dtype=bool)
    keep[1:] = (plain[1:] != 32) | (plain[:-1] != 32)
    keep[rows[:-1][rows[:-1] < len(plain)]] = True
    at = np.flatnonzero(keep)
    return plain[at], np.searchsorted(at, rows), at


def grams(plain: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on, as one number."""
    if len(plain) < Q:
        return np.zeros(0, np.uint64)
    return np.ndarray((len(plain) - Q + 1,), dtype="<u8", buffer=np.ascontiguousarray(plain).tobytes(), strides=(1,)).copy()


def _slot(gram: np.ndarray) -> np.ndarray:
    return (gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)


@dataclass
class PassageIndex:
    """Q-grams of a block of passages, sorted, with the passage and position of each;
    short: the passages of under 40 bytes with their ids."""

    ids: list[int]
    passages: list[bytes]
    gram: np.ndarray
    passage: np.ndarray
    position: np.ndarray
    seen: np.ndarray
    short: dict[bytes, list[int]]

    @classmethod
    def build(cls, ids: list[int], texts: list[str]) -> PassageIndex:
        data, rows = text_bytes(pa.array(texts, pa.string()))
        plain, starts, _ = normalized(data, rows)
        own = [plain[a:b].tobytes().strip(b" ") for a, b in zip(starts[:-1], starts[1:])]
        kept = [k for k, text in enumerate(own) if len(text) >= LEAST_LENGTH]
        short: dict[bytes, list[int]] = {}
        for k, text in enumerate(own):
            if 0 < len(text) < LEAST_LENGTH and ids[k] not in short.setdefault(text, []):
                short[text].append(ids[k])
        own = [own[k] for k in kept]
        each = [grams(np.frombuffer(text, np.uint8)) for text in own]
        gram = np.concatenate([*each, np.zeros(0, np.uint64)])
        passage = np.repeat(np.arange(len(own)), [len(g) for g in each])
        position = np.concatenate([*(np.arange(len(g)) for g in each), np.zeros(0, np.int64)]).astype(np.int64)
        order = np.argsort(gram, kind="stable")
        seen = np.zeros(1 << TABLE_BITS, dtype=bool)
        seen[_slot(gram)] = True
        return cls([ids[k] for k in kept], own, gram[order], passage[order], position[order], seen, short)


def aligned(passage: bytes, region: bytes, budget: int) -> tuple[int, int, int] | None:
    """(edits, start, end) of the best place of ``passage`` in ``region`` with at
    most ``budget`` edits. Each row of the alignment holds only the diagonals that
    the region and the budget leave open."""
    found = region.find(passage)
    if found >= 0:
        return 0, found, found + len(passage)
    text, m = np.frombuffer(region, np.uint8), len(passage)
    width = len(text) - m + 2 * budget + 1  # diagonals -budget ... len(text) - m + budget
    if width <= 0:
        return None
    diagonals = np.arange(width) - budget
    far, steps = 1 << 40, np.arange(width)
    padded = np.zeros(width + m + 1, np.uint8)
    padded[budget:budget + len(text)] = text[:len(padded) - budget]
    # A cell is edits * 2**20 + start, so that the smallest also tells where it began.
    row = np.where(diagonals >= 0, diagonals, far)
    for i in range(m):
        column = diagonals + i + 1
        cost = np.where(padded[i:i + width] == passage[i], 0, 1 << 20)
        new = row + cost
        new[:-1] = np.minimum(new[:-1], row[1:] + (1 << 20))
        new = np.where((column >= 0) & (column <= len(text)), new, far)
        row = np.minimum.accumulate(new - (steps << 20)) + (steps << 20)
    row = np.where((diagonals + m >= 0) & (diagonals + m <= len(text)), row, far)
    best = int(np.argmin(row))
    edits, start = int(row[best]) >> 20, int(row[best]) & ((1 << 20) - 1)
    return (edits, start, int(diagonals[best]) + m) if edits <= budget else None


def _hashes(data: np.ndarray) -> np.ndarray:
    """Sums, up to each byte, of a polynomial modulo 2**64 of the bytes."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data))[:len(data)])])


def _short_matches(index: PassageIndex, column: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
    """(row, item id, 0, first and last byte in the original text + 1) of the short
    passages, where they stand as whole words."""
    data, rows = text_bytes(column)
    plain, starts, at = normalized(data, rows)
    if not len(plain) or not index.short:
        return
    inside = ~IS_PUNCTUATION[plain]
    edge = np.ones(len(plain) + 1, dtype=bool)  # No word goes on across these places.
    edge[1:-1] = ~(inside[1:] & inside[:-1])
    edge[starts] = True
    sums, back, places = _hashes(plain), powers(BASE_INVERSE, len(plain)), np.flatnonzero(edge[:-1])
    for length in sorted({len(text) for text in index.short}):
        wanted = np.array([_hashes(np.frombuffer(text, np.uint8))[-1] for text in index.short if len(text) == length])
        first = places[places + length <= len(plain)]
        first = first[edge[first + length]]
        for a in first[np.isin((sums[first + length] - sums[first]) * back[first], wanted)].tolist():
            row, z = int(np.searchsorted(starts, a, side="right")) - 1, a + length
            for item in index.short.get(plain[a:z].tobytes(), []) if z <= starts[row + 1] else []:
                yield row, item, 0, int(at[a] - rows[row]), int(at[z - 1] - rows[row]) + 1


def _matches(index: PassageIndex, column: pa.Array, edit_share: float) -> Iterator[tuple[int, int, int, int, int]]:
    """(row, passage, edits, first and last byte in the original text + 1)."""
    data, rows = text_bytes(column)
    plain, starts, at = normalized(data, rows)
    gram = grams(plain)
    hits = np.flatnonzero(index.seen[_slot(gram)])
    low = np.searchsorted(index.gram, gram[hits], side="left")
    n = np.searchsorted(index.gram, gram[hits], side="right") - low
    hits, low, n = hits[n > 0], low[n > 0], n[n > 0]
    entry = np.repeat(low - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum()) if len(n) else low
    where, passage, position = np.repeat(hits, n), index.passage[entry], index.position[entry]

    lengths = np.array([len(p) for p in index.passages], dtype=np.int64)
    budgets = (lengths * edit_share).astype(np.int64)
    half = budgets[passage] + 1
    span = len(plain) + int(lengths.max(initial=0)) + 3
    band = (where - position + int(lengths.max(initial=0))) // half + 1
    needed = np.maximum(lengths - Q + 1 - budgets * Q, 1)
    # Each hit counts in the band that begins at or before it and in the one before.
    keys, counts = np.unique(np.concatenate([passage * span + band, passage * span + band - 1]), return_counts=True)
    strong = counts >= needed[keys // span]
    done: dict[tuple[int, int], int] = {}
    for key in keys[strong].tolist():
        k, b = divmod(key, span)
        step, m = int(budgets[k]) + 1, int(lengths[k])
        begin = (b - 1) * step - int(lengths.max())
        row = int(np.searchsorted(starts, max(begin + m // 2, 0), side="right")) - 1
        for row in {min(max(r, 0), len(column) - 1) for r in (row - 1, row, row + 1)}:
            first, last = max(begin - step, int(starts[row]), done.get((row, k), 0)), min(begin + 3 * step + m, int(starts[row + 1]))
            if last - first < m - step:
                continue
            found = aligned(index.passages[k], plain[first:last].tobytes(), int(budgets[k]))
            if found and found[2] > found[1]:
                edits, a, z = found
                done[row, k] = first + z
                yield row, k, edits, int(at[first + a] - rows[row]), int(at[first + z - 1] - rows[row]) + 1


def _slices(batch: pa.RecordBatch, most: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of whole rows of at most ``most`` bytes of text, or one row."""
    _, starts = text_bytes(batch.column(1))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + most, side="right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """Where documents (doc_id, text) contain a whole benchmark text (item_id,
    text) with at most ``edit_share`` of its length in edits.

    Returns a row per occurrence: doc_id, item_id, edits, start and end (in UTF-8
    bytes of the document's text) and share (of the document's bytes). Benchmark texts of under 40 bytes are found only
    unedited and as whole words; null and empty texts are left out. The benchmark is a
    query set: its texts are read in blocks of about 20,000 and each block is
    sent to all tasks and searched for in every document.
    """
    items = (benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("string").alias("text"))
             .filter("text is not null").distinct())
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    blocks = max(1, -(-items.count() // ITEMS_PER_BLOCK))
    schema = "doc_id bigint, item_id bigint, edits int, start bigint, end bigint, share double"

    def search(block: int) -> DataFrame:
        own = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        shared = docs.sparkSession.sparkContext.broadcast(PassageIndex.build([r[0] for r in own], [r[1] for r in own]))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = shared.value
            most = BYTES_AT_ONCE * ITEMS_AT_ONCE // max(ITEMS_AT_ONCE, len(index.passages))
            for batch in (part for batch in batches for part in _slices(batch, most)):
                found = [(row, index.ids[k], *x) for row, k, *x in _matches(index, batch.column(1), edit_share)] if index.passages else []
                found.extend(_short_matches(index, batch.column(1)))
                if found:
                    row, item, edits, start, end = zip(*found)
                    share = np.subtract(end, start) / np.diff(text_bytes(batch.column(1))[1])[list(row)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(row)), pa.array(item, pa.int64()),
                         pa.array(edits, pa.int32()), pa.array(start, pa.int64()), pa.array(end, pa.int64()), pa.array(share)],
                        names=["doc_id", "item_id", "edits", "start", "end", "share"])

        return texts.mapInArrow(scan, schema)

    return reduce(DataFrame.unionByName, [search(block) for block in range(blocks)])
