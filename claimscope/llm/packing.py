"""Packing tokenised documents into training sequences, similar ones together.

Each text is hashed into a vector of word counts, projected to four dimensions by
fixed random weights and placed on a Hilbert curve, along which near points stay
near. The documents are sorted by their place on the curve across all tasks and
each task packs its stretch: one token stream cut every ``length`` ids. What is
left at its end is cut into powers of two, so that no sequence needs padding.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.llm.graph import stored
from claimscope.llm.words import hash_words

DIMENSIONS = 4
BITS = 12
SLOTS = 256
END_ID = 1
WEIGHTS = np.random.default_rng(5).standard_normal((SLOTS, DIMENSIONS))
# How the public vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint, ids binary")


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``points`` (integers of ``bits``
    bits in each dimension), after Skilling's transform."""
    x = points.T.astype(np.int64).copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        p = q - 1
        for i in range(n):
            high = (x[i] & q) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & p)
            x[0] ^= np.where(high, p, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        flip ^= np.where((x[-1] & q) > 0, q - 1, 0)
        q >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> bit) & 1)
    return key


def curve_places(column: pa.Array) -> np.ndarray:
    """The Hilbert key of each text's hashed and projected word counts; texts
    without words lie at the origin."""
    words, rows = hash_words(column)
    slots = (words >> np.uint64(56)).astype(np.int64)
    owner = np.repeat(np.arange(len(column)), np.diff(rows))
    counts = np.bincount(owner * SLOTS + slots, minlength=len(column) * SLOTS).reshape(-1, SLOTS)
    norm = np.maximum(np.sqrt((counts ** 2).sum(axis=1, keepdims=True)), 1)
    points = np.sqrt(SLOTS) / 8 * (counts / norm) @ WEIGHTS / np.sqrt(SLOTS)
    return hilbert_keys(np.clip((points + 0.5) * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64))


def _encoder(vocabulary: str, added: dict[str, int] | None = None):
    import tiktoken

    ranks = {}
    for line in vocabulary.splitlines():
        token, rank = line.split()
        ranks[base64.b64decode(token)] = int(rank)
    return tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added or {})


def _lengths(left: int, most: int) -> Iterator[int]:
    """What is left of a stream as powers of two, none above ``most``."""
    while left:
        size = min(1 << (left.bit_length() - 1), most)
        yield size
        left -= size


def packed(documents: Iterator[tuple[int, np.ndarray]], length: int, first_id: int) -> Iterator[tuple]:
    """(doc_id, start, ids, doc_tokens, sequence_id, offset) of each piece of a
    stream of documents. Holds back at most one sequence."""
    held: list[tuple] = []
    filled, sequence = 0, first_id
    for doc_id, ids in documents:
        start = 0
        while start < len(ids):
            size = min(length - filled, len(ids) - start)
            held.append((doc_id, start, ids[start:start + size], len(ids)))
            start, filled = start + size, filled + size
            if filled == length:
                offset = 0
                for piece in held:
                    yield *piece, sequence, offset
                    offset += len(piece[2])
                held, filled, sequence = [], 0, sequence + 1
    sizes = _lengths(filled, length)
    room, offset = next(sizes, 0), 0
    for doc_id, start, ids, total in held:
        while len(ids):
            size = min(room - offset, len(ids))
            yield doc_id, start, ids[:size], total, sequence, offset
            start, ids, offset = start + size, ids[size:], offset + size
            if offset == room:
                room, offset, sequence = next(sizes, 0), 0, sequence + 1


def pack_sequences(docs: DataFrame, vocabulary: str, length: int = 2048, with_ids: bool = True,
                   added: dict[str, int] | None = None) -> DataFrame:
    """Pack all documents (doc_id, text) into sequences of at most ``length`` ids.

    ``vocabulary`` is the text of a byte-level vocabulary file: a base64 token and
    its rank on each line. A document is its text's ids, then the end id 1; a null
    or empty text is the end id alone. ``added`` gives tokens beside the vocabulary
    and their ids; where a text holds one, its id stands. Every id lies in one piece; a sequence has ``length`` ids
    or a power of two. Returns for each piece: doc_id, start (ids of its document
    before it), length, ids_crc32 (of the ids as little-endian 32 bits),
    doc_tokens, sequence_id, offset (in the sequence) and ids (those bytes; null
    unless ``with_ids``). Repeated rows are packed as often as they occur.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("bigint")
    def place(text):
        return __import__("pandas").Series(curve_places(pa.array(text, pa.string())))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
        encoder = _encoder(shared.value, added)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "", allowed_special="all")
                ids.append(END_ID)
                yield doc_id, np.array(ids, dtype="<u4")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size = 0
        for doc_id, start, ids, total, sequence, offset in packed(
                encoded(batches), length, TaskContext.get().partitionId() << 40):
            data = ids.tobytes()
            rows.append((doc_id, start, len(ids), zlib.crc32(data), total, sequence, offset, data if with_ids else None))
            size += len(data)
            if size > 1 << 24:
                yield _batch(rows)
                rows, size = [], 0
        if rows:
            yield _batch(rows)

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # Stored, since finding the ranges reads every place once before the sort does.
    along = stored(texts.withColumn("place", place("text"))).repartitionByRange("place", "doc_id")
    return along.sortWithinPartitions("place", "doc_id", "text").select("doc_id", "text").mapInArrow(pack, PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 7 + [pa.binary()]
    names = [field.split()[0] for field in PIECES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names=names)
