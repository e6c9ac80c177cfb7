"""How the tokens of two tokenizers correspond, text by text and over a corpus.

Documents are shuffled by their whole text, and each distinct text is tokenised
and aligned once. Tokens of both are laid over the text's bytes: two tokens are
linked where they overlap, and places where both end a token cut the text into
groups. How often the corpus links a pair of ids is counted with each text's
number of copies; what that says of a text is then joined back to its documents.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.llm.graph import stored
from claimscope.llm.packing import SPLIT

# A pair with at least this share of all links is known to every task: at most 500,000 pairs.
FREQUENT_SHARE = 2e-6
SPACE = "▁"
ALIGNED = ("text_hash string, copies bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
           "groups_sha256 string, pairs array<bigint>, times array<int>")


@dataclass
class Tokenizers:
    """a: byte-level merges, read from a vocabulary file with a base64 token and its
    rank on each line; b: a sentencepiece model. Both give a text's ids, and
    bytes_a and bytes_b what each id stands for."""

    a: object
    b: object
    bytes_a: list[bytes]
    bytes_b: list[bytes]

    def __post_init__(self) -> None:
        self.size_a, self.size_b = (np.array([len(x) for x in own], np.int64) for own in (self.bytes_a, self.bytes_b))
        # An id as text with what can follow it: another id of its own side, the other side, the next group.
        self.names = np.array([f"{k}{after}" for after in ",|;" for k in range(max(len(self.bytes_a), len(self.bytes_b)))], object)


@lru_cache(maxsize=1)
def tokenizers(vocabulary: str, model: bytes) -> Tokenizers:
    import sentencepiece
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, vocabulary.splitlines())}
    bytes_a = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        bytes_a[rank] = token
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)

    def content(k: int) -> bytes:
        piece = pieces.id_to_piece(k)
        return bytes([int(piece[3:5], 16)]) if pieces.is_byte(k) else piece.replace(SPACE, " ").encode()

    return Tokenizers(tiktoken.Encoding("links", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), pieces, bytes_a,
                      [content(k) for k in range(pieces.vocab_size())])


def aligned(both: Tokenizers, text: str) -> tuple | None:
    """(ids of a, ids of b, number of groups, groups as text, linked ids of a, of b)
    of ``text`` with a space before it; None if it is empty or a tokenizer changes it."""
    whole = f" {text}".encode()
    ids_a, ids_b = both.a.encode_ordinary(f" {text}"), both.b.encode(text)
    if not text or any(b"".join([own[k] for k in ids]) != whole for own, ids in ((both.bytes_a, ids_a), (both.bytes_b, ids_b))):
        return None
    ids_a, ids_b = np.array(ids_a, np.int64), np.array(ids_b, np.int64)
    ends_a, ends_b = np.cumsum(both.size_a[ids_a]), np.cumsum(both.size_b[ids_b])
    # Every stretch between two neighbouring ends lies in one token of each side.
    ends = np.union1d(ends_a, ends_b)
    linked_a, linked_b = ids_a[np.searchsorted(ends_a, ends)], ids_b[np.searchsorted(ends_b, ends)]
    cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
    # Tokens group by group, those of a first; each is named with what follows it.
    side = np.concatenate([2 * np.searchsorted(cuts, ends_a), 2 * np.searchsorted(cuts, ends_b) + 1])
    order = np.argsort(side, kind="stable")
    side = side[order]
    after = np.where(np.diff(side) == 0, 0, np.where(side[:-1] % 2 == 0, 1, 2))
    ids = np.concatenate([ids_a, ids_b])[order]
    ids[:-1] += after * (len(both.names) // 3)
    return ids_a, ids_b, len(cuts), "".join(both.names[ids].tolist())[:-1], linked_a, linked_b


def align_texts(docs: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """A row per distinct text that both tokenizers keep as it is: its hash, copies,
    counts, groups (hashed), and each linked pair of ids with how often it is linked.
    A pair is the id of a times the size of b's vocabulary, plus the id of b."""
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers(*shared.value)
        for batch in batches:
            rows = []
            for text, key, copies in zip(*batch.columns):
                found = aligned(both, text.as_py())
                if found:
                    a, b, n_groups, groups, linked_a, linked_b = found
                    pairs, times = np.unique(linked_a * len(both.bytes_b) + linked_b, return_counts=True)
                    rows.append((key.as_py(), copies.as_py(), len(a), len(b), n_groups, len(linked_a),
                                 hashlib.sha256(groups.encode()).hexdigest(), pairs, times.astype(np.int32)))
            if rows:
                columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), KINDS)]
                yield pa.RecordBatch.from_arrays(columns, names=[field.split()[0] for field in ALIGNED.split(", ")])

    distinct = docs.filter("text <> ''").groupBy(F.col("text").cast("string").alias("text")).agg(F.count("*").alias("copies"))
    return stored(distinct.select("text", F.sha2("text", 256).alias("text_hash"), "copies").mapInArrow(align, ALIGNED))


KINDS = [pa.string(), *[pa.int64()] * 5, pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32())]


def count_pairs(texts: DataFrame, size_b: int) -> DataFrame:
    """(pair, n, is_best): how often the corpus links each pair, copies included,
    and whether that is the most for its id of b."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, times, copies = batch.columns
            copies = np.repeat(copies.to_numpy(), pairs.value_lengths().to_numpy())
            pair, at = np.unique(pairs.flatten().to_numpy(), return_inverse=True)
            n = np.zeros(len(pair), np.int64)
            np.add.at(n, at, times.flatten().to_numpy() * copies)
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], names=["pair", "n"])

    counts = stored(texts.select("pairs", "times", "copies").mapInArrow(count, "pair bigint, n bigint")
                    .groupBy("pair").agg(F.sum("n").alias("n")).withColumn("id_b", F.col("pair") % size_b))
    # One row for each id of b.
    best = counts.groupBy("id_b").agg(F.max("n").alias("most"))
    return stored(counts.join(F.broadcast(best), "id_b").select("pair", "n", (F.col("n") == F.col("most")).alias("is_best")))


def weigh_texts(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """(text_hash, n_best, count_sum): a text's links whose pair is its id of b's most
    frequent, and the sum of all its links' counts. Frequent pairs are looked up in
    the task, all others joined with ``counts``, where no pair dominates."""
    total = counts.agg(F.sum("n")).first()[0] or 0
    known = counts.filter(F.col("n") >= total * FREQUENT_SHARE).toPandas().sort_values("pair")
    # The first entry is no pair, so that there is always one to look at.
    shared = texts.sparkSession.sparkContext.broadcast((
        np.append(-1, known["pair"]).astype(np.int64), np.append(0, known["n"]).astype(np.int64), np.append(False, known["is_best"]).astype(bool)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, is_best = shared.value
        for batch in batches:
            pairs, times, rows = batch.column(1).flatten(), batch.column(2).flatten().to_numpy(), len(batch)
            owner = np.repeat(np.arange(rows), batch.column(1).value_lengths().to_numpy())
            slot = np.searchsorted(known, pairs.to_numpy(), side="right") - 1
            found = known[slot] == pairs.to_numpy()
            sums = np.zeros((2, rows), np.int64)
            np.add.at(sums[0], owner, times * (found & is_best[slot]))
            np.add.at(sums[1], owner, times * np.where(found, n[slot], 0))
            ends = np.concatenate([[0], np.cumsum(np.bincount(owner[~found], minlength=rows))]).astype(np.int32)
            rare = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x[~found])) for x in (pairs.to_numpy(), times)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, sums), *rare],
                                             names=["text_hash", "n_best", "count_sum", "pairs", "times"])

    if not total:
        return texts.select("text_hash", F.lit(0).cast("bigint").alias("n_best"), F.lit(0).cast("bigint").alias("count_sum"))
    weighed = stored(texts.select("text_hash", "pairs", "times").mapInArrow(
        weigh, "text_hash string, n_best bigint, count_sum bigint, pairs array<bigint>, times array<int>"))
    rare = weighed.select("text_hash", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), "times"))).join(counts, "pair").select(
        "text_hash", F.when(F.col("is_best"), F.col("times")).otherwise(0).alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum"))
    return weighed.select("text_hash", "n_best", "count_sum").unionByName(rare).groupBy("text_hash").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def token_links(docs: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """Align the ids of two tokenizers (see ``Tokenizers``) in all documents (doc_id,
    text); both read the text with a space before it, special tokens as plain text.

    Returns a row per document: doc_id, n_a and n_b (ids), n_groups, n_links, n_best
    (links whose pair is linked as often as any with the same id of b), count_sum
    (over its links, how often the corpus links their pair) and groups_sha256 (of the
    groups as 'a1,a2|b1;a3|b2'). Null and empty texts, and those that a tokenizer
    changes, have no ids: zeros and ''. Repeated rows count as often as they occur.
    """
    texts = align_texts(docs, vocabulary, model)
    found = texts.drop("pairs", "times", "copies").join(weigh_texts(texts, count_pairs(texts, len(tokenizers(vocabulary, model).bytes_b))), "text_hash")
    own = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.sha2(F.col("text").cast("string"), 256).alias("text_hash"))
    zeros = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
    return own.join(found, "text_hash", "left").select("doc_id", *zeros, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
