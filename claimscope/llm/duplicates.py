"""Near-duplicate documents by compressed MinHash registers.

Each document becomes a set of word shingles and 128 registers. A register holds
the smallest hash of the set under its own hash function, cut down to the number
of leading zeros and ten bits of mantissa. Four registers make a band; documents
that agree in a band are compared, first by the share of equal registers, less
what equals by chance, then exactly on their full sets.

At the default threshold of 0.75 a pair has one chance in 190,000 to share no
band. Groups of thousands of copies don't make thousands squared of pairs:

1. Equal sets are one class, represented by its smallest document id.
2. In each band bucket, every member is compared with the smallest member only.
3. In buckets that then still hold more than one component, members outside the
   component of the smallest are compared with all others that aren't in their
   own component. Pairs left out lie in one component already, so no link that
   could join two components is lost. Members are compared only if the shingles
   that many of them have would do for a link, or together with the rarer ones
   that just these two share. Edited copies too far from their original to link
   to it have too few of the first and hardly any of the second.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.llm.graph import components, relabelled, stored
from claimscope.llm.words import hash_words, mixed, shingles

REGISTERS = 128
BAND = 4
MANTISSA_BITS = 10
# Shingles of at most so many open members are counted pair by pair. Any number gives
# the same links; it only shifts work between the two ways of finding open pairs.
RARE = 16
_random = np.random.default_rng(11)
MASKS = _random.integers(0, 2**63, REGISTERS, dtype=np.uint64)
FACTORS = _random.integers(0, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def compressed(minima: np.ndarray) -> np.ndarray:
    """64-bit minima as 16 bits: 63 less the leading zeros, then the mantissa."""
    bits = np.maximum(minima, 1).astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)
    return np.minimum(bits - np.uint64(1023 << MANTISSA_BITS), 65535).astype(np.uint16)


def registers(items: np.ndarray) -> np.ndarray:
    """The compressed registers of a non-empty set of hashes."""
    minima = np.full(REGISTERS, 2**64 - 1, dtype=np.uint64)
    for k in range(0, len(items), 512):
        hashed = (items[k:k + 512] ^ MASKS[:, None]) * FACTORS[:, None]
        np.minimum(minima, hashed.min(axis=1), out=minima)
    return compressed(minima)


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from registers (one row a pair). Two different minima
    share a register with a chance of 2**-bits * n*m / (n+m)**2 times the mean
    relative width of a mantissa step (0.72)."""
    equal = (a == b).mean(axis=1)
    n, m = size_a.astype(float), size_b.astype(float)
    chance = 0.72 * 2.0 ** -MANTISSA_BITS * n * m / (n + m) ** 2
    return np.clip((equal - chance) / (1 - chance), 0, 1)


def _signed(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, rows = hash_words(batch.column(1))
        sizes, sums, checks, bands = [], [], [], []
        for begin, end in zip(rows[:-1], rows[1:]):
            items = shingles(words[begin:end], size)
            sizes.append(len(items))
            sums.append(items.sum(dtype=np.uint64))
            checks.append(mixed(items ^ MASKS[0]).sum(dtype=np.uint64))
            bands.append(registers(items).view(np.int64) if len(items) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(np.array(sums, np.uint64).view(np.int64)),
             pa.array(np.array(checks, np.uint64).view(np.int64)), pa.array(bands, pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "sum", "check", "bands"])


def _column_matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).view(np.uint16).reshape(len(column), -1)


def _likely(pairs: DataFrame, signed: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) whose sizes allow the similarity and whose registers put it
    at no less than five standard deviations below."""
    floor = similarity - 5 * (similarity * (1 - similarity) / REGISTERS) ** 0.5

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sizes = [batch.column(k).to_numpy() for k in (2, 3)]
                likely = estimated_similarity(_column_matrix(batch.column(4)), _column_matrix(batch.column(5)),
                                              *sizes) >= floor
                yield batch.select(["a", "b"]).filter(pa.array(likely))

    for end in ("a", "b"):
        pairs = pairs.join(signed.select(F.col("doc_id").alias(end), F.col("n_shingles").alias(f"n_{end}"),
                                         F.col("bands").alias(f"bands_{end}")), end)
    fits = F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * similarity
    return (pairs.filter(fits).select("a", "b", "n_a", "n_b", "bands_a", "bands_b")
            .mapInArrow(estimate, "a bigint, b bigint"))


def _linked(pairs: DataFrame, texts: DataFrame, similarity: float, size: int) -> DataFrame:
    """Pairs (a, b) whose full shingle sets are similar enough."""
    percent = round(similarity * 10_000)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (words_a, rows_a), (words_b, rows_b) = (hash_words(batch.column(k)) for k in (2, 3))
            linked = []
            for k in range(batch.num_rows):
                a = shingles(words_a[rows_a[k]:rows_a[k + 1]], size)
                b = shingles(words_b[rows_b[k]:rows_b[k + 1]], size)
                shared = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(10_000 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    for end in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("doc_id").alias(end), F.col("text").alias(f"text_{end}")), end)
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a bigint, b bigint")


def _rare_items(ids: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """(item, met, doc_id): the shingles of ``ids`` (doc_id) that at most RARE of
    them have, and how many do."""
    def items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, rows = hash_words(batch.column(1))
            for doc_id, begin, end in zip(batch.column(0).to_pylist(), rows[:-1], rows[1:]):
                own = shingles(words[begin:end], size).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(np.full(len(own), doc_id))],
                                                 names=["item", "doc_id"])

    own_texts = texts.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select("doc_id", "text")
    each = stored(own_texts.mapInArrow(items, "item bigint, doc_id bigint"))
    rare = each.groupBy("item").agg(F.count("doc_id").alias("met")).filter(F.col("met") <= RARE)
    return each.join(rare, "item").select("item", "met", "doc_id")


def _ends(members: DataFrame, key: str) -> list[DataFrame]:
    """``members`` twice, for a join on ``key``, with _a and _b after other names."""
    return [members.select(key, *(F.col(name).alias(f"{name}_{end}") for name in members.columns if name != key))
            for end in ("a", "b")]


def _open_pairs(placed: DataFrame, chosen: DataFrame, texts: DataFrame, similarity: float, size: int) -> DataFrame:
    """Pairs (a, b) of different components that may be similar enough, from
    ``placed``: the members of each bucket with their component (own) and that of
    the smallest member (main)."""
    several = placed.groupBy("bucket").agg(F.min("own").alias("least"), F.max("own").alias("most")).filter("least <> most")
    placed = stored(placed.join(several, "bucket", "left_semi"))
    members = stored(placed.select("doc_id", "n_shingles", "own").distinct())
    rare = stored(_rare_items(members.select("doc_id"), texts, size))
    counts = rare.groupBy("doc_id").agg(F.count("item").alias("rare"), F.count_if(F.col("met") == 1).alias("alone"))
    members = stored(members.join(counts, "doc_id", "left")
                     .withColumn("frequent", F.col("n_shingles") - F.coalesce("rare", F.lit(0)))
                     .withColumn("shared", F.col("n_shingles") - F.coalesce("alone", F.lit(0))).drop("rare", "alone"))
    # Sets of n and m items have a similarity of t or more if they share t / (1 + t) * (n + m).
    needed = (F.col("n_shingles_a") + F.col("n_shingles_b")) * (similarity / (1 + similarity)) - 1e-6
    pair = [F.greatest("doc_id_a", "doc_id_b").alias("a"), F.least("doc_id_a", "doc_id_b").alias("b")]

    # Frequent shingles alone would do: once for each pair, in its first common band.
    able = (members.filter(F.col("frequent") >= F.col("n_shingles") * similarity - 1e-6).select("doc_id", "frequent")
            .join(chosen.select("doc_id", "bands"), "doc_id"))
    one, other = _ends(stored(placed.join(able, "doc_id")), "bucket")
    first_common = F.array_position(F.zip_with("bands_a", "bands_b", lambda x, y: x == y), True) - 1
    by_frequent = (one.filter("own_a <> main_a").join(other, "bucket")
                   .filter("own_a <> own_b and (own_b = main_b or doc_id_a < doc_id_b)")
                   .filter(F.least("frequent_a", "frequent_b") >= needed)
                   .filter(first_common == F.col("band_a")).select(*pair))

    # Or the rare ones that they share make up for what is missing.
    able = members.filter(F.col("shared") >= F.col("n_shingles") * similarity - 1e-6)
    one, other = _ends(stored(rare.filter("met > 1").select("item", "doc_id").join(able, "doc_id")), "item")
    by_rare = (one.join(other, "item").filter("doc_id_a > doc_id_b and own_a <> own_b")
               .filter(F.least("shared_a", "shared_b") >= needed)
               .groupBy(*pair, F.least("frequent_a", "frequent_b").alias("frequent"), needed.alias("needed"))
               .agg(F.count("item").alias("rare")).filter("frequent + rare >= needed").select("a", "b"))
    return by_frequent.unionByName(by_rare).distinct()


def near_duplicates(docs: DataFrame, similarity: float = 0.75, size: int = 5) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles have a Jaccard
    similarity of at least ``similarity``, directly or through others.

    ``docs`` needs doc_id (integer) and text; other columns are ignored. Returns
    a row for each input row: doc_id, n_shingles, component_id (the smallest
    doc_id of its group) and kept (whether it is that document). Documents
    without words, null texts included, stand alone. Rows without a doc_id take
    no part: their component_id is null and kept is true. Repeated rows with one
    doc_id are one document and get equal results.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stored(texts.mapInArrow(
        lambda batches: _signed(batches, size),
        "doc_id bigint, n_shingles bigint, sum bigint, check bigint, bands array<bigint>"))

    content = ["n_shingles", "sum", "check"]
    with_words = signed.filter("doc_id is not null and n_shingles > 0")
    classes = stored(with_words.groupBy(content).agg(F.min("doc_id").alias("class_id")))
    members = with_words.select("doc_id", *content).join(classes, content).select("doc_id", "class_id").distinct()
    chosen = stored(with_words.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
                     .dropDuplicates(["doc_id"]).select("doc_id", "n_shingles", "bands"))

    # Buckets of one band that hold more than one class, with their members.
    in_bands = (chosen.select("doc_id", "n_shingles", F.posexplode("bands").alias("band", "key"))
                .select("doc_id", "n_shingles", "band", F.xxhash64("band", "key").alias("bucket")))
    shared = stored(in_bands.groupBy("bucket").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                     .filter("first <> last").select("bucket", "first"))
    rows = stored(in_bands.join(shared, "bucket"))

    to_first = stored(rows.filter("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
                       .distinct())
    links = stored(_linked(_likely(to_first, chosen, similarity), texts, similarity, size))
    labels = components(links)

    # What the comparison with the first of each bucket has left open.
    placed = relabelled(rows.withColumn("own", F.col("doc_id")), "own", labels)
    placed = stored(relabelled(placed.withColumn("main", F.col("first")), "main", labels))
    open_pairs = stored(_open_pairs(placed, chosen, texts, similarity, size).join(to_first, ["a", "b"], "left_anti"))
    more = stored(_linked(_likely(open_pairs, chosen, similarity), texts, similarity, size))
    if not more.isEmpty():
        labels = components(links.unionByName(more))

    found = relabelled(members.withColumnRenamed("class_id", "component_id"), "component_id", labels)
    return (signed.select("doc_id", "n_shingles").join(found, "doc_id", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
