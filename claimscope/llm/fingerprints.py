"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

A paragraph (a line) is hashed into a wide vector and a document's fingerprint is
the sum of the vectors of its paragraphs, each lane modulo a power of two. So the
order of paragraphs doesn't matter, and adding or deleting a paragraph adds or
subtracts its vector, without the rest of the text. A vector has two parts:

* identity: eight lanes of 32 bits from four hashes of the whole paragraph. They
  tell whether two documents have the same paragraphs.
* likeness: 96 lanes that count, over the paragraph's pairs of adjacent words,
  how often a bit of the pair's hash is set. Less half the number of pairs, these
  are random projections, whose cosine estimates the share of equal word pairs.

Two lanes share each 64-bit integer, 32 bits apart. All of it is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASHES = 4
SHIFTS = 32
MORE_SHIFTS = 16
LOW = 0xFFFFFFFF
ONE_IN_EACH = (1 << 32) | 1


def _lane_sums() -> list[Column]:
    """The lanes of a document, from rows of one word pair each: the paragraph's
    hashes stand on its first row only."""
    identity = [F.sum(part).bitwiseAND(F.lit(LOW))
                for k in range(HASHES)
                for part in (F.col(f"_p{k}").bitwiseAND(F.lit(LOW)), F.shiftrightunsigned(f"_p{k}", 32))]
    bits = [F.sum(F.shiftrightunsigned(pair, k).bitwiseAND(F.lit(ONE_IN_EACH)))
            for pair, n in ((F.col("_pair"), SHIFTS), (F.xxhash64("_pair"), MORE_SHIFTS)) for k in range(n)]
    return [*identity, F.count("_pair"), *bits]


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """One row for each distinct value of ``keys``: the keys and fingerprint, an
    array of integers. ``texts`` has the keys and text; rows with equal keys are
    parts of one document. A null text equals an empty one (one empty paragraph).
    The paragraphs are summed before any row is shuffled.
    """
    paragraphs = texts.select(*keys, F.explode(F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), "\n")).alias("_text"))
    hashed = paragraphs.select(*keys, F.split("_text", " ").alias("_words"),
                               *(F.xxhash64(F.lit(k), "_text").alias(f"_h{k}") for k in range(HASHES)))
    pairs = F.transform("_words", lambda word, k: F.when(k > 0, F.xxhash64(F.get("_words", k - 1), word)))
    rows = hashed.select(*keys, *(f"_h{k}" for k in range(HASHES)), F.posexplode(pairs).alias("_at", "_pair"))
    first = [F.when(F.col("_at") == 0, F.col(f"_h{k}")).otherwise(F.lit(0)).alias(f"_p{k}") for k in range(HASHES)]
    sums = _lane_sums()
    return (rows.select(*keys, "_pair", *first).groupBy(*keys)
            .agg(*(F.coalesce(lane, F.lit(0)).alias(f"_{k}") for k, lane in enumerate(sums)))
            .select(*keys, F.array(*(f"_{k}" for k in range(len(sums)))).alias("fingerprint")))


def combined(a: Column, b: Column, sign: int = 1) -> Column:
    """The fingerprint of both texts' paragraphs together; with ``sign`` -1, of
    those of ``a`` without those of ``b``."""
    return F.transform(F.arrays_zip(a.alias("a"), b.alias("b")), lambda x, k: F.when(
        k < 2 * HASHES, (x["a"] + sign * x["b"]).bitwiseAND(F.lit(LOW))).otherwise(x["a"] + sign * x["b"]))


def as_text(fingerprint: Column) -> Column:
    """The fingerprint as hexadecimal numbers with points between them."""
    return F.array_join(F.transform(fingerprint, lambda lane: F.hex(lane)), ".")


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprinted texts are: 1 for equal fingerprints, else the
    estimated cosine of their counts of word pairs, not below 0."""
    skip = 2 * HASHES

    def dot(x: Column, y: Column) -> Column:
        n, m = F.get(x, F.lit(skip)), F.get(y, F.lit(skip))
        lanes = F.zip_with(F.slice(x, skip + 2, SHIFTS + MORE_SHIFTS), F.slice(y, skip + 2, SHIFTS + MORE_SHIFTS), lambda u, v: (
            (2 * u.bitwiseAND(F.lit(LOW)) - n).cast("double") * (2 * v.bitwiseAND(F.lit(LOW)) - m)
            + (2 * F.shiftrightunsigned(u, 32) - n).cast("double") * (2 * F.shiftrightunsigned(v, 32) - m)))
        return F.aggregate(lanes, F.lit(0.0), lambda total, lane: total + lane)

    norm = F.sqrt(dot(a, a) * dot(b, b))
    return F.when(a == b, 1.0).when(norm > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), dot(a, b) / norm))).otherwise(0.0)
