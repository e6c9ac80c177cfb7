"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) on Spark.

Fitting never moves the whole table: a bounded pool of at most
``trees * sample`` rows is taken by smallest hash of the key (a hash-threshold
filter, then an exact top-k of the few survivors), each tree gets ``sample`` of
those rows, and every tree is grown in its own group by ``applyInPandas``. The fitted forest is a small node table
(at most ``2 * sample - 1`` nodes per tree).

Scoring broadcasts the node arrays and walks every Arrow batch through one tree
after another with NumPy, so Python only ever sees column batches.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.session import settled

try:
    from pyspark import cloudpickle
except ImportError:
    cloudpickle = None

# Ship this module's tree code to executors by value, so they need NumPy and
# pandas but not this package installed.
if cloudpickle is not None and hasattr(cloudpickle, "register_pickle_by_value"):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

EULER_GAMMA = 0.5772156649015329

NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree_id", T.IntegerType(), False),
        T.StructField("node_id", T.IntegerType(), False),
        T.StructField("depth", T.IntegerType(), False),
        T.StructField("feature", T.IntegerType(), False),
        T.StructField("threshold", T.DoubleType(), False),
        T.StructField("left", T.IntegerType(), False),
        T.StructField("right", T.IntegerType(), False),
        T.StructField("size", T.IntegerType(), False),
    ]
)


def average_path_length(m: np.ndarray | float) -> np.ndarray:
    """c(m): mean path length of an unsuccessful search in a binary search tree
    of m points; c(1) = 0, c(2) = 1."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    big = m > 2
    out[m == 2] = 1.0
    mb = m[big]
    out[big] = 2.0 * (np.log(mb - 1.0) + EULER_GAMMA) - 2.0 * (mb - 1.0) / mb
    return out


def grow_tree(x: np.ndarray, tree_id: int, seed: int, max_depth: int) -> pd.DataFrame:
    """Grow one isolation tree on the rows of ``x``: split on a random feature
    that is not constant in the node, at a uniform point between its bounds,
    until a node is a single row, has only identical rows, or is at ``max_depth``."""
    rng = np.random.default_rng([seed, tree_id])
    rows = []
    queue = [(0, np.arange(x.shape[0]), 0)]
    next_id = 1
    while queue:
        node_id, idx, depth = queue.pop(0)
        feature, threshold, left, right = -1, 0.0, -1, -1
        if depth < max_depth and idx.size > 1:
            sub = x[idx]
            lo, hi = sub.min(axis=0), sub.max(axis=0)
            candidates = np.flatnonzero(hi > lo)
            if candidates.size:
                feature = int(candidates[rng.integers(candidates.size)])
                threshold = float(rng.uniform(lo[feature], hi[feature]))
                if threshold <= lo[feature]:
                    threshold = float(np.nextafter(lo[feature], hi[feature]))
                go_left = sub[:, feature] < threshold
                left, right = next_id, next_id + 1
                next_id += 2
                queue.append((left, idx[go_left], depth + 1))
                queue.append((right, idx[~go_left], depth + 1))
        rows.append((tree_id, node_id, depth, feature, threshold, left, right, int(idx.size)))
    return pd.DataFrame(rows, columns=NODE_SCHEMA.fieldNames())


@dataclass
class IsolationForestModel:
    """A fitted forest as flat node arrays plus the features it reads."""

    features: list[str]
    sample_size: int
    nodes: pd.DataFrame = field(repr=False)
    score_min: float | None = None
    score_max: float | None = None

    def arrays(self) -> dict[str, np.ndarray]:
        """Each tree as a row of a full binary tree: the children of position p are at
        2p + 1 and 2p + 2, and all paths end on the lowest level, where ``path`` has
        the path length of the leaf above. So a step needs no look-up of children."""
        nodes = self.nodes.sort_values(["tree_id", "node_id"])
        tree, first = np.unique(nodes["tree_id"].to_numpy(), return_index=True)
        row = np.searchsorted(tree, nodes["tree_id"].to_numpy())
        depth, split = nodes["depth"].to_numpy(), nodes["feature"].to_numpy() >= 0
        deepest = int(depth.max()) if len(nodes) else 0
        at = np.zeros(len(nodes), dtype=np.int64)
        for level in range(deepest):
            parents = np.flatnonzero((depth == level) & split)
            for side, step in (("left", 1), ("right", 2)):
                at[first[row[parents]] + nodes[side].to_numpy()[parents]] = 2 * at[parents] + step
        shape = (tree.size, 2 ** (deepest + 1) - 1)
        feature, threshold, path = np.full(shape, -1, dtype=np.int64), np.zeros(shape), np.zeros(shape)
        feature[row, at] = nodes["feature"].to_numpy()
        threshold[row, at] = nodes["threshold"].to_numpy()
        path[row, at] = depth + average_path_length(nodes["size"].to_numpy(float))
        for level in range(deepest):
            own, below = (slice(2 ** k - 1, 2 ** (k + 1) - 1) for k in (level, level + 1))
            leaf = np.repeat(feature[:, own] < 0, 2, axis=1)
            path[:, below] = np.where(leaf, np.repeat(path[:, own], 2, axis=1), path[:, below])
        return {
            "feature": np.maximum(feature, 0),
            "threshold": threshold,
            "path": path,
            "norm": float(average_path_length(float(self.sample_size))),
            "max_depth": deepest,
        }


def score_batch(x: np.ndarray, forest: dict[str, np.ndarray]) -> np.ndarray:
    """Anomaly score s = 2 ** (-mean path length / c(sample)) for each row of ``x``.

    All rows walk one tree before the next, so the tree and the positions stay in the
    processor's cache. Positions are always valid; "clip" leaves out their check."""
    n = x.shape[0]
    values, rows = x.T.ravel(), np.arange(n)
    total = np.zeros(n)
    for feature, threshold, path in zip(forest["feature"] * n, forest["threshold"], forest["path"]):
        at = np.zeros(n, dtype=np.int64)
        for _ in range(forest["max_depth"]):
            value = values.take(feature.take(at, mode="clip") + rows, mode="clip")
            at = 2 * at + 2 - (value < threshold.take(at, mode="clip"))
        total += path.take(at, mode="clip")
    norm = forest["norm"] if forest["norm"] > 0 else 1.0
    return np.power(2.0, -total / len(forest["path"]) / norm)


# Hash-threshold prefilter of the pool: keep about this multiple of the pool
# size before the exact top-k, so no task ever merges more than a few pools.
POOL_MARGIN = 1.5


def _smallest_by_hash(df: DataFrame, h: F.Column, k: int, n: int, key: str) -> DataFrame:
    """The ``k`` rows with the smallest hash ``h`` (ties by key), exactly.

    A plain ordered limit merges every partition's top ``k`` in one task,
    which grows with the number of partitions. The hash is uniform, so rows
    below a threshold chosen for about POOL_MARGIN * k survivors contain the
    ``k`` smallest; the ordered limit then runs on that small remainder. The
    threshold widens until at least ``k`` rows pass.
    """
    hashed = df.withColumn("_h", h)
    share = POOL_MARGIN * k / max(n, 1)
    while share < 1.0:
        cut = int(-(2 ** 63) + share * 2 ** 64)
        candidates = hashed.filter(F.col("_h") < F.lit(cut))
        if candidates.count() >= k:
            return candidates.orderBy("_h", key).limit(k)
        share *= 2
    return hashed.orderBy("_h", key).limit(k)


def _tree_rows(df: DataFrame, trees: int, sample: int, seed: int, key: str) -> tuple[DataFrame, int]:
    """Training rows tagged with their tree: a pool of the ``trees * sample``
    rows with the smallest hash of (seed, key), then tree t takes the pool ranks
    [t * sample, (t + 1) * sample) modulo the pool size. Every tree gets
    min(sample, n) distinct rows; with a full pool the trees' rows are disjoint."""
    n = df.count()
    psi = min(sample, n)
    pool_size = min(n, trees * psi)
    h = F.xxhash64(F.lit(seed), F.lit("pool"), F.col(key))
    pool = _smallest_by_hash(df, h, pool_size, n, key)
    # The pool holds at most trees * sample rows, so ranking it in one task is bounded.
    pool = pool.withColumn("_r", F.row_number().over(Window.orderBy("_h", key)) - 1)
    member = F.filter(
        F.sequence(F.lit(0), F.lit(trees - 1)),
        lambda t: F.pmod(F.col("_r") - t * F.lit(psi), F.lit(pool_size)) < F.lit(psi),
    )
    return pool.withColumn("tree_id", F.explode(member)).drop("_h", "_r"), psi


def fit_isolation_forest(df: DataFrame, features: list[str], trees: int = 200, sample: int = 256,
                         seed: int = 42, key: str = "claim_id") -> IsolationForestModel:
    """Fit a forest of ``trees`` isolation trees, each on min(``sample``, n) rows
    drawn without replacement and grown to depth ceil(log2 of that size)."""
    rows, psi = _tree_rows(df.select(key, *features), trees, sample, seed, key)
    max_depth = int(math.ceil(math.log2(max(psi, 2))))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(key, kind="stable")
        return grow_tree(pdf[features].to_numpy(dtype=float), int(pdf["tree_id"].iloc[0]), seed, max_depth)

    nodes = rows.groupBy("tree_id").applyInPandas(grow, schema=NODE_SCHEMA).toPandas()
    return IsolationForestModel(list(features), psi, nodes)


def raw_scores(spark: SparkSession, df: DataFrame, model: IsolationForestModel) -> DataFrame:
    """``df`` with ``_isolation`` = s in (0, 1]; higher is more anomalous."""
    forest = spark.sparkContext.broadcast(model.arrays())

    @F.pandas_udf(T.DoubleType())
    def isolation(*cols: pd.Series) -> pd.Series:
        x = np.column_stack([c.to_numpy(dtype=float) for c in cols])
        return pd.Series(score_batch(x, forest.value))

    return df.withColumn("_isolation", isolation(*[F.col(f) for f in model.features]))


def anomaly_scores(spark: SparkSession, df: DataFrame, model: IsolationForestModel,
                   key: str = "claim_id") -> DataFrame:
    """``key`` and anomaly_score = 100 * (s - min s) / (max s - min s) over the
    whole batch: 100 for the most anomalous row, 0 for the least, NULL when all
    are equal. Raw scores are stored so the Python pass runs once; the batch
    bounds are scalar subqueries over them."""
    raw = settled(raw_scores(spark, df.select(key, *model.features), model).select(key, "_isolation"))
    lo = raw.agg(F.min("_isolation")).scalar()
    hi = raw.agg(F.max("_isolation")).scalar()
    scaled = F.lit(100.0) * F.try_divide(F.col("_isolation") - lo, hi - lo)
    return raw.select(key, scaled.alias("anomaly_score"))


def nodes_frame(spark: SparkSession, model: IsolationForestModel) -> DataFrame:
    """The fitted forest as a DataFrame of nodes."""
    return spark.createDataFrame(model.nodes, schema=NODE_SCHEMA)
