"""Model features: category codes, derived per-claim features, the composite
indicator, the 19-feature matrix, scaling, the stratified split and class weights.

Fitted steps are kept apart from the rows they were fitted on, so a model fitted
on one batch can be applied unchanged to later batches: category vocabularies as a
stored table, scaling statistics as one row of numbers.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope.functions.quantiles import exact_quantile
from claimscope.session import settled, work_dir

# Categorical claim columns numbered by their sorted distinct values.
CATEGORY_COLUMNS = ["policy_type", "claim_type", "claim_status", "province"]

# The 19 model features, in model order.
FEATURES = [
    "claim_amount",
    "claim_frequency_90d",
    "amount_vs_avg_ratio",
    "weekend_filing",
    "late_reporting_days",
    "documentation_score",
    "witness_present",
    "police_report_filed",
    "previous_claims_count",
    "policy_age_days",
    "processing_days",
    "risk_composite",
    "amount_per_processing_day",
    "high_amount_flag",
    "new_customer_flag",
    "low_doc_score_flag",
    "policy_type_encoded",
    "claim_type_encoded",
    "province_encoded",
]

# Claims younger than this many days count as new customers in the features.
NEW_CUSTOMER_DAYS = 180
# Documentation scores below this are weak.
LOW_DOC_SCORE = 70
# Quantile of the batch's amounts above which an amount is high.
HIGH_AMOUNT_QUANTILE = 0.9

KEYS = ["claim_id", "loaded_at"]
VOCABULARY = "column string, value string, code int"


# Category codes -------------------------------------------------------------

def fit_vocabularies(cl: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """(column, value, code): the distinct non-null values of each category column,
    numbered from 0 in code point order, so 'Approved' and 'approved' differ.

    The result is a stored table: its size is known when it is joined, so Spark
    broadcasts it only where it is small.
    """
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns]))
    values = cl.select(each.alias("_each")).select("_each.*").filter(F.col("value").isNotNull()).distinct()
    code = F.row_number().over(Window.partitionBy("column").orderBy("value")) - 1
    path = f"{work_dir(cl.sparkSession)}/claimscope/vocabularies/{uuid.uuid4().hex}"
    values.withColumn("code", code).write.parquet(path)
    return cl.sparkSession.read.schema(VOCABULARY).parquet(path)


def with_codes(cl: DataFrame, vocab: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """``cl`` with ``<column>_encoded``: the code of the column's value, NULL for
    NULL. A value that the vocabulary lacks gets the next free code."""
    for c in columns:
        own = vocab.filter(F.col("column") == c)
        codes = own.select(F.col("value").alias(c), F.col("code").alias("_code"))
        free = own.agg(F.count("code")).scalar().cast("int")
        encoded = F.when(F.col(c).isNotNull(), F.coalesce("_code", free))
        cl = cl.join(codes, c, "left").withColumn(f"{c}_encoded", encoded).drop("_code")
    return cl


def encode_categories(cl: DataFrame, vocab: DataFrame | None = None) -> DataFrame:
    """``<column>_encoded`` for each category column, with claim_id and loaded_at."""
    coded = with_codes(cl, fit_vocabularies(cl) if vocab is None else vocab)
    return coded.select(*KEYS, *[f"{c}_encoded" for c in CATEGORY_COLUMNS])


# Per-claim features ---------------------------------------------------------

def amount_per_processing_day() -> Column:
    return F.try_divide(F.col("claim_amount"), (F.col("processing_days") + 1).cast("double"))


def new_customer_flag(days: int = NEW_CUSTOMER_DAYS) -> Column:
    return F.when(F.col("policy_age_days") < days, 1).otherwise(0)


def low_doc_score_flag(score: int = LOW_DOC_SCORE) -> Column:
    return F.when(F.col("documentation_score") < score, 1).otherwise(0)


def risk_composite_col() -> Column:
    """Hand-weighted indicator composite; NULL when any input is NULL; not clamped."""
    return (
        F.lit(0.3) * F.col("amount_vs_avg_ratio")
        + F.lit(0.2) * F.col("claim_frequency_90d")
        + F.lit(0.2) * (F.lit(100) - F.col("documentation_score")) / F.lit(100.0)
        + F.lit(0.15) * F.col("late_reporting_days") / F.lit(20.0)
        + F.lit(0.15) * (F.lit(1) - F.col("police_report_filed"))
    )


def row_features(cl: DataFrame) -> DataFrame:
    """Amount per processing day and the new-customer and weak-documentation flags."""
    return cl.select(
        *KEYS,
        amount_per_processing_day().alias("amount_per_processing_day"),
        new_customer_flag().alias("new_customer_flag"),
        low_doc_score_flag().alias("low_doc_score_flag"),
    )


def risk_composite(cl: DataFrame) -> DataFrame:
    return cl.select(*KEYS, risk_composite_col().alias("risk_composite"))


def amount_threshold(cl: DataFrame, quantile: float = HIGH_AMOUNT_QUANTILE) -> float | None:
    """Exact, linearly interpolated quantile of all non-null amounts, found by
    distributed refinement (see ``functions.quantiles``)."""
    return exact_quantile(cl, "claim_amount", quantile)


def approx_amount_threshold(cl: DataFrame, quantile: float = HIGH_AMOUNT_QUANTILE, accuracy: int = 10_000) -> Column:
    """An amount whose rank lies within n / ``accuracy`` of the quantile's rank,
    from mergeable sketches of constant size per task."""
    return cl.agg(F.percentile_approx("claim_amount", quantile, accuracy)).scalar()


def _flag_above(threshold: Column) -> Column:
    return F.when(F.col("claim_amount") > threshold, 1).otherwise(0)


def high_amount_flag(cl: DataFrame, quantile: float = HIGH_AMOUNT_QUANTILE) -> DataFrame:
    """1 when the amount is strictly above the batch's exact ``quantile``."""
    t = F.lit(amount_threshold(cl, quantile)).cast("double")
    return cl.select(*KEYS, "claim_amount", _flag_above(t).alias("high_amount_flag"))


def approx_high_amount_flag(cl: DataFrame, quantile: float = HIGH_AMOUNT_QUANTILE,
                            accuracy: int = 10_000) -> DataFrame:
    """As ``high_amount_flag`` against an approximate quantile, for batches too
    large for an exact one."""
    t = approx_amount_threshold(cl, quantile, accuracy)
    return cl.select(*KEYS, "claim_amount", _flag_above(t).alias("high_amount_flag"))


# Feature matrix -------------------------------------------------------------

def feature_matrix(cl: DataFrame, vocab: DataFrame | None = None,
                   threshold: Column | float | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """claim_id, loaded_at, the ``carry`` columns and the 19 features as
    doubles, NULLs filled with 0 after every derived feature is computed.

    ``vocab`` and ``threshold`` default to values fitted on ``cl`` itself.
    """
    if vocab is None:
        vocab = fit_vocabularies(cl)
    if threshold is None:
        threshold = amount_threshold(cl)
    t = threshold if isinstance(threshold, Column) else F.lit(threshold).cast("double")
    derived = {
        "risk_composite": risk_composite_col(),
        "amount_per_processing_day": amount_per_processing_day(),
        "high_amount_flag": _flag_above(t),
        "new_customer_flag": new_customer_flag(),
        "low_doc_score_flag": low_doc_score_flag(),
    }
    cols = [
        F.coalesce((derived[f] if f in derived else F.col(f)).cast("double"), F.lit(0.0)).alias(f)
        for f in FEATURES
    ]
    encoded = [c for c in CATEGORY_COLUMNS if f"{c}_encoded" in FEATURES]
    return with_codes(cl, vocab, encoded).select(*KEYS, *carry, *cols)


# Scaling --------------------------------------------------------------------

@dataclass(frozen=True)
class ScalingStats:
    """Per-feature mean and population standard deviation of a fitted batch."""

    means: dict[str, float]
    stddevs: dict[str, float]


def fit_scaling(fm: DataFrame, features: list[str] = FEATURES) -> ScalingStats:
    """Mean and population standard deviation of every feature in one pass."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    row = fm.agg(*aggs).first()
    return ScalingStats(
        {f: float(row[f"m_{f}"] or 0.0) for f in features},
        {f: float(row[f"s_{f}"] or 0.0) for f in features},
    )


def apply_scaling(fm: DataFrame, stats: ScalingStats, features: list[str] = FEATURES) -> DataFrame:
    """(x - mean) / sd per feature; a constant feature (sd 0) becomes x - mean."""
    scaled = []
    for f in features:
        sd = stats.stddevs[f]
        expr = F.col(f) - F.lit(stats.means[f])
        if sd != 0.0:
            expr = expr / F.lit(sd)
        scaled.append(expr.alias(f))
    keys = [c for c in fm.columns if c not in features]
    return fm.select(*keys, *scaled)


def standardize_features(fm: DataFrame, stats: ScalingStats | None = None) -> DataFrame:
    """Centre and scale each feature by the batch's mean and population deviation."""
    return apply_scaling(fm, stats or fit_scaling(fm))


# Split and weights ----------------------------------------------------------

# Labelled claims are counted in 2 ** SPLIT_BITS hash buckets per class to find cut-offs.
SPLIT_BITS = 16


@dataclass(frozen=True)
class LabelSplit:
    """A split of labelled claims by hash: those of a class up to its first cut-off are
    test claims, those up to its second one train. A cut-off is the (hash, claim_id)
    of a claim, so applying it is a filter that neither sorts nor joins."""

    seed: int
    label: str
    sizes: dict[bool, int]
    tests: dict[bool, int]
    trained: dict[bool, int]
    cutoffs: dict[bool, tuple[tuple | None, tuple | None]]

    @classmethod
    def fit(cls, rows: DataFrame, test: float = 0.2, seed: int = 42, most: int | None = None,
            label: str = "is_fraud") -> LabelSplit:
        """Of a class of size c, round(test * c) claims (halves up) are for testing and
        at most ``most`` of the others for training."""
        h = F.xxhash64(F.lit(seed), F.col("claim_id"))
        # An arithmetic shift of the signed hash keeps bucket order equal to hash order.
        keyed = settled(rows.filter(F.col(label).isNotNull()).select("claim_id", F.col(label).alias("own"), h.alias("h")))
        keyed = keyed.withColumn("bucket", F.shiftright("h", 64 - SPLIT_BITS))
        counts: dict[bool, list] = {}
        for own, bucket, n in keyed.groupBy("own", "bucket").count().collect():
            counts.setdefault(own, []).append((bucket, n))

        def cutoff(own: bool, rank: int) -> tuple | None:
            """The claim of ``rank``, from 1, within its class."""
            for bucket, n in sorted(counts[own]):
                if 0 < rank <= n:
                    found = keyed.filter((F.col("own") == own) & (F.col("bucket") == bucket)).orderBy("h", "claim_id")
                    return tuple(found.select("h", "claim_id").offset(rank - 1).first())
                rank -= n
            return None

        sizes = {own: sum(n for _, n in each) for own, each in counts.items()}
        tests = {own: math.floor(test * n + 0.5) for own, n in sizes.items()}
        trained = {own: min(n - tests[own], n if most is None else most) for own, n in sizes.items()}
        cutoffs = {own: (cutoff(own, tests[own]), cutoff(own, tests[own] + trained[own])) for own in sizes}
        return cls(seed, label, sizes, tests, trained, cutoffs)

    def _within(self, which: int) -> Column:
        found = F.lit(False)
        for own, cutoffs in self.cutoffs.items():
            if cutoffs[which] is not None:
                h, claim_id = cutoffs[which]
                own_h = F.xxhash64(F.lit(self.seed), F.col("claim_id"))
                inside = (own_h < h) | ((own_h == h) & (F.col("claim_id") <= claim_id))
                found = F.when(F.col(self.label) == own, inside).otherwise(found)
        return found

    def is_test(self) -> Column:
        return self._within(0)

    def is_trained(self) -> Column:
        return self._within(1) & ~self._within(0)

    def weight(self) -> Column:
        """Weights of the claims that train, by which all classes weigh the same and all
        together as much as the claims that could train."""
        total = sum(self.sizes.values()) - sum(self.tests.values())
        found = F.lit(None).cast("double")
        for own, n in self.trained.items():
            if n:
                found = F.when(F.col(self.label) == own, total / (len(self.trained) * n)).otherwise(found)
        return found


def stratified_split(cur: DataFrame, test: float = 0.2, seed: int = 42, label: str = "is_fraud") -> DataFrame:
    """Exact stratified split of labelled claims: in each class of size c, the
    round(test * c) claims (halves up) with the smallest hash of (seed, claim_id)
    are test claims. The choice depends only on seed and claim id."""
    split = LabelSplit.fit(cur, test, seed, label=label)
    return cur.filter(F.col(label).isNotNull()).select("claim_id", label, split.is_test().alias("is_test"))


def balanced_weights(split: DataFrame, label: str = "is_fraud", classes: int = 2) -> DataFrame:
    """Weights of training claims (is_test false): n / (classes * n_class).

    Class counts are one aggregate over a boolean key, at most two rows, so the
    lookup is broadcast; n is a scalar subquery.
    """
    train = split.filter(~F.col("is_test"))
    per_class = train.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    n = train.agg(F.count(F.lit(1))).scalar()
    return train.join(F.broadcast(per_class), label, "inner").select(
        "claim_id",
        label,
        (n.cast("double") / (F.lit(float(classes)) * F.col("_nc").cast("double"))).alias("weight"),
    )
