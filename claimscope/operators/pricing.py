"""What claims are expected to cost: the money at risk of fraud, and premiums that
match claims in every customer group."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.functions.calendar import report_age_band
from claimscope.operators.audits import earned_premium, paid_claims
from claimscope.operators.prepare import dedupe_claims

# Proportional fitting ends when a round changes no cell by more than this share.
TOLERANCE = 1e-12
MOST_ROUNDS = 100_000


def expected_fraud_loss(cl: DataFrame, cs: DataFrame) -> DataFrame:
    """Each scored current claim's chance of fraud and what may be lost to it.

    A classifier trained on balanced classes gives inflated probabilities. The chance
    is the best fit to the known labels that never falls as the probability rises,
    linear between labelled probabilities and constant outside; null without labels.
    """
    scores = cs.filter("ml_fraud_probability is not null").select("claim_id", "ml_fraud_probability")
    scored = dedupe_claims(cl).select("claim_id", "claim_status", "payout_amount", "is_fraud").join(scores, "claim_id")
    # Claims with the same probability get the same chance, so they are one row of the fit.
    known = scored.filter("is_fraud is not null").groupBy("ml_fraud_probability").agg(
        F.avg(F.col("is_fraud").cast("double")).alias("label"), F.count("*").cast("double").alias("weight"))
    columns = ["claim_id", "claim_status", "ml_fraud_probability", "fraud_chance"]
    if known.isEmpty():
        found = scored.withColumn("fraud_chance", F.lit(None).cast("double"))
    else:
        vector = VectorAssembler(inputCols=["ml_fraud_probability"], outputCol="features")
        fit = IsotonicRegression(weightCol="weight", predictionCol="fraud_chance").fit(vector.transform(known))
        found = fit.transform(vector.transform(scored))
    return found.select(*columns, (F.col("fraud_chance") * F.col("payout_amount")).alias("expected_loss"))


def fitted_to_margins(earned: np.ndarray, paid: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """``earned`` times a factor for each level of each of ``levels`` (a level number per
    cell), so that over every level the result adds up to ``paid``."""
    expected = earned.astype(float)
    wanted = [np.bincount(own, paid) for own in levels]
    for _ in range(MOST_ROUNDS):
        before = expected
        for own, target in zip(levels, wanted):
            total = np.bincount(own, expected)
            expected = expected * np.divide(target, total, out=np.zeros_like(total), where=total > 0)[own]
        if np.all(np.abs(expected - before) <= TOLERANCE * np.abs(before)):
            break
    return expected


def review_premiums(policies: DataFrame, cl: DataFrame, cu: DataFrame, start: str, end: str) -> DataFrame:
    """How premiums earned from ``start`` to ``end`` (both included) should move, per
    policy type, province, premium tier and age band. Claims are spread over the cells
    by one factor for each of the four levels, so that one level's claims aren't put
    down to another's. ``premium_factor`` is what to multiply a premium by, against
    the average of all cells; null when nothing was paid.

    The cells are combinations of a few categories; only they are fitted in one place.
    """
    key = ["policy_type", "province", "premium_tier", "age_group"]
    groups = cu.select("customer_id", "province", "premium_tier", report_age_band().alias("age_group"))
    own = ["customer_id", "policy_type"]
    both = earned_premium(policies, start, end, *own).unionByName(
        paid_claims(cl.withColumn("payout_amount", F.greatest("payout_amount", F.lit(0.0))), start, end, *own), allowMissingColumns=True)
    cells = both.groupBy(*own).agg(F.sum("cent_days").alias("cent_days"), F.sum("paid").alias("paid")).join(groups, "customer_id")
    cells = cells.groupBy(*key).agg((F.sum("cent_days") / 36500.0).alias("earned_premium"),
                                    F.coalesce(F.round(F.sum("paid"), 2), F.lit(0.0)).alias("paid_claims"))
    found = cells.filter("earned_premium > 0").toPandas()
    schema = ", ".join([*(f"{c} string" for c in key), "earned_premium double, paid_claims double, expected_claims double, premium_factor double"])
    if found.empty:
        return cl.sparkSession.createDataFrame([], schema)
    earned, paid = found["earned_premium"].to_numpy(float), found["paid_claims"].to_numpy(float)
    expected = fitted_to_margins(earned, paid, [found[c].factorize(use_na_sentinel=False)[0] for c in key])
    factors = expected / earned / (paid.sum() / earned.sum()) if paid.sum() else [None] * len(found)
    rows = zip(*(found[c].astype(object).where(found[c].notna(), None) for c in key), *(x.tolist() for x in (earned, paid, expected)), map(
        lambda x: None if x is None else float(x), factors))
    return cl.sparkSession.createDataFrame(list(rows), schema)
