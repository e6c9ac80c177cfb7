"""Risk derivations over stored scores and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.functions.money import exact_avg, pct

from claimscope.functions.risk import (
    INVESTIGATE_THRESHOLD,
    REVIEW_THRESHOLD,
    at_least,
    blended_risk_score,
    risk_category as risk_band,
)


def ensemble_risk_score(cs: DataFrame) -> DataFrame:
    """Blend anomaly score and fraud probability into one 0-100 score."""
    return cs.select(
        "claim_id",
        "anomaly_score",
        "ml_fraud_probability",
        blended_risk_score().alias("risk_score"),
    )


def risk_category(cs: DataFrame) -> DataFrame:
    """Band each blended score into Low, Medium, High or Critical."""
    scored = cs.select("claim_id", blended_risk_score().alias("risk_score"))
    return scored.select("claim_id", "risk_score", risk_band("risk_score").alias("risk_category"))


def review_flags(cs: DataFrame, review: float = REVIEW_THRESHOLD,
                 investigate: float = INVESTIGATE_THRESHOLD) -> DataFrame:
    """Flag for review at ``review`` and for investigation at ``investigate``."""
    scored = cs.select("claim_id", blended_risk_score().alias("risk_score"))
    return scored.select(
        "claim_id",
        "risk_score",
        at_least("risk_score", review).alias("flagged_for_review"),
        at_least("risk_score", investigate).alias("requires_investigation"),
    )


def score_summary(scores: DataFrame) -> DataFrame:
    """One row: claims per risk band (NULL band counted nowhere) and flag totals.

    ``scores`` carries risk_category, flagged_for_review and requires_investigation.
    """
    cat = F.col("risk_category")
    return scores.agg(
        F.count_if(cat == "Low").alias("low"),
        F.count_if(cat == "Medium").alias("medium"),
        F.count_if(cat == "High").alias("high"),
        F.count_if(cat == "Critical").alias("critical"),
        F.count_if("flagged_for_review").alias("flagged"),
        F.count_if("requires_investigation").alias("investigation"),
    )


def risk_summary(scores: DataFrame) -> DataFrame:
    """Per risk band, the NULL band included: claims, flagged and claims needing
    investigation. Critical, High and Medium first, then the rest."""
    cat = F.col("risk_category")
    rank = F.when(cat == "Critical", 1).when(cat == "High", 2).when(cat == "Medium", 3).when(cat == "Low", 4).otherwise(5)
    return (
        scores.groupBy("risk_category")
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.count_if("flagged_for_review").alias("flagged"),
            F.count_if("requires_investigation").alias("investigation_needed"),
        )
        .orderBy(rank)
    )


def score_drift(cs: DataFrame) -> DataFrame:
    """Per stored scoring run: scored claims, mean anomaly score, fraud
    probability and risk score, the share of each risk band and of flagged
    claims (percent of the run's rows), and the change of the mean risk score
    and of the Critical share against the previous run (NULL for the first).

    Runs are aggregated first, so comparing neighbouring runs orders one row
    per run, never the scores themselves.
    """
    scored = cs.select(
        "run_id", "anomaly_score", "ml_fraud_probability", blended_risk_score().alias("risk_score")
    ).withColumn("risk_category", risk_band("risk_score"))
    rows = F.count(F.lit(1))
    per_run = scored.groupBy("run_id").agg(
        rows.alias("scored"),
        F.avg("anomaly_score").alias("avg_anomaly_score"),
        F.avg("ml_fraud_probability").alias("avg_fraud_probability"),
        exact_avg("risk_score", 1).alias("avg_risk_score"),
        *[pct(F.count_if(F.col("risk_category") == band), rows).alias(f"{band.lower()}_share")
          for band in ("Low", "Medium", "High", "Critical")],
        pct(F.count_if(F.col("risk_score") >= F.lit(REVIEW_THRESHOLD)), rows).alias("flagged_share"),
    )
    order = Window.orderBy("run_id")
    return per_run.select(
        "*",
        F.lag("run_id").over(order).alias("previous_run_id"),
        (F.col("avg_risk_score") - F.lag("avg_risk_score").over(order)).alias("avg_risk_change"),
        (F.col("critical_share") - F.lag("critical_share").over(order)).alias("critical_share_change"),
    ).orderBy("run_id")


def compare_model_versions(ms: DataFrame, current: DataFrame) -> DataFrame:
    """Released model versions in the order of their first score: how many claims they
    scored, how well their risk score ranks known fraud (``auc``: the probability that
    a fraudulent claim scores above a legitimate one, ties counting one half) and how
    far scores of the same claims moved since the version before.

    Claims are brought together once, for their label in ``current`` and their score
    by the version before. A score has one decimal, so each version then comes down
    to at most 1,001 levels, on which all of them are ranked in one pass.
    """
    released = ms.groupBy("model_version").agg(F.min("scored_at").alias("since"))
    released = released.select("model_version", F.row_number().over(Window.orderBy("since", "model_version")).alias("place"))
    tenths = F.rint(blended_risk_score() * 10).cast("bigint")
    scored = ms.select("claim_id", "model_version", tenths.alias("score")).join(released, "model_version")
    scored = scored.withColumn("flagged", F.col("score") >= REVIEW_THRESHOLD * 10)
    labels = current.select("claim_id", "is_fraud")
    of_claim = Window.partitionBy("claim_id").orderBy("place")
    common = F.lag("place").over(of_claim) == F.col("place") - 1
    moved = scored.join(labels, "claim_id", "left").withColumns({
        "change": F.when(common, F.col("score") - F.lag("score").over(of_claim)),
        "flag_change": F.when(common, F.col("flagged") != F.lag("flagged").over(of_claim))})
    levels = moved.groupBy("model_version", "place", "score").agg(
        F.count("*").alias("n"), F.count_if("is_fraud").alias("frauds"), F.count_if(~F.col("is_fraud")).alias("others"),
        F.count("change").alias("common"), F.sum("change").alias("change"), F.count_if("flag_change").alias("flag_changes"))
    below = Window.partitionBy("model_version").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    # Twice the pairs that a fraud at this level wins, so that ties are whole.
    wins = F.col("frauds").cast("decimal(38,0)") * (2 * F.coalesce(F.sum("others").over(below), F.lit(0)) + F.col("others"))
    totals = levels.withColumn("wins", wins).groupBy("model_version", "place").agg(
        *(F.sum(c).alias(c) for c in ("n", "frauds", "others", "common", "change", "flag_changes", "wins")),
        F.sum(F.col("score") * F.col("n")).alias("score"), F.sum(F.when(F.col("score") >= REVIEW_THRESHOLD * 10, F.col("n"))).alias("flagged"))
    later = F.col("place") > 1
    return totals.orderBy("place").select(
        "model_version", F.col("n").alias("scored"), (F.col("score") / F.col("n") / 10).alias("avg_risk_score"),
        (F.coalesce("flagged", F.lit(0)) / F.col("n")).alias("flagged_share"),
        F.try_divide(F.col("wins").cast("double"), 2.0 * F.col("frauds") * F.col("others")).alias("auc"),
        F.when(later, F.col("common")).alias("common_claims"),
        F.when(later, F.round(F.try_divide("change", "common") / 10, 4)).alias("avg_change"),
        F.when(later, F.col("flag_changes")).alias("flag_changes"))
