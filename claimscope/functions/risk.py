"""Risk score blending, banding and review flags.

These rules are shared by every report over scored claims and by the scoring
job itself, so they are defined once here.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blend weights of the anomaly score and the classifier probability.
ANOMALY_WEIGHT = 0.4
PROBABILITY_WEIGHT = 0.6

# Review thresholds on the blended score.
REVIEW_THRESHOLD = 70.0
INVESTIGATE_THRESHOLD = 85.0

# Right-closed score bands: (0, 25] Low, (25, 50] Medium, (50, 75] High, (75, 100] Critical.
RISK_BANDS = [(0.0, 25.0, "Low"), (25.0, 50.0, "Medium"), (50.0, 75.0, "High"), (75.0, 100.0, "Critical")]

HIGH_RISK_CATEGORIES = ["High", "Critical"]


def round_half_even(col: Column, places: int = 1) -> Column:
    """Round to ``places`` decimals, halves to even, on the double ``10**places * x``."""
    scale = float(10 ** places)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def blended_risk_score(anomaly: Column | str = "anomaly_score",
                       probability: Column | str = "ml_fraud_probability") -> Column:
    """0.4 * anomaly + 0.6 * probability, or the anomaly score alone without a
    probability; one decimal, halves to even."""
    a = F.col(anomaly) if isinstance(anomaly, str) else anomaly
    p = F.col(probability) if isinstance(probability, str) else probability
    raw = F.when(p.isNull(), a).otherwise(F.lit(ANOMALY_WEIGHT) * a + F.lit(PROBABILITY_WEIGHT) * p)
    return round_half_even(raw, 1)


def risk_category(score: Column | str = "risk_score") -> Column:
    """Band of a score; NULL for 0, negative, above 100 or missing scores."""
    s = F.col(score) if isinstance(score, str) else score
    expr = None
    for low, high, label in RISK_BANDS:
        cond = (s > F.lit(low)) & (s <= F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def at_least(score: Column | str, threshold: float) -> Column:
    """``score >= threshold``, false for a missing score."""
    s = F.col(score) if isinstance(score, str) else score
    return F.coalesce(s >= F.lit(float(threshold)), F.lit(False))


def with_risk_fields(df, review: float = REVIEW_THRESHOLD, investigate: float = INVESTIGATE_THRESHOLD):
    """Add risk_score, risk_category, flagged_for_review and requires_investigation
    to a frame holding anomaly_score and ml_fraud_probability."""
    return (
        df.withColumn("risk_score", blended_risk_score())
        .withColumn("risk_category", risk_category("risk_score"))
        .withColumn("flagged_for_review", at_least("risk_score", review))
        .withColumn("requires_investigation", at_least("risk_score", investigate))
    )
