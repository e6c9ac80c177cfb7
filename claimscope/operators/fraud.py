"""Fraud reports: high-risk lists, indicator profiles, outliers and trends.

Reports over "scored rows" take the output of ``prepare.scored_claims``;
the others read claim rows as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.functions.calendar import month_key
from claimscope.functions.joins import lookup_join
from claimscope.functions.money import exact_avg, exact_sum, pct, sum_when
from claimscope.functions.risk import HIGH_RISK_CATEGORIES, REVIEW_THRESHOLD
from claimscope.sources.schemas import CLAIMS_MASTER_COLUMNS


def high_risk_claims(sc: DataFrame, min_score: float = REVIEW_THRESHOLD) -> DataFrame:
    """Scored rows with risk score at least ``min_score``, key indicators, highest first."""
    return (
        sc.filter(F.col("risk_score") >= F.lit(float(min_score)))
        .select(
            "claim_id", "customer_id", "claim_type", "claim_amount", "claim_date", "risk_score",
            "risk_category", "documentation_score", "police_report_filed", "witness_present",
        )
        .orderBy(F.col("risk_score").desc(), F.col("claim_id"))
    )


def critical_claims(sc: DataFrame) -> DataFrame:
    """Every claim column of Critical rows plus the scores behind the band."""
    return (
        sc.filter(F.col("risk_category") == "Critical")
        .select(*CLAIMS_MASTER_COLUMNS, "risk_score", "anomaly_score", "ml_fraud_probability")
        .orderBy(F.col("risk_score").desc(), F.col("claim_id"))
    )


def suspicious_high_value(cl: DataFrame, multiple: float = 2.0) -> DataFrame:
    """Claims above ``multiple`` times the mean amount of all claims that also
    show weak documentation, late reporting, or neither witness nor police report.

    The portfolio mean is a scalar subquery: one small aggregate job whose
    value is shipped to every task, with no join.
    """
    mean = cl.agg(exact_avg("claim_amount")).scalar()
    weak = (
        (F.col("documentation_score") < 70)
        | (F.col("late_reporting_days") > 7)
        | ((F.col("witness_present") == 0) & (F.col("police_report_filed") == 0))
    )
    return (
        cl.filter((F.col("claim_amount") > F.lit(float(multiple)) * mean) & F.coalesce(weak, F.lit(False)))
        .select(
            "claim_id", "claim_type", "claim_amount", "documentation_score", "late_reporting_days",
            "witness_present", "police_report_filed", F.col("claim_frequency_90d").alias("recent_claims"),
        )
        .orderBy(F.col("claim_amount").desc(), F.col("claim_id"))
    )


def repeat_claimers(cl: DataFrame, min_claims: int = 5) -> DataFrame:
    """Customers with at least ``min_claims`` claim rows: totals, documentation
    and the highest 90-day frequency."""
    return (
        cl.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("claim_count"),
            exact_sum("claim_amount").alias("total_claimed"),
            F.avg("documentation_score").alias("avg_doc_score"),
            F.max("claim_frequency_90d").alias("max_recent_frequency"),
        )
        .filter(F.col("claim_count") >= min_claims)
        .orderBy(F.col("claim_count").desc(), F.col("customer_id"))
    )


def weekend_filing_profile(cl: DataFrame) -> DataFrame:
    """Weekend against weekday filings: volume, amount, documentation and the
    share with a police report."""
    return cl.groupBy(
        F.when(F.col("weekend_filing") == 1, F.lit("Weekend")).otherwise(F.lit("Weekday")).alias("filing_day")
    ).agg(
        F.count(F.lit(1)).alias("claim_count"),
        exact_avg("claim_amount").alias("avg_amount"),
        F.avg("documentation_score").alias("avg_doc_score"),
        pct(F.count_if(F.col("police_report_filed") == 1), F.count(F.lit(1))).alias("police_report_pct"),
    )


def risk_by_claim_type(sc: DataFrame) -> DataFrame:
    """Per claim type: rows, Critical and High counts, average score, flagged rows."""
    return (
        sc.groupBy("claim_type")
        .agg(
            F.count(F.lit(1)).alias("total_claims"),
            F.count_if(F.col("risk_category") == "Critical").alias("critical_count"),
            F.count_if(F.col("risk_category") == "High").alias("high_count"),
            exact_avg("risk_score", 1).alias("avg_risk_score"),
            F.count_if("flagged_for_review").alias("flagged_count"),
        )
        .orderBy(F.col("avg_risk_score").desc_nulls_last(), F.col("claim_type").asc_nulls_first())
    )


def indicators_by_province(cl: DataFrame) -> DataFrame:
    """Per province: documentation, late reporting and the shares of claims
    without police report or witness (missing indicators count as neither)."""
    rows = F.count(F.lit(1))
    return (
        cl.groupBy("province")
        .agg(
            rows.alias("claims"),
            F.avg("documentation_score").alias("avg_doc_score"),
            F.avg("late_reporting_days").alias("avg_late_days"),
            pct(F.count_if(F.col("police_report_filed") == 0), rows).alias("no_police_pct"),
            pct(F.count_if(F.col("witness_present") == 0), rows).alias("no_witness_pct"),
        )
        .orderBy(F.col("avg_doc_score").asc_nulls_last(), F.col("province").asc_nulls_first())
    )


SPREADS = ("variance", "stddev")


def amount_outliers(cl: DataFrame, spread: str = "variance", z: float = 2.0, k: int = 100) -> DataFrame:
    """Claims whose amount exceeds their claim type's mean by ``z`` spreads;
    the ``k`` largest by ratio to the mean.

    ``spread='variance'`` uses the population variance as the spread (the
    published report's rule, which on money-sized amounts lets few or no rows
    through); ``'stddev'`` uses the population standard deviation. Per-type
    statistics are one small aggregate, broadcast after a size check, so the
    claims are never shuffled by their few claim types.
    """
    if spread not in SPREADS:
        raise ValueError(f"spread must be one of {SPREADS}")
    amount = F.col("claim_amount")
    stats = cl.groupBy("claim_type").agg(
        exact_avg(amount).alias("_mean"),
        (F.avg(amount * amount) - F.avg(amount) * F.avg(amount)).alias("_variance"),
        F.stddev_pop(amount).alias("_stddev"),
    )
    width = F.col("_variance") if spread == "variance" else F.col("_stddev")
    return (
        cl.select("claim_type", "claim_id", "claim_amount")
        .join(F.broadcast(stats), "claim_type", "inner")  # a row per claim type
        .filter(amount > F.col("_mean") + F.lit(float(z)) * width)
        .select(
            "claim_type",
            "claim_id",
            "claim_amount",
            F.col("_mean").alias("type_avg"),
            F.try_divide(amount, F.col("_mean")).alias("ratio_to_avg"),
        )
        .orderBy(F.col("ratio_to_avg").desc_nulls_last(), F.col("claim_id"))
        .limit(k)
    )


def new_customer_high_claims(sc: DataFrame, cu: DataFrame, days: int = 90, amount: float = 10_000.0) -> DataFrame:
    """Scored claims filed within ``days`` of the customer relationship starting
    (negative ages count) for more than ``amount``, with the customer start date."""
    picked = sc.filter((F.col("policy_age_days") < days) & (F.col("claim_amount") > F.lit(float(amount))))
    return (
        lookup_join(picked, cu.select("customer_id", "customer_since"), "customer_id")
        .select("claim_id", "customer_id", "claim_amount", "policy_age_days", "customer_since", "risk_score")
        .orderBy(F.col("claim_amount").desc(), F.col("claim_id"))
    )


def monthly_fraud_trend(sc: DataFrame) -> DataFrame:
    """Per month: scored rows, High or Critical rows, average score and the
    amount flagged for review (0 when none)."""
    return (
        sc.groupBy(month_key("claim_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("total_claims"),
            F.count_if(F.col("risk_category").isin(HIGH_RISK_CATEGORIES)).alias("high_risk_claims"),
            exact_avg("risk_score", 1).alias("avg_risk_score"),
            sum_when(F.col("flagged_for_review"), "claim_amount").alias("flagged_amount"),
        )
        .orderBy("month")
    )


def customer_risk_profile(cl: DataFrame, sc: DataFrame) -> DataFrame:
    """Per customer for fraud triage: claim rows, amount claimed, scored rows,
    highest risk score and flagged rows. Both sides are aggregated per customer
    before they meet, so a fleet account costs one row per side."""
    filed = cl.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("claims"),
        exact_sum("claim_amount").alias("total_claimed"),
    )
    scored = sc.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("scored"),
        F.max("risk_score").alias("max_risk_score"),
        F.count_if("flagged_for_review").alias("flagged"),
    )
    return filed.join(scored, filed["customer_id"].eqNullSafe(scored["customer_id"]), "left").select(
        filed["customer_id"],
        "claims",
        "total_claimed",
        F.coalesce("scored", F.lit(0)).cast("bigint").alias("scored"),
        "max_risk_score",
        F.coalesce("flagged", F.lit(0)).cast("bigint").alias("flagged"),
    )


def adjuster_risk_workload(cl: DataFrame, sc: DataFrame) -> DataFrame:
    """Per adjuster (NULL included): claim rows, processing time, scored,
    flagged and investigation rows and the average risk score."""
    handled = cl.groupBy("adjuster_id").agg(
        F.count(F.lit(1)).alias("claims"),
        F.avg("processing_days").alias("avg_processing_time"),
    )
    scored = sc.groupBy("adjuster_id").agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if("flagged_for_review").alias("flagged"),
        F.count_if("requires_investigation").alias("investigation"),
        exact_avg("risk_score", 1).alias("avg_risk_score"),
    )
    return handled.join(scored, handled["adjuster_id"].eqNullSafe(scored["adjuster_id"]), "left").select(
        handled["adjuster_id"],
        "claims",
        "avg_processing_time",
        F.coalesce("scored", F.lit(0)).cast("bigint").alias("scored"),
        F.coalesce("flagged", F.lit(0)).cast("bigint").alias("flagged"),
        F.coalesce("investigation", F.lit(0)).cast("bigint").alias("investigation"),
        "avg_risk_score",
    )

