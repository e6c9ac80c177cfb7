"""Claim preparation: current versions, scored rows, eligibility, enrichment,
caps, settlement and a calendar table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimscope.functions.joins import lookup_join
from claimscope.functions.money import pct
from claimscope.functions.risk import with_risk_fields
from claimscope.sources.schemas import CLAIMS_MASTER_COLUMNS


def dedupe_claims(cl: DataFrame) -> DataFrame:
    """Current version of each claim: the row with the latest ``loaded_at``.

    Rows sharing claim_id and loaded_at are copies, so any of them may win.
    A claim has only a handful of versions, so partitioning by claim_id never
    concentrates work; Spark pushes the ``row_number() = 1`` limit below the
    shuffle, so each task ships at most one row per claim it has seen.
    """
    w = Window.partitionBy("claim_id").orderBy(F.col("loaded_at").desc_nulls_last())
    return (
        cl.withColumn("_version_rank", F.row_number().over(w))
        .filter(F.col("_version_rank") == 1)
        .select(*CLAIMS_MASTER_COLUMNS)
    )


def scored_claims(cl: DataFrame, cs: DataFrame) -> DataFrame:
    """Claim rows joined to their stored scores, with the blended risk score,
    its band and the review flags. Unscored claims and orphan scores drop out;
    repeated claim rows each keep their place."""
    scores = cs.select("claim_id", "anomaly_score", "ml_fraud_probability")
    joined = cl.select(*CLAIMS_MASTER_COLUMNS).join(scores, "claim_id", "inner")
    return with_risk_fields(joined)


def score_fields(cs: DataFrame) -> DataFrame:
    """Risk fields derived from stored scores alone, one row per score row."""
    return with_risk_fields(cs.select("claim_id", "anomaly_score", "ml_fraud_probability"))


def eligible_claims(cl: DataFrame, cu: DataFrame) -> DataFrame:
    """Claims whose customer holds the matching policy: Auto claims of auto
    holders and Home claims of home holders. Unknown customers drop out."""
    holders = cu.select(
        "customer_id",
        F.col("has_auto_policy").alias("_auto"),
        F.col("has_home_policy").alias("_home"),
    )
    holds = ((F.col("policy_type") == "Auto") & F.coalesce(F.col("_auto"), F.lit(False))) | (
        (F.col("policy_type") == "Home") & F.coalesce(F.col("_home"), F.lit(False))
    )
    return lookup_join(cl, holders, "customer_id", "inner").filter(holds).select(*CLAIMS_MASTER_COLUMNS)


def enrich_claims(cl: DataFrame, cu: DataFrame) -> DataFrame:
    """Attach the customer's province and tier and recompute policy age in days
    (negative when the claim predates the relationship; never clamped)."""
    cust = cu.select(
        "customer_id",
        F.col("province").alias("customer_province"),
        "premium_tier",
        "customer_since",
    )
    facts = cl.select("claim_id", "loaded_at", "customer_id", "claim_date")
    return lookup_join(facts, cust, "customer_id", "inner").select(
        "claim_id",
        "loaded_at",
        "customer_id",
        "claim_date",
        "customer_province",
        "premium_tier",
        F.datediff("claim_date", "customer_since").alias("policy_age_days"),
    )


def cap_amounts(cl: DataFrame, terms: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Cap each amount at its policy type's limit; a type without a limit, or a
    missing amount, keeps its value. The ``carry`` columns come along."""
    limits = F.broadcast(terms.groupBy("policy_type").agg(F.min("amount_cap").alias("_cap")))
    return (
        cl.select("claim_id", "loaded_at", "policy_type", "claim_amount", *carry)
        .join(limits, "policy_type", "left")
        .select(
            "claim_id",
            "loaded_at",
            "policy_type",
            "claim_amount",
            F.when(F.col("_cap").isNull() | F.col("claim_amount").isNull(), F.col("claim_amount"))
            .otherwise(F.least("claim_amount", "_cap"))
            .alias("capped_amount"),
            *carry,
        )
    )


# Deductible for any policy type and tier pair missing from the schedule.
DEFAULT_DEDUCTIBLE = 500


def settle_claims(cl: DataFrame, cu: DataFrame, terms: DataFrame,
                  default_deductible: int = DEFAULT_DEDUCTIBLE, carry: tuple[str, ...] = ()) -> DataFrame:
    """Recompute the deductible from policy type and the customer's tier, and
    the payout max(0, amount - deductible) to cents, halves away from zero.
    Status is ignored, as in the claims system. The ``carry`` columns come along."""
    tiers = cu.select("customer_id", "premium_tier")
    schedule = F.broadcast(
        terms.groupBy("policy_type", "premium_tier").agg(F.min("deductible").alias("_deductible"))
    )
    facts = cl.select(*dict.fromkeys(["claim_id", "loaded_at", "customer_id", "policy_type", "claim_amount", *carry]))
    joined = lookup_join(facts, tiers, "customer_id", "left").join(schedule, ["policy_type", "premium_tier"], "left")
    deductible = F.coalesce(F.col("_deductible"), F.lit(default_deductible)).cast("int")
    amount = F.col("claim_amount")
    payout = F.when(amount.isNotNull(), F.round(F.greatest(F.lit(0.0), amount - deductible), 2))
    return joined.select(
        "claim_id",
        "loaded_at",
        "premium_tier",
        deductible.alias("deductible"),
        payout.alias("payout_amount"),
        *carry,
    )


def calendar(bounds: DataFrame) -> DataFrame:
    """One row per day from ``start`` to ``end`` (both included) of each bounds
    row: year, quarter, month and its name, ISO week, weekday (Monday = 0) and
    its name, and a weekend flag."""
    days = bounds.select(F.explode(F.sequence(F.col("start"), F.col("end"))).alias("date"))
    dow = (F.dayofweek("date") + 5) % 7
    return days.select(
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.weekofyear("date").alias("week"),
        dow.alias("day_of_week"),
        F.date_format("date", "EEEE").alias("day_name"),
        (dow >= 5).alias("is_weekend"),
    )


def date_dimension(spark: SparkSession, start: str = "2023-01-01", end: str = "2025-12-31") -> DataFrame:
    """Calendar table between two dates, both included."""
    return calendar(spark.range(1).select(F.to_date(F.lit(start)).alias("start"), F.to_date(F.lit(end)).alias("end")))


def claim_calendar(cl: DataFrame) -> DataFrame:
    """Calendar table covering every claim date, from the first to the last."""
    return calendar(cl.agg(F.min("claim_date").alias("start"), F.max("claim_date").alias("end")))


def dataset_summary(cl: DataFrame, cu: DataFrame) -> DataFrame:
    """Customer count, claim rows, distinct claims and the labelled fraud rate."""
    labelled = cl.agg(
        F.count(F.lit(1)).alias("claim_rows"),
        F.count_distinct("claim_id").alias("claims"),
        pct(F.count_if(F.col("is_fraud")), F.count("is_fraud")).alias("fraud_rate"),
    )
    customers = cu.agg(F.count(F.lit(1)).alias("customers")).scalar()
    return labelled.select(
        customers.alias("customers"),
        F.col("claim_rows").cast("bigint"),
        F.col("claims").cast("bigint"),
        "fraud_rate",
    )
