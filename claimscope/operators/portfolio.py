"""Portfolio reports over claim rows as delivered.

Every report reads claims_master rows as given: repeats and re-sent versions
each count. NULL group keys form their own group, sums and averages ignore
NULL values, and text keys compare exactly. Money is summed exactly in cents.

Reports that need customer attributes aggregate claims per customer first and
join the customer master afterwards: a fleet account holding a large share of
all claims collapses to one row map-side instead of flooding one join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.functions.calendar import month_key, report_age_band, weekday_name
from claimscope.functions.money import exact_avg, exact_sum


def claims_by_policy_type(cl: DataFrame) -> DataFrame:
    """Claim count, amount total and average, and payout total per policy type."""
    return (
        cl.groupBy("policy_type")
        .agg(
            F.count(F.lit(1)).alias("total_claims"),
            exact_sum("claim_amount").alias("total_amount"),
            exact_avg("claim_amount").alias("avg_amount"),
            exact_sum("payout_amount").alias("total_payout"),
        )
        .orderBy(F.col("total_claims").desc(), F.col("policy_type").asc_nulls_first())
    )


def monthly_claims_trend(cl: DataFrame) -> DataFrame:
    """Claim count, amount total and average per 'yyyy-MM' month with claims."""
    return (
        cl.groupBy(month_key("claim_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("claim_count"),
            exact_sum("claim_amount").alias("total_amount"),
            exact_avg("claim_amount").alias("avg_amount"),
        )
        .orderBy("month")
    )


def claims_by_type_status(cl: DataFrame) -> DataFrame:
    """Claim count and amount per claim type and status."""
    return (
        cl.groupBy("claim_type", "claim_status")
        .agg(F.count(F.lit(1)).alias("count"), exact_sum("claim_amount").alias("total_amount"))
        .orderBy(F.col("claim_type").asc_nulls_first(), F.col("count").desc(), F.col("claim_status").asc_nulls_first())
    )


def claims_by_province(cl: DataFrame) -> DataFrame:
    """Claim count, amount (named total_claims) and payout per province."""
    return (
        cl.groupBy("province")
        .agg(
            F.count(F.lit(1)).alias("claim_count"),
            exact_sum("claim_amount").alias("total_claims"),
            exact_avg("claim_amount").alias("avg_claim"),
            exact_sum("payout_amount").alias("total_payout"),
        )
        .orderBy(F.col("claim_count").desc(), F.col("province").asc_nulls_first())
    )


def approved_payout_by_province(cl: DataFrame) -> DataFrame:
    """Payout per province over claims whose status is exactly 'Approved'."""
    return (
        cl.filter(F.col("claim_status") == "Approved")
        .groupBy("province")
        .agg(exact_sum("payout_amount").alias("total_payout"), F.count(F.lit(1)).alias("claims"))
        .withColumn("avg_payout_per_claim", F.try_divide(F.col("total_payout"), F.col("claims").cast("double")))
        .orderBy(F.col("avg_payout_per_claim").desc_nulls_last(), F.col("province").asc_nulls_first())
    )


def processing_time_by_status(cl: DataFrame) -> DataFrame:
    """Average, minimum and maximum processing days and claim count per status."""
    return cl.groupBy("claim_status").agg(
        F.avg("processing_days").alias("avg_processing_days"),
        F.min("processing_days").alias("min_days"),
        F.max("processing_days").alias("max_days"),
        F.count(F.lit(1)).alias("claim_count"),
    )


def adjuster_workload(cl: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` adjusters with the most claims: amounts, processing time and
    decisions. Ties go to the lower adjuster id, NULL first."""
    return (
        cl.groupBy("adjuster_id")
        .agg(
            F.count(F.lit(1)).alias("claims_handled"),
            exact_avg("claim_amount").alias("avg_claim_amount"),
            F.avg("processing_days").alias("avg_processing_time"),
            F.count_if(F.col("claim_status") == "Approved").alias("approved_count"),
            F.count_if(F.col("claim_status") == "Denied").alias("denied_count"),
        )
        .orderBy(F.col("claims_handled").desc(), F.col("adjuster_id").asc_nulls_first())
        .limit(k)
    )


def claims_per_customer(cl: DataFrame) -> DataFrame:
    """Partial totals per customer: rows, exact cents, non-null amounts and the
    latest claim date. The building block of every customer-level report."""
    return cl.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.rint(F.col("claim_amount") * F.lit(100.0)).cast("bigint")).alias("_cents"),
        F.count("claim_amount").alias("_amounts"),
        F.max("claim_date").alias("_latest"),
    )


def _money(cents: str = "_cents") -> F.Column:
    return (F.col(cents) / F.lit(100.0)).cast("double")


def customer_claim_frequency(cu: DataFrame, cl: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` customers with the most claim rows, with name, tier and claimed
    amounts. Unknown customers drop out; ties go to the lower customer id."""
    per_customer = claims_per_customer(cl)
    people = cu.select("customer_id", "first_name", "last_name", "premium_tier")
    return (
        per_customer.join(people, "customer_id", "inner")
        .select(
            "customer_id",
            F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"),
            "premium_tier",
            F.col("_rows").alias("total_claims"),
            _money().alias("total_claimed"),
            F.try_divide(_money(), F.col("_amounts").cast("double")).alias("avg_claim"),
        )
        .orderBy(F.col("total_claims").desc(), F.col("customer_id").asc())
        .limit(k)
    )


def claims_by_age_group(cu: DataFrame, cl: DataFrame) -> DataFrame:
    """Claim count and average amount per customer age band of the portfolio
    reports (under 25 '18-24' ... '65+'; a missing age counts as '65+')."""
    per_customer = claims_per_customer(cl)
    ages = cu.select("customer_id", report_age_band("age").alias("age_group"))
    return (
        per_customer.join(ages, "customer_id", "inner")
        .groupBy("age_group")
        .agg(
            F.sum("_rows").alias("claim_count"),
            F.try_divide(F.sum("_cents") / F.lit(100.0), F.sum("_amounts").cast("double")).alias("avg_claim"),
        )
        .orderBy("age_group")
    )


def premium_tier_performance(cu: DataFrame, cl: DataFrame) -> DataFrame:
    """Per tier, customers who never claimed included: customers, claim rows,
    amounts claimed and paid, and claims per customer."""
    per_customer = cl.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.rint(F.col("claim_amount") * F.lit(100.0)).cast("bigint")).alias("_cents"),
        F.sum(F.rint(F.col("payout_amount") * F.lit(100.0)).cast("bigint")).alias("_payout_cents"),
    )
    joined = cu.select("customer_id", "premium_tier").join(per_customer, "customer_id", "left")
    return (
        joined.groupBy("premium_tier")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("claims"),
            (F.sum("_cents") / F.lit(100.0)).cast("double").alias("total_claimed"),
            (F.sum("_payout_cents") / F.lit(100.0)).cast("double").alias("total_payout"),
        )
        .withColumn("claims_per_customer", F.try_divide(F.col("claims").cast("double"), F.col("customers").cast("double")))
        .orderBy(F.col("premium_tier").asc_nulls_first())
    )


def claims_by_weekday(cl: DataFrame) -> DataFrame:
    """Claim count and average amount per weekday of the claim date, Sunday first."""
    return (
        cl.groupBy(
            F.dayofweek("claim_date").alias("_dow"),
            weekday_name("claim_date").alias("day_of_week"),
        )
        .agg(F.count(F.lit(1)).alias("claim_count"), exact_avg("claim_amount").alias("avg_amount"))
        .orderBy("_dow")
        .select("day_of_week", "claim_count", "avg_amount")
    )


def quarterly_trends(cl: DataFrame) -> DataFrame:
    """Claim count and amount per year (text), quarter ('Q1'..'Q4') and claim type."""
    return (
        cl.groupBy(
            F.date_format("claim_date", "yyyy").alias("year"),
            F.concat(F.lit("Q"), F.quarter("claim_date").cast("string")).alias("quarter"),
            "claim_type",
        )
        .agg(F.count(F.lit(1)).alias("claims"), exact_sum("claim_amount").alias("total_amount"))
        .orderBy("year", "quarter", F.col("claim_type").asc_nulls_first())
    )
