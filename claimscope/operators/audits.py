"""Audits over current claims: policy coverage, loss ratios, claim history and
the effect of review thresholds.

Claims are added up per customer (or customer and day) before any join or window,
so an account that files a large share of all claims becomes a few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.functions.money import exact_sum, exact_sum_or_zero, sum_when
from claimscope.operators.prepare import cap_amounts, dedupe_claims, scored_claims, settle_claims
from claimscope.session import settled


def eligible_claims_by_customer(cl: DataFrame, cu: DataFrame) -> DataFrame:
    """Per customer, the claims filed under a policy type that the customer does
    not hold; all claims of unknown customers count. Others are left out."""
    filed = dedupe_claims(cl).groupBy("customer_id", "policy_type").agg(
        F.count("claim_id").alias("claims"), exact_sum("claim_amount").alias("amount"))
    holders = cu.select("customer_id", "has_auto_policy", "has_home_policy", F.lit(True).alias("known"))
    covered = F.coalesce(F.when(F.col("policy_type") == "Auto", F.col("has_auto_policy"))
                         .when(F.col("policy_type") == "Home", F.col("has_home_policy")), F.lit(False))

    def of_type(name: str):
        return F.coalesce(F.sum(F.when(F.col("policy_type") == name, F.col("claims"))), F.lit(0))

    return filed.join(holders, "customer_id", "left").filter(~covered).groupBy("customer_id").agg(
        F.coalesce(F.bool_or("known"), F.lit(False)).alias("known_customer"),
        F.sum("claims").alias("uncovered_claims"),
        of_type("Auto").alias("auto_claims"),
        of_type("Home").alias("home_claims"),
        exact_sum_or_zero("amount").alias("uncovered_amount"),
    )


def earned_premium(policies: DataFrame, start: str, end: str, *keys: str) -> DataFrame:
    """Premium earned from ``start`` to ``end`` (both included) per ``keys``, in cents
    times days of a year's premium. A term earns by the day, up to the day before
    ``term_end``."""
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    days = F.greatest(F.lit(0), F.datediff(F.least("term_end", F.date_add(last, 1)), F.greatest("term_start", first)))
    return policies.groupBy(*keys).agg(F.sum(F.rint(F.col("annual_premium") * 100).cast("bigint") * days).alias("cent_days"))


def paid_claims(cl: DataFrame, start: str, end: str, *keys: str) -> DataFrame:
    """Payouts of approved current claims dated ``start`` to ``end`` (both included)."""
    dated = F.col("claim_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    return dedupe_claims(cl).filter((F.col("claim_status") == "Approved") & dated).groupBy(*keys).agg(exact_sum("payout_amount").alias("paid"))


def loss_ratio(policies: DataFrame, cl: DataFrame, cu: DataFrame, start: str, end: str) -> DataFrame:
    """Approved payouts over the premium earned from ``start`` to ``end`` (both
    included), per province and premium tier of the customer."""
    earned = earned_premium(policies, start, end, "customer_id")
    paid = paid_claims(cl, start, end, "customer_id")
    return (
        cu.select("customer_id", "province", "premium_tier")
        .join(earned, "customer_id", "left").join(paid, "customer_id", "left")
        .groupBy("province", "premium_tier")
        .agg((F.coalesce(F.sum("cent_days"), F.lit(0)) / F.lit(36500.0)).alias("earned_premium"),
             exact_sum_or_zero("paid").alias("paid_claims"))
        .withColumn("loss_ratio", F.try_divide("paid_claims", "earned_premium"))
    )


def history_indicators(cl: DataFrame) -> DataFrame:
    """Each current claim's history from the customer's claims on earlier days:
    how many, how many in the 90 days before, and the claim's amount over their
    mean amount (null without one)."""
    current = dedupe_claims(cl).select("claim_id", "customer_id", "claim_date", "claim_amount")
    days = current.groupBy("customer_id", "claim_date").agg(
        F.count("claim_id").alias("n"), F.count("claim_amount").alias("priced"), exact_sum("claim_amount").alias("amount"))
    by_day = Window.partitionBy("customer_id").orderBy(F.unix_date("claim_date"))
    before, recent = by_day.rangeBetween(Window.unboundedPreceding, -1), by_day.rangeBetween(-90, -1)
    history = days.select(
        "customer_id", "claim_date",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("previous_claims"),
        F.coalesce(F.sum("n").over(recent), F.lit(0)).alias("claims_90d"),
        F.try_divide(F.sum("amount").over(before), F.sum("priced").over(before)).alias("mean_amount"),
    )
    return current.join(history, ["customer_id", "claim_date"]).select(
        "claim_id", "customer_id", "claim_date", "previous_claims", "claims_90d",
        F.try_divide("claim_amount", "mean_amount").alias("amount_ratio"))


def review_thresholds(cl: DataFrame, cs: DataFrame) -> DataFrame:
    """For each whole review threshold from 0 to 100: how many labelled claims
    would go to review, and how much of the known fraud they hold."""
    labelled = scored_claims(dedupe_claims(cl), cs).filter("is_fraud is not null")
    level = F.least(F.greatest(F.floor("risk_score"), F.lit(0)), F.lit(100)).cast("int")
    levels = labelled.groupBy(level.alias("threshold")).agg(
        F.count("claim_id").alias("n"), F.count_if("is_fraud").alias("frauds"),
        sum_when(F.col("is_fraud"), "claim_amount").alias("amount"))
    # 101 rows from here on.
    every = cl.sparkSession.range(101).select(F.col("id").cast("int").alias("threshold")).join(levels, "threshold", "left")
    above = Window.orderBy(F.desc("threshold")).rowsBetween(Window.unboundedPreceding, 0)
    totals = every.select(
        "threshold",
        F.coalesce(F.sum("n").over(above), F.lit(0)).alias("reviewed"),
        F.coalesce(F.sum("frauds").over(above), F.lit(0)).alias("frauds_caught"),
        F.coalesce(F.round(F.sum("amount").over(above), 2), F.lit(0.0)).alias("amount_caught"),
        F.sum("frauds").over(Window.partitionBy()).alias("all_frauds"))
    return totals.select(
        "threshold", "reviewed", "frauds_caught",
        F.coalesce(F.try_divide("frauds_caught", "reviewed"), F.lit(0.0)).alias("precision"),
        F.coalesce(F.try_divide("frauds_caught", "all_frauds"), F.lit(0.0)).alias("recall"),
        "amount_caught").orderBy("threshold")


def audit_payouts(cl: DataFrame, policies: DataFrame, cu: DataFrame, terms: DataFrame) -> DataFrame:
    """Approved current claims that were paid more or less than was due: the capped
    amount less the deductible if a policy of the claim's type was in force on the day
    of loss, else nothing.

    Coverage is looked up once for each customer, policy type and day, so neither many
    claims of one account nor overlapping terms multiply rows."""
    day = ["customer_id", "policy_type", "claim_date"]
    approved = settled(
        dedupe_claims(cl)
        .filter("claim_id is not null and claim_status = 'Approved' and claim_amount is not null and payout_amount is not null")
        .select("claim_id", "loaded_at", *day, "claim_amount", F.col("payout_amount").alias("paid")))
    days, held = approved.select(*day).distinct(), policies.select("customer_id", "policy_type", "term_start", "term_end")
    in_force = [days["customer_id"] == held["customer_id"], days["policy_type"] == held["policy_type"],
                days["claim_date"] >= held["term_start"], days["claim_date"] < held["term_end"]]
    covered = days.join(held, in_force, "left_semi").withColumn("covered", F.lit(True))
    # Each step hands on what the next ones read, so claims are never joined to themselves.
    capped = cap_amounts(approved, terms, carry=("customer_id", "claim_date", "paid"))
    capped = capped.drop("claim_amount").withColumnRenamed("capped_amount", "claim_amount")
    due = settle_claims(capped, cu, terms, carry=(*day, "paid")).withColumnRenamed("payout_amount", "full")
    rows = due.join(covered, day, "left").select(
        "claim_id", "customer_id", F.col("covered").isNotNull().alias("in_force"), F.col("paid").alias("payout_amount"),
        F.when(F.col("covered"), F.col("full")).otherwise(0.0).alias("due"))
    return rows.withColumn("overpaid", F.round(F.col("payout_amount") - F.col("due"), 2)).filter("overpaid <> 0")
