"""Interactive analytics over a selection of scored claims.

The dashboard's pages as parameterised DataFrame functions. ``filter_claims``
turns a claim-date range and policy types into a selection; the other
operators summarise a selection. Customer-level figures aggregate the
selection per customer before joining the customer master, so no single
customer's claims ever meet the join one row at a time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.functions.calendar import dashboard_age_band, month_key
from claimscope.functions.joins import lookup_join
from claimscope.functions.money import exact_avg, exact_sum_or_zero, pct
from claimscope.functions.risk import HIGH_RISK_CATEGORIES

DateLike = str | dt.date | None

# Service level: claims processed in more than this many days breach it.
SLA_DAYS = 14


def _date(value: DateLike) -> Column:
    return F.to_date(F.lit(str(value)))


def _selected(start: DateLike, end: DateLike, policy_types: Sequence[str] | None) -> Column:
    cond = F.lit(True)
    if start is not None and end is not None:
        cond = cond & F.col("claim_date").between(_date(start), _date(end))
    if policy_types:
        cond = cond & F.col("policy_type").isin(list(policy_types))
    return cond


def filter_claims(sc: DataFrame, start: DateLike = None, end: DateLike = None,
                  policy_types: Sequence[str] | None = None) -> DataFrame:
    """Scored rows with start <= claim_date <= end (only when both are given)
    whose policy type is one of ``policy_types`` (an empty list keeps all)."""
    return sc.filter(_selected(start, end, policy_types))


def filter_domains(sc: DataFrame, start: DateLike = None, end: DateLike = None,
                   policy_types: Sequence[str] | None = None) -> DataFrame:
    """Values offered as filters, in one pass: date bounds and policy types over
    all scored rows; amount bounds, statuses and risk bands over the selection."""
    chosen = _selected(start, end, policy_types)
    return sc.agg(
        F.min("claim_date").alias("min_date"),
        F.max("claim_date").alias("max_date"),
        F.sort_array(F.collect_set("policy_type")).alias("policy_types"),
        F.min(F.when(chosen, F.col("claim_amount"))).alias("min_amount"),
        F.max(F.when(chosen, F.col("claim_amount"))).alias("max_amount"),
        F.sort_array(F.collect_set(F.when(chosen, F.col("claim_status")))).alias("statuses"),
        F.sort_array(F.collect_set(F.when(chosen, F.col("risk_category")))).alias("categories"),
    )


def executive_kpis(sel: DataFrame, sla_days: int = SLA_DAYS) -> DataFrame:
    """Headline figures of a selection; every value is 0 on an empty selection."""
    rows = F.count(F.lit(1))
    return sel.agg(
        rows.alias("total_claims"),
        exact_sum_or_zero("payout_amount").alias("total_payout"),
        F.coalesce(exact_avg("payout_amount"), F.lit(0.0)).alias("avg_payout"),
        F.coalesce(F.avg("processing_days"), F.lit(0.0)).alias("avg_processing"),
        F.coalesce(pct(F.count_if(F.col("claim_status") == "Approved"), rows), F.lit(0.0)).alias("approval_rate"),
        F.coalesce(pct(F.count_if(F.col("processing_days") > sla_days), rows), F.lit(0.0)).alias("sla_breach_rate"),
    )


def period_over_period(sc: DataFrame, start: DateLike = None, end: DateLike = None,
                       policy_types: Sequence[str] | None = None) -> DataFrame:
    """Percent change of the selection's claim count and payout against the
    preceding window [start - (end - start) days, start), which ignores the
    policy filter. Both 0 without a range or with an empty previous window; the
    payout change is NULL when the previous payout is 0.

    One scan with conditional aggregates serves both windows.
    """
    if start is None or end is None:
        return sc.agg(F.count(F.lit(1)).alias("_rows")).select(
            F.lit(0.0).alias("claims_delta"), F.lit(0.0).alias("payout_delta")
        )
    s, e = _date(start), _date(end)
    prev_start = F.date_sub(s, F.datediff(e, s))
    current = _selected(start, end, policy_types)
    previous = (F.col("claim_date") >= prev_start) & (F.col("claim_date") < s)
    window = sc.filter(F.col("claim_date").between(prev_start, e))
    totals = window.agg(
        F.count_if(current).alias("cur_n"),
        exact_sum_or_zero(F.when(current, F.col("payout_amount"))).alias("cur_pay"),
        F.count_if(previous).alias("prev_n"),
        exact_sum_or_zero(F.when(previous, F.col("payout_amount"))).alias("prev_pay"),
    )
    empty = F.col("prev_n") == 0
    return totals.select(
        F.when(empty, F.lit(0.0))
        .otherwise(pct(F.col("cur_n") - F.col("prev_n"), F.col("prev_n")))
        .alias("claims_delta"),
        F.when(empty, F.lit(0.0))
        .otherwise(pct(F.col("cur_pay") - F.col("prev_pay"), F.col("prev_pay")))
        .alias("payout_delta"),
    )


def monthly_volume_payout(sel: DataFrame) -> DataFrame:
    """Claim count and payout per 'yyyy-MM' period of the selection."""
    return (
        sel.groupBy(month_key("claim_date").alias("period"))
        .agg(F.count(F.lit(1)).alias("claim_count"), exact_sum_or_zero("payout_amount").alias("total_payout"))
        .orderBy("period")
    )


def status_distribution(sel: DataFrame) -> DataFrame:
    """Rows per non-null claim status as stored, most frequent first."""
    return (
        sel.filter(F.col("claim_status").isNotNull())
        .groupBy("claim_status")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), "claim_status")
    )


def avg_payout_by_province(sel: DataFrame) -> DataFrame:
    """Average payout per province over all statuses, highest first."""
    return (
        sel.filter(F.col("province").isNotNull())
        .groupBy("province")
        .agg(exact_avg("payout_amount").alias("avg_payout"))
        .filter(F.col("avg_payout").isNotNull())
        .orderBy(F.col("avg_payout").desc(), "province")
    )


def daily_high_risk(sel: DataFrame) -> DataFrame:
    """High and Critical rows per claim date; days without any are absent."""
    return (
        sel.filter(F.col("risk_category").isin(HIGH_RISK_CATEGORIES))
        .groupBy("claim_date")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("claim_date")
    )


def risk_distribution(sel: DataFrame) -> DataFrame:
    """Rows per non-null risk band, most frequent first."""
    return (
        sel.filter(F.col("risk_category").isNotNull())
        .groupBy("risk_category")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), "risk_category")
    )


def risk_amount_points(sel: DataFrame) -> DataFrame:
    """One point per selected row for the risk-against-amount scatter."""
    return sel.select(
        "claim_id", "claim_type", "province", "claim_amount", "risk_score", "risk_category", "amount_vs_avg_ratio"
    )


def top_suspicious_claims(sel: DataFrame, above: float = 75.0, k: int = 20) -> DataFrame:
    """The ``k`` highest scores strictly above ``above``; ties by claim id, then load time."""
    return (
        sel.filter(F.col("risk_score") > F.lit(float(above)))
        .orderBy(F.col("risk_score").desc(), F.col("claim_id"), F.col("loaded_at"))
        .limit(k)
        .select("claim_id", "claim_date", "claim_type", "claim_amount", "risk_score", "risk_category", "province")
    )


def _per_customer(sel: DataFrame) -> DataFrame:
    return sel.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.rint(F.col("claim_amount") * F.lit(100.0)).cast("bigint")).alias("_cents"),
        F.count("claim_amount").alias("_amounts"),
        F.max("claim_date").alias("_latest"),
    )


def customer_kpis(sel: DataFrame, cu: DataFrame, as_of: DateLike) -> DataFrame:
    """Customer figures of the selection, each weighted per joined claim row:
    mean tenure in days and whole years, claims per claimant, modal tier (ties
    to the alphabetically first), claimants, and whether the latest claim lies
    within 12 months of ``as_of``. Zeros, 'N/A' and false on empty input."""
    ref = _date(as_of)
    joined = _per_customer(sel).join(cu.select("customer_id", "customer_since", "premium_tier"), "customer_id", "inner")
    per_tier = joined.groupBy("premium_tier").agg(
        F.sum("_rows").alias("_rows"),
        F.sum(F.col("_rows") * F.datediff(ref, F.col("customer_since"))).alias("_tenure"),
        F.count(F.lit(1)).alias("_claimants"),
        F.max("_latest").alias("_latest"),
    )
    totals = per_tier.agg(
        F.sum("_rows").alias("_rows"),
        F.sum("_tenure").alias("_tenure"),
        F.sum("_claimants").alias("_claimants"),
        F.max("_latest").alias("_latest"),
        F.min_by(
            "premium_tier",
            F.when(F.col("premium_tier").isNotNull(), F.struct(-F.col("_rows"), F.col("premium_tier"))),
        ).alias("_mode"),
    )
    avg_days = F.coalesce(F.try_divide(F.col("_tenure").cast("double"), F.col("_rows").cast("double")), F.lit(0.0))
    return totals.select(
        avg_days.alias("avg_tenure_days"),
        (avg_days / F.lit(365.0)).cast("int").alias("avg_tenure_years"),
        F.coalesce(
            F.try_divide(F.col("_rows").cast("double"), F.col("_claimants").cast("double")), F.lit(0.0)
        ).alias("claims_per_claimant"),
        F.coalesce(F.col("_mode"), F.lit("N/A")).alias("modal_tier"),
        F.coalesce(F.col("_claimants"), F.lit(0)).cast("bigint").alias("claimants"),
        F.coalesce(F.col("_latest") >= F.add_months(ref, -12), F.lit(False)).alias("recent_activity"),
    )


def age_group_by_claim_type(sel: DataFrame, cu: DataFrame) -> DataFrame:
    """Selected rows per dashboard age band and claim type; ages without a band are dropped."""
    per_customer_type = sel.groupBy("customer_id", "claim_type").agg(F.count(F.lit(1)).alias("_rows"))
    ages = cu.select("customer_id", dashboard_age_band("age").alias("age_group"))
    return (
        per_customer_type.join(ages, "customer_id", "inner")
        .filter(F.col("age_group").isNotNull())
        .groupBy("age_group", "claim_type")
        .agg(F.sum("_rows").alias("count"))
        .orderBy("age_group", "claim_type")
    )


def tier_claim_stats(sel: DataFrame, cu: DataFrame) -> DataFrame:
    """Average claim amount and distinct claimants per non-null premium tier."""
    joined = _per_customer(sel).join(cu.select("customer_id", "premium_tier"), "customer_id", "inner")
    return (
        joined.filter(F.col("premium_tier").isNotNull())
        .groupBy("premium_tier")
        .agg(
            F.try_divide(F.sum("_cents") / F.lit(100.0), F.sum("_amounts").cast("double")).alias("avg_claim"),
            F.count(F.lit(1)).alias("claimants"),
        )
        .orderBy("premium_tier")
    )


def customer_value(sel: DataFrame, cu: DataFrame, as_of: DateLike) -> DataFrame:
    """Per claimant: start date, claim rows, amount claimed, tier, credit score
    and tenure in days at ``as_of``."""
    ref = _date(as_of)
    people = cu.select("customer_id", "customer_since", "premium_tier", "credit_score")
    return _per_customer(sel).join(people, "customer_id", "inner").select(
        "customer_id",
        "customer_since",
        F.col("_rows").alias("claim_count"),
        F.coalesce((F.col("_cents") / F.lit(100.0)).cast("double"), F.lit(0.0)).alias("total_claimed"),
        "premium_tier",
        "credit_score",
        F.datediff(ref, F.col("customer_since")).alias("tenure_days"),
    )


def top_customers(sel: DataFrame, cu: DataFrame, as_of: DateLike, k: int = 15) -> DataFrame:
    """The ``k`` claimants with the largest amount claimed; ties by customer id."""
    return (
        customer_value(sel, cu, as_of)
        .orderBy(F.col("total_claimed").desc(), F.col("customer_id"))
        .limit(k)
        .select("customer_id", "claim_count", "total_claimed", "premium_tier", "credit_score", "tenure_days")
    )


def _credit_observations(sel: DataFrame, cu: DataFrame) -> DataFrame:
    """(premium_tier, credit_score, weight): how many selected claims carry each
    credit score in each tier, built from per-customer counts."""
    per_customer = sel.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_rows"))
    return (
        per_customer.join(cu.select("customer_id", "premium_tier", "credit_score"), "customer_id", "inner")
        .filter(F.col("premium_tier").isNotNull() & F.col("credit_score").isNotNull())
        .groupBy("premium_tier", "credit_score")
        .agg(F.sum("_rows").alias("_weight"))
    )


def credit_score_by_tier(sel: DataFrame, cu: DataFrame) -> DataFrame:
    """Box-plot statistics of credit scores per tier, one observation per
    selected claim: n, min, quartiles (linear interpolation at p * (n - 1)),
    max and the 1.5 * IQR whiskers.

    Quartiles are exact: ``percentile`` with the claim count as frequency runs
    over distinct (tier, score) pairs, whose number is bounded by the score range.
    """
    obs = _credit_observations(sel, cu)
    stats = obs.groupBy("premium_tier").agg(
        F.sum("_weight").alias("n"),
        F.min("credit_score").alias("min"),
        F.percentile("credit_score", [0.25, 0.5, 0.75], F.col("_weight")).alias("_q"),
        F.max("credit_score").alias("max"),
    )
    stats = stats.select(
        "premium_tier", "n", "min",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "max",
    )
    iqr = F.col("q3") - F.col("q1")
    lower = F.col("q1") - F.lit(1.5) * iqr
    upper = F.col("q3") + F.lit(1.5) * iqr
    whiskers = (
        obs.join(stats, "premium_tier", "inner")
        .groupBy("premium_tier", "n", "min", "q1", "median", "q3", "max")
        .agg(
            F.min(F.when(F.col("credit_score") >= lower, F.col("credit_score"))).alias("lower_whisker"),
            F.max(F.when(F.col("credit_score") <= upper, F.col("credit_score"))).alias("upper_whisker"),
        )
    )
    return whiskers.select(
        "premium_tier", F.col("n").cast("bigint"), "min", "q1", "median", "q3", "max", "lower_whisker", "upper_whisker"
    ).orderBy("premium_tier")


def approx_credit_score_quartiles(sel: DataFrame, cu: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate credit-score quartiles per tier for very large selections:
    each quartile is an observation whose rank is within n / ``accuracy`` of
    the exact rank. n, min and max are exact."""
    people = cu.select("customer_id", "premium_tier", "credit_score")
    obs = lookup_join(sel.select("customer_id"), people, "customer_id").filter(
        F.col("premium_tier").isNotNull() & F.col("credit_score").isNotNull()
    )
    stats = obs.groupBy("premium_tier").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("credit_score").alias("min"),
        F.percentile_approx("credit_score", [0.25, 0.5, 0.75], accuracy).alias("_q"),
        F.max("credit_score").alias("max"),
    )
    return stats.select(
        "premium_tier", "n", "min",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "max",
    ).orderBy("premium_tier")


def explore_claims(sel: DataFrame, statuses: Sequence[str] | None = None, categories: Sequence[str] | None = None,
                   min_amount: float | None = None, max_amount: float | None = None) -> DataFrame:
    """Narrow a selection by statuses and risk bands (empty keeps all) and an
    amount range, both ends included."""
    out = sel
    if statuses:
        out = out.filter(F.col("claim_status").isin(list(statuses)))
    if categories:
        out = out.filter(F.col("risk_category").isin(list(categories)))
    if min_amount is not None:
        out = out.filter(F.col("claim_amount") >= F.lit(float(min_amount)))
    if max_amount is not None:
        out = out.filter(F.col("claim_amount") <= F.lit(float(max_amount)))
    return out


def search_claims(sel: DataFrame, pattern: str | None = None) -> DataFrame:
    """Rows whose claim id contains a match of the regular expression
    ``pattern``, ignoring case; an empty pattern keeps all."""
    if not pattern:
        return sel
    return sel.filter(F.col("claim_id").rlike("(?i)" + pattern))


def selection_stats(sel: DataFrame) -> DataFrame:
    """Rows, amount, mean risk score and Critical rows of the explorer's selection."""
    return sel.agg(
        F.count(F.lit(1)).alias("claims"),
        exact_sum_or_zero("claim_amount").alias("total_amount"),
        exact_avg("risk_score", 1).alias("avg_risk_score"),
        F.count_if(F.col("risk_category") == "Critical").alias("critical_count"),
    )
