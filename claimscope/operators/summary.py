"""The published summary: overview figures and small sections of the static
dashboard, and the single nested document that carries them all.

Sections are computed on the unfiltered tables. Keys with no value are left
out of keyed sections and empty sums read 0, as a published figure should.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.functions.calendar import month_key
from claimscope.functions.money import exact_avg, exact_sum_or_zero, pct
from claimscope.functions.risk import HIGH_RISK_CATEGORIES, REVIEW_THRESHOLD, round_half_even
from claimscope.operators import analytics
from claimscope.session import settled


def portfolio_overview(cl: DataFrame, cu: DataFrame, fs: DataFrame, sc: DataFrame) -> DataFrame:
    """One row of published figures under their JSON key names.

    ``fs`` holds per-score risk fields (scores alone), ``sc`` the scored claim rows.
    Claim figures, the customer count, the high-risk count and the flagged amount
    are four independent aggregates joined as scalar subqueries.
    """
    rows = F.count(F.lit(1))
    claims = cl.agg(
        rows.alias("totalClaims"),
        round_half_even(exact_sum_or_zero("claim_amount"), 2).alias("totalClaimAmount"),
        round_half_even(exact_sum_or_zero("payout_amount"), 2).alias("totalPayout"),
        round_half_even(F.coalesce(exact_avg("claim_amount"), F.lit(0.0)), 2).alias("avgClaimAmount"),
        round_half_even(F.coalesce(F.avg("processing_days"), F.lit(0.0)), 1).alias("avgProcessingDays"),
        round_half_even(F.coalesce(pct(F.count_if(F.col("claim_status") == "Approved"), rows), F.lit(0.0)), 1).alias(
            "approvalRate"
        ),
    )
    customers = cu.agg(F.count(F.lit(1))).scalar()
    high_risk = fs.agg(F.count_if(F.col("risk_category").isin(HIGH_RISK_CATEGORIES))).scalar()
    flagged = sc.filter("flagged_for_review").agg(round_half_even(exact_sum_or_zero("claim_amount"), 2)).scalar()
    return claims.select(
        "totalClaims",
        customers.alias("totalCustomers"),
        "totalClaimAmount",
        "totalPayout",
        "avgClaimAmount",
        "avgProcessingDays",
        "approvalRate",
        high_risk.alias("highRiskCount"),
        flagged.alias("flaggedAmount"),
    )


def claim_type_totals(cl: DataFrame) -> DataFrame:
    """Rows and amount per non-null claim type; types shared by Auto and Home merge."""
    return (
        cl.filter(F.col("claim_type").isNotNull())
        .groupBy(F.col("claim_type").alias("type"))
        .agg(F.count(F.lit(1)).alias("count"), exact_sum_or_zero("claim_amount").alias("amount"))
        .orderBy("type")
    )


def recent_months(cl: DataFrame, n: int = 12) -> DataFrame:
    """Rows and amount for the latest ``n`` months that have claims, oldest first."""
    monthly = cl.groupBy(month_key("claim_date").alias("month")).agg(
        F.count(F.lit(1)).alias("count"), exact_sum_or_zero("claim_amount").alias("amount")
    )
    return monthly.filter(F.col("month").isNotNull()).orderBy(F.col("month").desc()).limit(n).orderBy("month")


def province_totals(cl: DataFrame) -> DataFrame:
    """Rows and amount per non-null province, alphabetical."""
    return (
        cl.filter(F.col("province").isNotNull())
        .groupBy("province")
        .agg(F.count(F.lit(1)).alias("count"), exact_sum_or_zero("claim_amount").alias("amount"))
        .orderBy("province")
    )


def flagged_sample(sc: DataFrame, k: int = 20, min_score: float = REVIEW_THRESHOLD) -> DataFrame:
    """The first ``k`` scored rows at or above ``min_score`` by claim id, then load time."""
    return (
        sc.filter(F.col("risk_score") >= F.lit(float(min_score)))
        .orderBy("claim_id", "loaded_at")
        .limit(k)
        .select("claim_id", "claim_type", "claim_amount", "risk_score", "risk_category")
    )


def policy_split(cl: DataFrame) -> DataFrame:
    """Rows per non-null policy type, most frequent first."""
    return (
        cl.filter(F.col("policy_type").isNotNull())
        .groupBy("policy_type")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), "policy_type")
    )


# Keys of the claim sections of the dashboard, each a grouping set of one aggregate.
SECTION_KEYS = ["claim_type", "month", "province", "policy_type", "claim_status"]


def section_totals(cl: DataFrame) -> DataFrame:
    """Per-key totals of every claim section in one scan and one shuffle: a
    grouping-sets aggregate over claim type, month, province, policy type and
    status, plus the empty set for the portfolio figures. ``_g_<key>`` is 0 on
    the rows grouped by that key. The result has one row per key value."""
    keyed = cl.select(
        "claim_type", month_key("claim_date").alias("month"), "province", "policy_type", "claim_status",
        "claim_amount", "payout_amount", "processing_days",
    )
    sets = [[F.col(k)] for k in SECTION_KEYS] + [[]]
    return keyed.groupingSets(sets, *SECTION_KEYS).agg(
        *[F.grouping(k).alias(f"_g_{k}") for k in SECTION_KEYS],
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.rint(F.col("claim_amount") * F.lit(100.0)).cast("bigint")).alias("amount_cents"),
        F.count("claim_amount").alias("amounts"),
        F.sum(F.rint(F.col("payout_amount") * F.lit(100.0)).cast("bigint")).alias("payout_cents"),
        F.sum("processing_days").alias("processing_total"),
        F.count("processing_days").alias("processings"),
        F.count_if(F.col("claim_status") == "Approved").alias("approved"),
    )


def _section(totals: DataFrame, key: str) -> DataFrame:
    """Rows of one keyed section, NULL key left out, amount 0 when none."""
    return totals.filter((F.col(f"_g_{key}") == 0) & F.col(key).isNotNull()).select(
        key,
        F.col("rows").alias("count"),
        F.coalesce((F.col("amount_cents") / F.lit(100.0)).cast("double"), F.lit(0.0)).alias("amount"),
    )


def _records(df: DataFrame, order: list[str], values: list[str] | None = None) -> F.Column:
    """Scalar subquery: the rows of a small section, ordered by ``order``, as an
    array of structs of the ``values`` columns (all columns by default)."""
    cols = values or df.columns
    keyed = df.select(F.struct(*[F.col(c) for c in order]).alias("_k"), F.struct(*cols).alias("_v"))
    return keyed.agg(F.transform(F.array_sort(F.collect_list(F.struct("_k", "_v"))), lambda x: x["_v"])).scalar()


def _counts_map(df: DataFrame, key: str) -> F.Column:
    """Scalar subquery: a small ``key -> count`` section as a map."""
    return df.agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.col(key), F.col("count")))))
    ).scalar()


def dashboard_document(spark: SparkSession, cl: DataFrame, cu: DataFrame, fs: DataFrame, sc: DataFrame,
                       importance: DataFrame | None = None, top_features: int = 10) -> DataFrame:
    """One row holding the whole dashboard document, as a nested struct
    ``document`` and its JSON text ``json``.

    Sections: overview, claimsByType, monthlyTrend, riskDistribution (map),
    provinceData, highRiskClaims, featureImportance (first ``top_features``;
    empty without a fitted classifier), policySplit (map), statusDistribution (map).

    The claim sections share one scan: ``section_totals`` computes them and
    the portfolio figures in a single grouping-sets aggregate, cached (one row
    per key value; each section prunes different columns, so without the cache
    every section would plan its own scan). Each section is then a scalar
    subquery over that small result, over the stored scores or over the scored
    claims, so the document is assembled without joining the sections.
    """
    totals = settled(section_totals(cl))
    whole = totals.filter(sum(F.col(f"_g_{k}") for k in SECTION_KEYS) == len(SECTION_KEYS))
    customers = cu.agg(F.count(F.lit(1))).scalar()
    high_risk = fs.agg(F.count_if(F.col("risk_category").isin(HIGH_RISK_CATEGORIES))).scalar()
    flagged_amount = (sc.filter("flagged_for_review")
                      .agg(round_half_even(exact_sum_or_zero("claim_amount"), 2)).scalar())

    def money(c: str) -> F.Column:
        return F.coalesce((F.col(c) / F.lit(100.0)).cast("double"), F.lit(0.0))

    overview = whole.select(
        F.struct(
            F.col("rows").alias("totalClaims"),
            customers.alias("totalCustomers"),
            round_half_even(money("amount_cents"), 2).alias("totalClaimAmount"),
            round_half_even(money("payout_cents"), 2).alias("totalPayout"),
            round_half_even(F.coalesce(F.try_divide(money("amount_cents"), F.col("amounts").cast("double")),
                                       F.lit(0.0)), 2).alias("avgClaimAmount"),
            round_half_even(F.coalesce(F.try_divide(F.col("processing_total").cast("double"),
                                                    F.col("processings").cast("double")), F.lit(0.0)), 1)
            .alias("avgProcessingDays"),
            round_half_even(F.coalesce(pct(F.col("approved"), F.col("rows")), F.lit(0.0)), 1).alias("approvalRate"),
            high_risk.alias("highRiskCount"),
            flagged_amount.alias("flaggedAmount"),
        )
    ).scalar()
    by_type = _records(_section(totals, "claim_type").withColumnRenamed("claim_type", "type"), ["type"])
    latest = _section(totals, "month").orderBy(F.col("month").desc()).limit(12)
    monthly = _records(latest, ["month"])
    provinces = _records(_section(totals, "province"), ["province"])
    policies = _counts_map(_section(totals, "policy_type"), "policy_type")
    statuses = _counts_map(_section(totals, "claim_status"), "claim_status")
    risk = _counts_map(analytics.risk_distribution(fs), "risk_category")
    flagged = _records(flagged_sample(sc), ["claim_id"])
    if importance is not None:
        top = importance.orderBy(F.col("importance").desc(), "feature").limit(top_features)
        features = _records(top.withColumn("_neg", -F.col("importance")), ["_neg", "feature"], ["feature", "importance"])
    else:
        features = F.array().cast("array<struct<feature:string,importance:double>>")
    doc = F.struct(
        overview.alias("overview"),
        by_type.alias("claimsByType"),
        monthly.alias("monthlyTrend"),
        risk.alias("riskDistribution"),
        provinces.alias("provinceData"),
        flagged.alias("highRiskClaims"),
        features.alias("featureImportance"),
        policies.alias("policySplit"),
        statuses.alias("statusDistribution"),
    )
    return spark.range(1).select(doc.alias("document")).select("document", F.to_json("document").alias("json"))
