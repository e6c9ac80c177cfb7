"""Report jobs over a table folder.

Every function takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns the report as a lazy DataFrame.
Parameters default to the unfiltered view a dashboard opens with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimscope.operators import analytics, audits, fraud, portfolio, prepare, pricing, scoring, summary
from claimscope.session import job_dir
from claimscope.sources import snapshots, tables
from claimscope.sources.schemas import CLAIMS_MASTER

# Date at which tenure is measured when none is given.
DEFAULT_AS_OF = "2025-07-01"


def _scored(spark: SparkSession, path: str) -> DataFrame:
    return prepare.scored_claims(tables.claims(spark, path), tables.claim_scores(spark, path))


def _selection(spark: SparkSession, path: str, start=None, end=None, policy_types=None) -> DataFrame:
    return analytics.filter_claims(_scored(spark, path), start, end, policy_types)


# Preparation --------------------------------------------------------------

def dedupe_claims(spark: SparkSession, path: str) -> DataFrame:
    """Current version of each claim: the row with the latest ``loaded_at``, written
    as the next version of the table of current claims and read from there."""
    table = f"{job_dir(spark, 'dedupe_claims', path)}/current_claims"
    version = (snapshots.latest_version(spark, table) or 0) + 1
    snapshots.write_version(prepare.dedupe_claims(tables.claims(spark, path)), table, version)
    return snapshots.read_version(spark, table, CLAIMS_MASTER, version)


def scored_claims(spark: SparkSession, path: str) -> DataFrame:
    """Claim rows joined to their stored scores, with the blended risk score,
    its band and the review flags."""
    return _scored(spark, path)


def eligible_claims(spark: SparkSession, path: str) -> DataFrame:
    """Claims whose customer holds the matching policy: Auto claims of auto holders and Home claims of
    home holders. Unknown customers drop out."""
    return prepare.eligible_claims(tables.claims(spark, path), tables.policyholders(spark, path))


def enrich_claims(spark: SparkSession, path: str) -> DataFrame:
    """Attach the customer's province and tier and recompute policy age in days (negative when the
    claim predates the relationship; never clamped)."""
    return prepare.enrich_claims(tables.claims(spark, path), tables.policyholders(spark, path))


def cap_amounts(spark: SparkSession, path: str) -> DataFrame:
    """Cap each amount at its policy type's limit; a type without a limit, or a missing amount, keeps
    its value."""
    return prepare.cap_amounts(tables.claims(spark, path), tables.policy_terms(spark, path))


def settle_claims(spark: SparkSession, path: str) -> DataFrame:
    """Recompute the deductible from policy type and the customer's tier, and the payout max(0, amount
    - deductible) to cents, halves away from zero. Status is ignored, as in the claims system."""
    return prepare.settle_claims(
        tables.claims(spark, path), tables.policyholders(spark, path), tables.policy_terms(spark, path)
    )


def date_dimension(spark: SparkSession, path: str) -> DataFrame:
    """Calendar table covering the claim dates, for joining reports to days."""
    return prepare.claim_calendar(tables.claims(spark, path))


def dataset_summary(spark: SparkSession, path: str) -> DataFrame:
    """Customer count, claim rows, distinct claims and the labelled fraud rate."""
    return prepare.dataset_summary(tables.claims(spark, path), tables.policyholders(spark, path))


# Scores ------------------------------------------------------------------

def ensemble_risk_score(spark: SparkSession, path: str) -> DataFrame:
    """Blend anomaly score and fraud probability into one 0-100 score."""
    return scoring.ensemble_risk_score(tables.claim_scores(spark, path))


def risk_category(spark: SparkSession, path: str) -> DataFrame:
    """Band each blended score into Low, Medium, High or Critical."""
    return scoring.risk_category(tables.claim_scores(spark, path))


def review_flags(spark: SparkSession, path: str, review: float = 70.0, investigate: float = 85.0) -> DataFrame:
    """Flag for review at ``review`` and for investigation at ``investigate``."""
    return scoring.review_flags(tables.claim_scores(spark, path), review, investigate)


def score_summary(spark: SparkSession, path: str) -> DataFrame:
    """One row: claims per risk band (NULL band counted nowhere) and flag totals."""
    return scoring.score_summary(prepare.score_fields(tables.claim_scores(spark, path)))


def risk_summary(spark: SparkSession, path: str) -> DataFrame:
    """Per risk band, the NULL band included: claims, flagged and claims needing investigation.
    Critical, High and Medium first, then the rest."""
    return scoring.risk_summary(prepare.score_fields(tables.claim_scores(spark, path)))


def score_drift(spark: SparkSession, path: str) -> DataFrame:
    """Per stored scoring run: score means, risk band and flagged shares, and
    their change against the previous run, to watch the models drift."""
    return scoring.score_drift(tables.claim_scores(spark, path))


# Portfolio ----------------------------------------------------------------

def claims_by_policy_type(spark: SparkSession, path: str) -> DataFrame:
    """Claim count, amount total and average, and payout total per policy type."""
    return portfolio.claims_by_policy_type(tables.claims(spark, path))


def monthly_claims_trend(spark: SparkSession, path: str) -> DataFrame:
    """Claim count, amount total and average per 'yyyy-MM' month with claims."""
    return portfolio.monthly_claims_trend(tables.claims(spark, path))


def claims_by_type_status(spark: SparkSession, path: str) -> DataFrame:
    """Claim count and amount per claim type and status."""
    return portfolio.claims_by_type_status(tables.claims(spark, path))


def claims_by_province(spark: SparkSession, path: str) -> DataFrame:
    """Claim count, amount (named total_claims) and payout per province."""
    return portfolio.claims_by_province(tables.claims(spark, path))


def approved_payout_by_province(spark: SparkSession, path: str) -> DataFrame:
    """Payout per province over claims whose status is exactly 'Approved'."""
    return portfolio.approved_payout_by_province(tables.claims(spark, path))


def processing_time_by_status(spark: SparkSession, path: str) -> DataFrame:
    """Average, minimum and maximum processing days and claim count per status."""
    return portfolio.processing_time_by_status(tables.claims(spark, path))


def adjuster_workload(spark: SparkSession, path: str, k: int = 20) -> DataFrame:
    """The ``k`` adjusters with the most claims: amounts, processing time and decisions. Ties go to the
    lower adjuster id, NULL first."""
    return portfolio.adjuster_workload(tables.claims(spark, path), k)


def customer_claim_frequency(spark: SparkSession, path: str, k: int = 50) -> DataFrame:
    """The ``k`` customers with the most claim rows, with name, tier and claimed amounts. Unknown
    customers drop out; ties go to the lower customer id."""
    return portfolio.customer_claim_frequency(tables.policyholders(spark, path), tables.claims(spark, path), k)


def claims_by_age_group(spark: SparkSession, path: str) -> DataFrame:
    """Claim count and average amount per customer age band of the portfolio reports (under 25 '18-24' ...
    '65+'; a missing age counts as '65+')."""
    return portfolio.claims_by_age_group(tables.policyholders(spark, path), tables.claims(spark, path))


def premium_tier_performance(spark: SparkSession, path: str) -> DataFrame:
    """Per tier, customers who never claimed included: customers, claim rows, amounts claimed and paid,
    and claims per customer."""
    return portfolio.premium_tier_performance(tables.policyholders(spark, path), tables.claims(spark, path))


def claims_by_weekday(spark: SparkSession, path: str) -> DataFrame:
    """Claim count and average amount per weekday of the claim date, Sunday first."""
    return portfolio.claims_by_weekday(tables.claims(spark, path))


def quarterly_trends(spark: SparkSession, path: str) -> DataFrame:
    """Claim count and amount per year (text), quarter ('Q1'..'Q4') and claim type."""
    return portfolio.quarterly_trends(tables.claims(spark, path))


# Fraud --------------------------------------------------------------------

def high_risk_claims(spark: SparkSession, path: str, min_score: float = 70.0) -> DataFrame:
    """Scored rows with risk score at least ``min_score``, key indicators, highest first."""
    return fraud.high_risk_claims(_scored(spark, path), min_score)


def critical_claims(spark: SparkSession, path: str) -> DataFrame:
    """Every claim column of Critical rows plus the scores behind the band."""
    return fraud.critical_claims(_scored(spark, path))


def suspicious_high_value(spark: SparkSession, path: str, multiple: float = 2.0) -> DataFrame:
    """Claims above ``multiple`` times the mean amount of all claims that also show weak documentation,
    late reporting, or neither witness nor police report."""
    return fraud.suspicious_high_value(tables.claims(spark, path), multiple)


def repeat_claimers(spark: SparkSession, path: str, min_claims: int = 5) -> DataFrame:
    """Customers with at least ``min_claims`` claim rows: totals, documentation and the highest 90-day
    frequency."""
    return fraud.repeat_claimers(tables.claims(spark, path), min_claims)


def weekend_filing_profile(spark: SparkSession, path: str) -> DataFrame:
    """Weekend against weekday filings: volume, amount, documentation and the share with a police
    report."""
    return fraud.weekend_filing_profile(tables.claims(spark, path))


def risk_by_claim_type(spark: SparkSession, path: str) -> DataFrame:
    """Per claim type: rows, Critical and High counts, average score, flagged rows."""
    return fraud.risk_by_claim_type(_scored(spark, path))


def indicators_by_province(spark: SparkSession, path: str) -> DataFrame:
    """Per province: documentation, late reporting and the shares of claims without police report or
    witness (missing indicators count as neither)."""
    return fraud.indicators_by_province(tables.claims(spark, path))


def amount_outliers(spark: SparkSession, path: str, spread: str = "variance", z: float = 2.0, k: int = 100) -> DataFrame:
    """Claims whose amount exceeds their claim type's mean by ``z`` spreads; the ``k`` largest by ratio
    to the mean."""
    return fraud.amount_outliers(tables.claims(spark, path), spread, z, k)


def new_customer_high_claims(spark: SparkSession, path: str, days: int = 90, amount: float = 10_000.0) -> DataFrame:
    """Scored claims filed within ``days`` of the customer relationship starting (negative ages count)
    for more than ``amount``, with the customer start date."""
    return fraud.new_customer_high_claims(_scored(spark, path), tables.policyholders(spark, path), days, amount)


def monthly_fraud_trend(spark: SparkSession, path: str) -> DataFrame:
    """Per month: scored rows, High or Critical rows, average score and the amount flagged for review
    (0 when none)."""
    return fraud.monthly_fraud_trend(_scored(spark, path))


def customer_risk_profile(spark: SparkSession, path: str) -> DataFrame:
    """Per customer for fraud triage: claim rows, amount claimed, scored rows, highest risk score and
    flagged rows. Both sides are aggregated per customer before they meet, so a fleet account costs
    one row per side."""
    return fraud.customer_risk_profile(tables.claims(spark, path), _scored(spark, path))


def adjuster_risk_workload(spark: SparkSession, path: str) -> DataFrame:
    """Per adjuster (NULL included): claim rows, processing time, scored, flagged and investigation
    rows and the average risk score."""
    return fraud.adjuster_risk_workload(tables.claims(spark, path), _scored(spark, path))


# Dashboard ----------------------------------------------------------------

def filter_domains(spark: SparkSession, path: str, start=None, end=None, policy_types=None) -> DataFrame:
    """Values offered as filters, in one pass: date bounds and policy types over all scored rows;
    amount bounds, statuses and risk bands over the selection."""
    return analytics.filter_domains(_scored(spark, path), start, end, policy_types)


def filter_claims(spark: SparkSession, path: str, start=None, end=None, policy_types=None) -> DataFrame:
    """Scored claims within a claim-date range (both ends, when both are given)
    and of the given policy types (all when none are given)."""
    return _selection(spark, path, start, end, policy_types)


def executive_kpis(spark: SparkSession, path: str, start=None, end=None, policy_types=None,
                   sla_days: int = 14) -> DataFrame:
    """Headline figures of a selection; every value is 0 on an empty selection."""
    return analytics.executive_kpis(_selection(spark, path, start, end, policy_types), sla_days)


def period_over_period(spark: SparkSession, path: str, start=None, end=None, policy_types=None) -> DataFrame:
    """Percent change of the selection's claim count and payout against the preceding window [start -
    (end - start) days, start), which ignores the policy filter. Both 0 without a range or with an
    empty previous window; the payout change is NULL when the previous payout is 0."""
    return analytics.period_over_period(_scored(spark, path), start, end, policy_types)


def monthly_volume_payout(spark: SparkSession, path: str, start=None, end=None, policy_types=None) -> DataFrame:
    """Claim count and payout per 'yyyy-MM' period of the selection."""
    return analytics.monthly_volume_payout(_selection(spark, path, start, end, policy_types))


def status_distribution(spark: SparkSession, path: str, start=None, end=None, policy_types=None) -> DataFrame:
    """Rows per non-null claim status as stored, most frequent first."""
    return analytics.status_distribution(_selection(spark, path, start, end, policy_types))


def avg_payout_by_province(spark: SparkSession, path: str, start=None, end=None, policy_types=None) -> DataFrame:
    """Average payout per province over all statuses, highest first."""
    return analytics.avg_payout_by_province(_selection(spark, path, start, end, policy_types))


def daily_high_risk(spark: SparkSession, path: str, start=None, end=None, policy_types=None) -> DataFrame:
    """High and Critical rows per claim date; days without any are absent."""
    return analytics.daily_high_risk(_selection(spark, path, start, end, policy_types))


def risk_distribution(spark: SparkSession, path: str, start=None, end=None, policy_types=None) -> DataFrame:
    """Rows per non-null risk band, most frequent first."""
    return analytics.risk_distribution(_selection(spark, path, start, end, policy_types))


def risk_amount_points(spark: SparkSession, path: str, start=None, end=None, policy_types=None) -> DataFrame:
    """One point per selected row for the risk-against-amount scatter."""
    return analytics.risk_amount_points(_selection(spark, path, start, end, policy_types))


def top_suspicious_claims(spark: SparkSession, path: str, start=None, end=None, policy_types=None,
                          above: float = 75.0, k: int = 20) -> DataFrame:
    """The ``k`` highest scores strictly above ``above``; ties by claim id, then load time."""
    return analytics.top_suspicious_claims(_selection(spark, path, start, end, policy_types), above, k)


def customer_kpis(spark: SparkSession, path: str, start=None, end=None, policy_types=None,
                  as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customer figures of the selection, each weighted per joined claim row: mean tenure in days and
    whole years, claims per claimant, modal tier (ties to the alphabetically first), claimants, and
    whether the latest claim lies within 12 months of ``as_of``. Zeros, 'N/A' and false on empty
    input."""
    return analytics.customer_kpis(_selection(spark, path, start, end, policy_types),
                                   tables.policyholders(spark, path), as_of)


def age_group_by_claim_type(spark: SparkSession, path: str, start=None, end=None, policy_types=None) -> DataFrame:
    """Selected rows per dashboard age band and claim type; ages without a band are dropped."""
    return analytics.age_group_by_claim_type(_selection(spark, path, start, end, policy_types),
                                             tables.policyholders(spark, path))


def tier_claim_stats(spark: SparkSession, path: str, start=None, end=None, policy_types=None) -> DataFrame:
    """Average claim amount and distinct claimants per non-null premium tier."""
    return analytics.tier_claim_stats(_selection(spark, path, start, end, policy_types),
                                      tables.policyholders(spark, path))


def customer_value(spark: SparkSession, path: str, start=None, end=None, policy_types=None,
                   as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per claimant: start date, claim rows, amount claimed, tier, credit score and tenure in days at
    ``as_of``."""
    return analytics.customer_value(_selection(spark, path, start, end, policy_types),
                                    tables.policyholders(spark, path), as_of)


def credit_score_by_tier(spark: SparkSession, path: str, start=None, end=None, policy_types=None) -> DataFrame:
    """Box-plot statistics of credit scores per tier, one observation per selected claim: n, min,
    quartiles (linear interpolation at p * (n - 1)), max and the 1.5 * IQR whiskers."""
    return analytics.credit_score_by_tier(_selection(spark, path, start, end, policy_types),
                                          tables.policyholders(spark, path))


def approx_credit_score_quartiles(spark: SparkSession, path: str, start=None, end=None,
                                  policy_types=None) -> DataFrame:
    """Approximate credit-score quartiles per tier for very large selections: each quartile is an
    observation whose rank is within n / ``accuracy`` of the exact rank. n, min and max are exact."""
    return analytics.approx_credit_score_quartiles(_selection(spark, path, start, end, policy_types),
                                                   tables.policyholders(spark, path))


def top_customers(spark: SparkSession, path: str, start=None, end=None, policy_types=None,
                  as_of=DEFAULT_AS_OF, k: int = 15) -> DataFrame:
    """The ``k`` claimants with the largest amount claimed; ties by customer id."""
    return analytics.top_customers(_selection(spark, path, start, end, policy_types),
                                   tables.policyholders(spark, path), as_of, k)


def explore_claims(spark: SparkSession, path: str, start=None, end=None, policy_types=None,
                   statuses=None, categories=None, min_amount=None, max_amount=None) -> DataFrame:
    """Narrow a selection by statuses and risk bands (empty keeps all) and an amount range, both ends
    included."""
    return analytics.explore_claims(_selection(spark, path, start, end, policy_types),
                                    statuses, categories, min_amount, max_amount)


def search_claims(spark: SparkSession, path: str, pattern: str | None = None, **explore) -> DataFrame:
    """Rows whose claim id contains a match of the regular expression ``pattern``, ignoring case; an
    empty pattern keeps all."""
    return analytics.search_claims(explore_claims(spark, path, **explore), pattern)


def selection_stats(spark: SparkSession, path: str, pattern: str | None = None, **explore) -> DataFrame:
    """Rows, amount, mean risk score and Critical rows of the explorer's selection."""
    return analytics.selection_stats(search_claims(spark, path, pattern, **explore))


# Published summary --------------------------------------------------------

def portfolio_overview(spark: SparkSession, path: str) -> DataFrame:
    """One row of published figures under their JSON key names."""
    cs = tables.claim_scores(spark, path)
    return summary.portfolio_overview(
        tables.claims(spark, path), tables.policyholders(spark, path), prepare.score_fields(cs), _scored(spark, path)
    )


def claim_type_totals(spark: SparkSession, path: str) -> DataFrame:
    """Rows and amount per non-null claim type; types shared by Auto and Home merge."""
    return summary.claim_type_totals(tables.claims(spark, path))


def recent_months(spark: SparkSession, path: str, n: int = 12) -> DataFrame:
    """Rows and amount for the latest ``n`` months that have claims, oldest first."""
    return summary.recent_months(tables.claims(spark, path), n)


def province_totals(spark: SparkSession, path: str) -> DataFrame:
    """Rows and amount per non-null province, alphabetical."""
    return summary.province_totals(tables.claims(spark, path))


def flagged_sample(spark: SparkSession, path: str, k: int = 20) -> DataFrame:
    """The first ``k`` scored rows at or above ``min_score`` by claim id, then load time."""
    return summary.flagged_sample(_scored(spark, path), k)


def policy_split(spark: SparkSession, path: str) -> DataFrame:
    """Rows per non-null policy type, most frequent first."""
    return summary.policy_split(tables.claims(spark, path))


# Audits -------------------------------------------------------------------

def eligible_claims_by_customer(spark: SparkSession, path: str) -> DataFrame:
    """Per customer, the claims filed under a policy type that the customer does not hold."""
    return audits.eligible_claims_by_customer(tables.claims(spark, path), tables.policyholders(spark, path))


def loss_ratio(spark: SparkSession, path: str, start: str = "2023-07-01", end: str = "2025-06-30") -> DataFrame:
    """Approved payouts over earned premium per province and premium tier, both days included."""
    return audits.loss_ratio(tables.read_table(spark, path, "policies"), tables.claims(spark, path),
                             tables.policyholders(spark, path), start, end)


def history_indicators(spark: SparkSession, path: str) -> DataFrame:
    """Fraud indicators of each current claim derived from the customer's earlier claims."""
    return audits.history_indicators(tables.claims(spark, path))


def review_thresholds(spark: SparkSession, path: str) -> DataFrame:
    """Claims sent to review and known fraud caught at every whole review threshold."""
    return audits.review_thresholds(tables.claims(spark, path), tables.claim_scores(spark, path))


def compare_model_versions(spark: SparkSession, path: str) -> DataFrame:
    """How well each released model version ranks known fraud, and how far scores moved since the one before."""
    return scoring.compare_model_versions(tables.read_table(spark, path, "model_scores"), prepare.dedupe_claims(tables.claims(spark, path)))


def audit_payouts(spark: SparkSession, path: str) -> DataFrame:
    """Approved claims paid too much or too little under the policy in force on the day of loss."""
    return audits.audit_payouts(tables.claims(spark, path), tables.read_table(spark, path, "policies"),
                                tables.policyholders(spark, path), tables.policy_terms(spark, path))


def expected_fraud_loss(spark: SparkSession, path: str) -> DataFrame:
    """True chance of fraud of each scored claim, and the money that may be lost to it."""
    return pricing.expected_fraud_loss(tables.claims(spark, path), tables.claim_scores(spark, path))


def review_premiums(spark: SparkSession, path: str, start: str = "2023-07-01", end: str = "2025-06-30") -> DataFrame:
    """How premiums should move per policy type, province, tier and age band to match claims."""
    return pricing.review_premiums(tables.read_table(spark, path, "policies"), tables.claims(spark, path),
                                   tables.policyholders(spark, path), start, end)
