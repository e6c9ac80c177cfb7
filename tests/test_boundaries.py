"""Hand-worked boundary cases of the scoring rules, reports and features."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from claimscope.operators import analytics, features, fraud, portfolio, prepare, scoring, summary
from tests.conftest import table_dir
from tests.rows import cid, claims, customers, scores, terms


def test_risk_bands_are_right_closed(spark):
    values = [0.0, 0.1, 25.0, 25.1, 50.0, 75.0, 75.1, 100.0, 100.1]
    cs = scores(spark, *[{"claim_id": cid(i), "anomaly_score": v} for i, v in enumerate(values)])
    got = {r.claim_id: r.risk_category for r in scoring.risk_category(cs).collect()}
    want = [None, "Low", "Low", "Medium", "Medium", "High", "Critical", "Critical", None]
    assert [got[cid(i)] for i in range(len(values))] == want


def test_review_flags_thresholds(spark):
    values = [69.9, 70.0, 75.0, 84.9, 85.0, None]
    cs = scores(spark, *[{"claim_id": cid(i), "anomaly_score": v} for i, v in enumerate(values)])
    rows = {r.claim_id: r for r in scoring.review_flags(cs).collect()}
    assert [rows[cid(i)].flagged_for_review for i in range(6)] == [False, True, True, True, True, False]
    assert [rows[cid(i)].requires_investigation for i in range(6)] == [False, False, False, False, True, False]


def test_blend_rounds_halves_to_even(spark):
    cs = scores(
        spark,
        {"claim_id": cid(1), "anomaly_score": 25.05},
        {"claim_id": cid(2), "anomaly_score": 50.0, "ml_fraud_probability": 100.0},
        {"claim_id": cid(3), "anomaly_score": 0.25, "ml_fraud_probability": 0.0},
    )
    got = {r.claim_id: r.risk_score for r in scoring.ensemble_risk_score(cs).collect()}
    assert got[cid(1)] == 25.0
    assert got[cid(2)] == 80.0
    assert got[cid(3)] == 0.1
    bands = {r.claim_id: r.risk_category for r in scoring.risk_category(cs).collect()}
    assert bands[cid(1)] == "Low"


def test_high_amount_threshold_interpolates(spark):
    cl = claims(spark, *[{"claim_id": cid(i), "claim_amount": float(i)} for i in range(1, 11)],
                {"claim_id": cid(99), "claim_amount": None})
    flags = {r.claim_id: r.high_amount_flag for r in features.high_amount_flag(cl).collect()}
    assert [k for k, v in flags.items() if v == 1] == [cid(10)]
    assert flags[cid(99)] == 0


def test_risk_composite_example_and_nulls(spark):
    cl = claims(
        spark,
        {"claim_id": cid(1), "amount_vs_avg_ratio": 2.0, "claim_frequency_90d": 3, "documentation_score": 50,
         "late_reporting_days": 10, "police_report_filed": 0},
        {"claim_id": cid(2), "documentation_score": None},
    )
    got = {r.claim_id: r.risk_composite for r in features.risk_composite(cl).collect()}
    assert got[cid(1)] == pytest.approx(1.525)
    assert got[cid(2)] is None
    fm = {r.claim_id: r for r in features.feature_matrix(cl).collect()}
    assert fm[cid(2)].documentation_score == 0.0
    assert fm[cid(2)].low_doc_score_flag == 0.0
    assert fm[cid(2)].risk_composite == 0.0


def test_standardize_uses_population_deviation(spark):
    cl = claims(spark, *[{"claim_id": cid(i), "claim_amount": float(i)} for i in (1, 2, 3)])
    z = {r.claim_id: r for r in features.standardize_features(features.feature_matrix(cl)).collect()}
    assert [round(z[cid(i)].claim_amount, 4) for i in (1, 2, 3)] == [-1.2247, 0.0, 1.2247]
    assert all(z[cid(i)].weekend_filing == 0.0 for i in (1, 2, 3))


def test_stratified_split_and_weights_are_exact(spark):
    rows = [{"claim_id": cid(i), "is_fraud": i < 10} for i in range(100)]
    rows.append({"claim_id": cid(500), "is_fraud": None})
    cl = claims(spark, *rows)
    split = features.stratified_split(cl).collect()
    assert len(split) == 100
    tests = [r for r in split if r.is_test]
    assert sum(1 for r in tests if r.is_fraud) == 2
    assert sum(1 for r in tests if not r.is_fraud) == 18
    again = {r.claim_id: r.is_test for r in features.stratified_split(cl.repartition(7)).collect()}
    assert again == {r.claim_id: r.is_test for r in split}
    weights = {r.is_fraud: r.weight for r in features.balanced_weights(features.stratified_split(cl)).collect()}
    assert weights[False] == pytest.approx(80 / (2 * 72))
    assert weights[True] == pytest.approx(5.0)


def test_amount_outliers_variance_and_stddev(spark):
    small = [{"claim_id": cid(i), "claim_amount": 0.0} for i in range(9)] + [{"claim_id": cid(9), "claim_amount": 1.0}]
    big = [{"claim_id": cid(i), "claim_amount": 0.0} for i in range(9)] + [{"claim_id": cid(9), "claim_amount": 100.0}]
    for spread in ("variance", "stddev"):
        assert [r.claim_id for r in fraud.amount_outliers(claims(spark, *small), spread=spread).collect()] == [cid(9)]
    assert fraud.amount_outliers(claims(spark, *big), spread="variance").count() == 0
    assert [r.claim_id for r in fraud.amount_outliers(claims(spark, *big), spread="stddev").collect()] == [cid(9)]


def test_new_customer_high_claims_bounds(spark):
    cl = claims(
        spark,
        {"claim_id": cid(1), "policy_age_days": -5, "claim_amount": 10000.01},
        {"claim_id": cid(2), "policy_age_days": 89, "claim_amount": 10000.01},
        {"claim_id": cid(3), "policy_age_days": 90, "claim_amount": 10000.01},
        {"claim_id": cid(4), "policy_age_days": 0, "claim_amount": 10000.0},
    )
    cs = scores(spark, *[{"claim_id": cid(i)} for i in range(1, 5)])
    got = fraud.new_customer_high_claims(prepare.scored_claims(cl, cs), customers(spark, {})).collect()
    assert sorted(r.claim_id for r in got) == [cid(1), cid(2)]


def test_report_and_dashboard_age_bands(spark):
    people = customers(spark, *[{"customer_id": f"C{i}", "age": a} for i, a in enumerate([18, 25, 65, None, 30, 31, 60, 61])])
    cl = claims(spark, *[{"claim_id": cid(i), "customer_id": f"C{i}"} for i in range(8)])
    sub = claims(spark, *[{"claim_id": cid(i), "customer_id": f"C{i}"} for i in range(4)])
    sub_report = {r.age_group: r.claim_count for r in portfolio.claims_by_age_group(people, sub).collect()}
    assert sub_report == {"18-24": 1, "25-34": 1, "65+": 2}
    dash = {r.age_group: r["count"] for r in analytics.age_group_by_claim_type(cl, people).collect()}
    assert dash == {"18-30": 2, "30-45": 1, "45-60": 1, "60+": 2}


def test_tier_with_no_claims(spark):
    people = customers(spark, {"customer_id": "C1", "premium_tier": "Gold"}, {"customer_id": "C2", "premium_tier": "Silver"})
    cl = claims(spark, {"claim_id": cid(1), "customer_id": "C2"}, {"claim_id": cid(2), "customer_id": "UNKNOWN"})
    rows = {r.premium_tier: r for r in portfolio.premium_tier_performance(people, cl).collect()}
    gold = rows["Gold"]
    assert (gold.customers, gold.claims, gold.total_claimed, gold.claims_per_customer) == (1, 0, None, 0.0)
    assert rows["Silver"].claims == 1


def test_settlement_schedule(spark):
    people = customers(spark, {"customer_id": "A", "premium_tier": "Bronze"}, {"customer_id": "G", "premium_tier": "Gold"},
                       {"customer_id": "X", "premium_tier": "Diamond"})
    cl = claims(
        spark,
        {"claim_id": cid(1), "customer_id": "A", "policy_type": "Auto", "claim_amount": 800.0},
        {"claim_id": cid(2), "customer_id": "G", "policy_type": "Home", "claim_amount": 2500.0, "claim_status": "Denied"},
        {"claim_id": cid(3), "customer_id": "X", "policy_type": "Auto", "claim_amount": 800.0},
        {"claim_id": cid(4), "customer_id": "A", "policy_type": "Auto", "claim_amount": None},
    )
    got = {r.claim_id: (r.deductible, r.payout_amount) for r in prepare.settle_claims(cl, people, terms(spark)).collect()}
    assert got == {cid(1): (1000, 0.0), cid(2): (1000, 1500.0), cid(3): (500, 300.0), cid(4): (1000, None)}


def test_date_dimension_first_day(spark):
    first = prepare.date_dimension(spark).orderBy("date").first()
    assert (first.year, first.week, first.day_of_week, first.day_name, first.is_weekend) == (2023, 52, 6, "Sunday", True)
    assert prepare.date_dimension(spark).count() == 1096


def test_period_over_period_window(spark):
    rows = []
    for day in range(1, 32):
        for j, ptype in enumerate(("Auto", "Home")):
            rows.append({"claim_id": cid(day * 10 + j), "claim_date": dt.date(2024, 1, day), "policy_type": ptype,
                         "payout_amount": 100.0})
    cl = claims(spark, *rows)
    cs = scores(spark, *[{"claim_id": r["claim_id"]} for r in rows])
    sc = prepare.scored_claims(cl, cs)
    got = analytics.period_over_period(sc, "2024-01-11", "2024-01-20", ["Auto"]).first()
    assert got.claims_delta == pytest.approx(100 * (10 - 18) / 18)
    none = analytics.period_over_period(sc).first()
    assert (none.claims_delta, none.payout_delta) == (0.0, 0.0)


def test_customer_kpis_modal_tier_and_empty(spark):
    people = customers(spark, {"customer_id": "S", "premium_tier": "Silver"}, {"customer_id": "B", "premium_tier": "Bronze"})
    cl = claims(spark, {"claim_id": cid(1), "customer_id": "S"}, {"claim_id": cid(2), "customer_id": "B"})
    row = analytics.customer_kpis(cl, people, "2025-07-01").first()
    assert row.modal_tier == "Bronze"
    assert row.claimants == 2
    empty = analytics.customer_kpis(cl.limit(0), people, "2025-07-01").first()
    assert (empty.avg_tenure_days, empty.modal_tier, empty.claimants, empty.recent_activity) == (0.0, "N/A", 0, False)


def test_search_is_an_unanchored_case_insensitive_regex(spark):
    cl = claims(spark, {"claim_id": "CLM0000000001"}, {"claim_id": "CLM0000000011"})
    got = [r.claim_id for r in analytics.search_claims(cl, "clm0+1$").collect()]
    assert got == ["CLM0000000001"]
    assert analytics.search_claims(cl, "").count() == 2


def test_recent_months_keep_latest_with_gaps(spark):
    months = [dt.date(2023, m, 1) for m in (1, 3, 5, 7, 9, 11)] + [dt.date(2024, m, 1) for m in range(1, 9)]
    cl = claims(spark, *[{"claim_id": cid(i), "claim_date": d} for i, d in enumerate(months)])
    got = [r.month for r in summary.recent_months(cl).collect()]
    assert got == [d.strftime("%Y-%m") for d in months[2:]]


def test_flagged_sample_takes_lowest_ids(spark):
    cl = claims(spark, *[{"claim_id": cid(i)} for i in range(25)])
    cs = scores(spark, *[{"claim_id": cid(i), "anomaly_score": 71.0 + i} for i in range(25)])
    got = [r.claim_id for r in summary.flagged_sample(prepare.scored_claims(cl, cs)).collect()]
    assert got == [cid(i) for i in range(20)]


def test_dedupe_keeps_latest_version(spark):
    cl = claims(
        spark,
        {"claim_id": cid(1), "claim_status": "Under Review", "loaded_at": dt.datetime(2024, 1, 1)},
        {"claim_id": cid(1), "claim_status": "Approved", "loaded_at": dt.datetime(2024, 2, 1)},
        {"claim_id": cid(1), "claim_status": "Approved", "loaded_at": dt.datetime(2024, 2, 1)},
        {"claim_id": cid(2), "loaded_at": dt.datetime(2024, 1, 1)},
    )
    got = {r.claim_id: r.claim_status for r in prepare.dedupe_claims(cl).collect()}
    assert got == {cid(1): "Approved", cid(2): "Approved"}


def test_credit_score_box_statistics(spark):
    people = customers(spark, *[{"customer_id": f"C{i}", "credit_score": s, "premium_tier": "Gold"}
                                for i, s in enumerate([300, 600, 610, 620, 630])])
    # Customer C4 files two claims, so score 630 is observed twice.
    cl = claims(spark, *[{"claim_id": cid(i), "customer_id": f"C{i}"} for i in range(5)],
                {"claim_id": cid(9), "customer_id": "C4"})
    row = analytics.credit_score_by_tier(cl, people).first()
    assert row.n == 6
    assert (row.q1, row.median, row.q3) == (602.5, 615.0, 627.5)
    assert row.lower_whisker == 600
    assert row.upper_whisker == 630


def test_filter_domains_over_empty_selection(spark):
    cl = claims(spark, {"claim_id": cid(1)})
    cs = scores(spark, {"claim_id": cid(1)})
    row = analytics.filter_domains(prepare.scored_claims(cl, cs), "2030-01-01", "2030-12-31", ["Auto"]).first()
    assert row.policy_types == ["Auto"]
    assert (row.min_amount, row.statuses, row.categories) == (None, [], [])


def test_status_keys_are_exact(spark):
    cl = claims(spark, {"claim_id": cid(1), "claim_status": "Approved"}, {"claim_id": cid(2), "claim_status": "approved"},
                {"claim_id": cid(3), "claim_status": " Denied"}, {"claim_id": cid(4), "claim_status": None})
    got = {r.claim_status: r.claim_count for r in portfolio.processing_time_by_status(cl).collect()}
    assert got == {"Approved": 1, "approved": 1, " Denied": 1, None: 1}
    approved = portfolio.approved_payout_by_province(cl).collect()
    assert [r.claims for r in approved] == [1]


def test_eligibility_by_holding(spark):
    people = customers(spark, {"customer_id": "A", "has_auto_policy": True, "has_home_policy": False})
    cl = claims(spark, {"claim_id": cid(1), "customer_id": "A", "policy_type": "Auto"},
                {"claim_id": cid(2), "customer_id": "A", "policy_type": "Home"},
                {"claim_id": cid(3), "customer_id": "Z", "policy_type": "Auto"})
    assert [r.claim_id for r in prepare.eligible_claims(cl, people).collect()] == [cid(1)]


def test_score_summary_ignores_null_band(spark):
    cs = scores(spark, {"claim_id": cid(1), "anomaly_score": 0.0}, {"claim_id": cid(2), "anomaly_score": 90.0})
    row = scoring.score_summary(prepare.score_fields(cs)).first()
    assert (row.low, row.medium, row.high, row.critical, row.flagged, row.investigation) == (0, 0, 0, 1, 1, 1)
    summary_rows = {r.risk_category: r.claims for r in scoring.risk_summary(prepare.score_fields(cs)).collect()}
    assert summary_rows == {None: 1, "Critical": 1}


def test_results_follow_a_table_that_changes_during_a_session(spark, scratch):
    from claimscope.plans import reports

    claims_path, terms_path = f"{scratch}/claims_master.parquet", f"{scratch}/policy_terms.parquet"
    claims(spark, {"claim_id": cid(1), "policy_type": "Auto", "claim_amount": 900.0}).write.parquet(claims_path)
    for cap in (500.0, 100.0):
        terms = spark.createDataFrame([("Auto", "Gold", 250, cap)],
                                      "policy_type string, premium_tier string, deductible int, amount_cap double")
        terms.write.mode("overwrite").parquet(terms_path)
        assert [r["capped_amount"] for r in reports.cap_amounts(spark, scratch).collect()] == [cap]


def test_plan_of_eligible_claims_reads_each_table_once(spark):
    from claimscope.plans import reports

    plan = reports.eligible_claims(spark, table_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 2, plan

