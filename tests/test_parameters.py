"""Dashboard jobs with parameters, against a direct pandas computation."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from claimscope.plans import reports
from tests.conftest import table_dir

START, END, TYPES = "2024-03-01", "2024-08-31", ["Auto"]


@pytest.fixture(scope="module")
def frames():
    path = table_dir("sf0.01")
    cl = pd.read_parquet(f"{path}/claims_master.parquet")
    cs = pd.read_parquet(f"{path}/claim_scores.parquet")
    cu = pd.read_parquet(f"{path}/policyholders.parquet")
    sc = cl.merge(cs[["claim_id", "anomaly_score", "ml_fraud_probability"]], on="claim_id", how="inner")
    raw = np.where(sc.ml_fraud_probability.isna(), sc.anomaly_score,
                   0.4 * sc.anomaly_score + 0.6 * sc.ml_fraud_probability)
    sc["risk_score"] = np.rint(raw * 10) / 10
    bins = [(0, 25, "Low"), (25, 50, "Medium"), (50, 75, "High"), (75, 100, "Critical")]
    sc["risk_category"] = None
    for lo, hi, label in bins:
        sc.loc[(sc.risk_score > lo) & (sc.risk_score <= hi), "risk_category"] = label
    sc["claim_date"] = pd.to_datetime(sc.claim_date)
    return path, sc, cu


def selected(sc):
    d = sc.claim_date
    return sc[(d >= START) & (d <= END) & sc.policy_type.isin(TYPES)]


def test_filter_and_kpis(spark, frames):
    path, sc, _ = frames
    sel = selected(sc)
    assert reports.filter_claims(spark, path, START, END, TYPES).count() == len(sel)
    row = reports.executive_kpis(spark, path, START, END, TYPES).first()
    assert row.total_claims == len(sel)
    assert row.total_payout == pytest.approx(sel.payout_amount.sum(), rel=1e-12)
    assert row.avg_payout == pytest.approx(sel.payout_amount.mean(), rel=1e-12)
    assert row.avg_processing == pytest.approx(sel.processing_days.mean(), rel=1e-12)
    assert row.approval_rate == pytest.approx(100 * (sel.claim_status == "Approved").sum() / len(sel))
    assert row.sla_breach_rate == pytest.approx(100 * (sel.processing_days > 14).sum() / len(sel))


def test_period_over_period(spark, frames):
    path, sc, _ = frames
    cur = selected(sc)
    start, end = pd.Timestamp(START), pd.Timestamp(END)
    prev_start = start - (end - start)
    prev = sc[(sc.claim_date >= prev_start) & (sc.claim_date < start)]
    row = reports.period_over_period(spark, path, START, END, TYPES).first()
    assert row.claims_delta == pytest.approx(100 * (len(cur) - len(prev)) / len(prev))
    pay_cur, pay_prev = cur.payout_amount.sum(), prev.payout_amount.sum()
    assert row.payout_delta == pytest.approx(100 * (pay_cur - pay_prev) / pay_prev, rel=1e-9)


def test_monthly_volume_and_domains(spark, frames):
    path, sc, _ = frames
    sel = selected(sc)
    want = sel.groupby(sel.claim_date.dt.strftime("%Y-%m")).agg(n=("claim_id", "size"), p=("payout_amount", "sum"))
    got = {r.period: (r.claim_count, r.total_payout) for r in reports.monthly_volume_payout(spark, path, START, END, TYPES).collect()}
    assert set(got) == set(want.index)
    for month, (n, p) in got.items():
        assert n == want.loc[month, "n"] and p == pytest.approx(want.loc[month, "p"], rel=1e-12)
    dom = reports.filter_domains(spark, path, START, END, TYPES).first()
    assert dom.min_date == sc.claim_date.min().date() and dom.max_date == sc.claim_date.max().date()
    assert dom.policy_types == sorted(sc.policy_type.dropna().unique())
    assert dom.min_amount == sel.claim_amount.min() and dom.max_amount == sel.claim_amount.max()
    assert dom.statuses == sorted(sel.claim_status.dropna().unique())
    assert dom.categories == sorted(sel.risk_category.dropna().unique())


def test_customer_kpis_with_as_of(spark, frames):
    path, sc, cu = frames
    sel = selected(sc).merge(cu[["customer_id", "customer_since", "premium_tier"]], on="customer_id", how="inner")
    as_of = dt.date(2025, 1, 1)
    row = reports.customer_kpis(spark, path, START, END, TYPES, as_of=as_of).first()
    tenure = (pd.Timestamp(as_of) - pd.to_datetime(sel.customer_since)).dt.days
    assert row.avg_tenure_days == pytest.approx(tenure.mean(), rel=1e-12)
    assert row.avg_tenure_years == int(tenure.mean() / 365)
    assert row.claimants == sel.customer_id.nunique()
    assert row.claims_per_claimant == pytest.approx(len(sel) / sel.customer_id.nunique())
    counts = sel.premium_tier.dropna().value_counts()
    assert row.modal_tier == sorted(counts[counts == counts.max()].index)[0]
    assert row.recent_activity == (sel.claim_date.max() >= pd.Timestamp(as_of) - pd.DateOffset(months=12))


def test_explorer_filters_search_and_totals(spark, frames):
    path, sc, _ = frames
    sel = selected(sc)
    statuses, categories, lo, hi = ["Approved", "Denied"], ["High", "Critical"], 1000.0, 50000.0
    want = sel[sel.claim_status.isin(statuses) & sel.risk_category.isin(categories)
               & (sel.claim_amount >= lo) & (sel.claim_amount <= hi)]
    kw = dict(start=START, end=END, policy_types=TYPES, statuses=statuses, categories=categories,
              min_amount=lo, max_amount=hi)
    assert reports.explore_claims(spark, path, **kw).count() == len(want)
    pattern = "0[0-3]$"
    found = want[want.claim_id.str.contains(pattern, case=False, regex=True)]
    assert reports.search_claims(spark, path, pattern, **kw).count() == len(found)
    row = reports.selection_stats(spark, path, pattern, **kw).first()
    assert row.claims == len(found)
    assert row.total_amount == pytest.approx(found.claim_amount.sum(), rel=1e-12)
    assert row.avg_risk_score == pytest.approx(found.risk_score.mean(), rel=1e-12)
    assert row.critical_count == (found.risk_category == "Critical").sum()
