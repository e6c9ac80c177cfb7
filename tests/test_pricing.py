"""Chances of fraud, premiums and anonymous claims on small invented tables."""

import datetime as dt
import itertools

import numpy as np
import pytest

from claimscope.operators import pricing
from claimscope.sources.schemas import POLICIES
from tests.rows import cid, claims, customers, scores


def test_chance_of_fraud_rises_with_the_probability_and_fits_the_labels_best(spark):
    labels = {0: (10.0, False), 1: (20.0, True), 2: (30.0, False), 3: (40.0, True), 4: (15.0, None), 5: (99.0, None), 6: (1.0, None)}
    cl = claims(spark, *({"claim_id": cid(k), "is_fraud": y, "payout_amount": None if k == 3 else 200.0} for k, (_, y) in labels.items()))
    cs = scores(spark, *({"claim_id": cid(k), "ml_fraud_probability": p} for k, (p, _) in labels.items()), {"claim_id": cid(7)})
    got = {r.claim_id: (r.fraud_chance, r.expected_loss) for r in pricing.expected_fraud_loss(cl, cs).collect()}
    assert got == {cid(k): (c, None if k == 3 else 200 * c) for k, c in enumerate([0, 0.5, 0.5, 1, 0.25, 1, 0])}
    unknown = pricing.expected_fraud_loss(cl.filter("is_fraud is null"), cs).collect()
    assert {r.fraud_chance for r in unknown} == {None} and len(unknown) == 3


def test_chances_equal_the_best_averages_with_ties(spark):
    rng = np.random.default_rng(2)
    p, y = rng.integers(0, 15, 60).astype(float), rng.random(60) < 0.4
    cl = claims(spark, *({"claim_id": cid(k), "is_fraud": bool(v), "payout_amount": 1.0} for k, v in enumerate(y)))
    cs = scores(spark, *({"claim_id": cid(k), "ml_fraud_probability": float(v)} for k, v in enumerate(p)))
    levels = sorted(set(p))

    def best(x):
        """The highest, over all starts up to x, of the lowest mean label up to any end from x on."""
        return max(min(y[(p >= a) & (p <= b)].mean() for b in levels if b >= x) for a in levels if a <= x)

    got = {r.claim_id: r.fraud_chance for r in pricing.expected_fraud_loss(cl, cs).collect()}
    assert got == pytest.approx({cid(k): best(x) for k, x in enumerate(p)})
    assert sum(got.values()) == pytest.approx(y.sum())


def test_premiums_match_claims_on_every_level(spark):
    kinds = list(itertools.product(("Auto", "Home"), ("ON", "QC"), ("Gold", None), (20, 70)))
    people = [{"customer_id": f"C{k}", "province": kind[1], "premium_tier": kind[2], "age": kind[3]} for k, kind in enumerate(kinds)]
    day = dt.date(2024, 1, 1)
    terms = [(k, f"C{k}", kind[0], day, day + dt.timedelta(365), 1000.0 + 100 * k) for k, kind in enumerate(kinds)]
    # A policy that never began, and claims without any premium.
    terms.append((99, "C0", "Home", day, day, 500.0))
    paid = [{"claim_id": cid(k), "customer_id": f"C{k}", "policy_type": kind[0], "payout_amount": 50.0 * (k % 5) * (kind[3] == 20 or k % 3)} for k, kind in enumerate(kinds)]
    paid += [{"claim_id": cid(90), "customer_id": "C0", "policy_type": "Home", "payout_amount": 7e6}, {"claim_id": cid(91), "customer_id": "C1", "payout_amount": -5.0}]
    policies = spark.createDataFrame(terms, POLICIES)
    rows = pricing.review_premiums(policies, claims(spark, *paid), customers(spark, *people), "2023-07-01", "2025-06-30").toPandas()
    assert len(rows) == 16 and rows["earned_premium"].sum() == pytest.approx(sum(t[5] for t in terms[:-1]))
    for level in ("policy_type", "province", "premium_tier", "age_group"):
        sums = rows.groupby(level, dropna=False)[["expected_claims", "paid_claims"]].sum()
        assert np.allclose(sums["expected_claims"], sums["paid_claims"])
    assert np.average(rows["premium_factor"], weights=rows["earned_premium"]) == pytest.approx(1)
    nothing = pricing.review_premiums(policies, claims(spark), customers(spark, *people), "2023-07-01", "2025-06-30").toPandas()
    assert nothing["premium_factor"].isna().all() and (nothing["expected_claims"] == 0).all()
