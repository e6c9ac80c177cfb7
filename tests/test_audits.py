"""The payout audit on small invented claims."""

import datetime as dt

from claimscope.operators import audits
from claimscope.sources.schemas import POLICIES
from tests.rows import cid, claims, customers, terms


def test_payouts_are_audited_without_joining_claims_to_themselves(spark):
    own, day = "CUS0000000001", dt.date(2024, 1, 1)
    # Overlapping terms count once.
    held = spark.createDataFrame([(k, own, "Auto", day, day + dt.timedelta(100 * k), 900.0) for k in (1, 2)], POLICIES)
    cl = claims(
        spark, {"claim_id": cid(1)}, {"claim_id": cid(2)}, {"claim_id": cid(2)}, {"claim_id": None},
        {"claim_id": cid(3), "customer_id": "unknown", "payout_amount": 10.0}, {"claim_id": cid(4), "customer_id": None, "payout_amount": 7.0},
        {"claim_id": cid(5), "policy_type": None, "payout_amount": 5.0}, {"claim_id": cid(6), "claim_amount": 2e5, "payout_amount": 149250.0},
        {"claim_id": cid(7), "claim_status": "Denied"}, {"claim_id": cid(8), "claim_amount": None}, {"claim_id": cid(9), "payout_amount": None})
    found = audits.audit_payouts(cl, held, customers(spark, {}), terms(spark))
    assert sorted(map(tuple, found.collect())) == [
        (cid(1), own, True, 500.0, 250.0, 250.0), (cid(2), own, True, 500.0, 250.0, 250.0), (cid(3), "unknown", False, 10.0, 0.0, 10.0),
        (cid(4), None, False, 7.0, 0.0, 7.0), (cid(5), own, False, 5.0, 0.0, 5.0)]
    joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert joins and not any("claim_id" in line for line in joins)
