"""Builders of small claim, customer and score tables for the tests.

Every name, id and value here is made up for the tests.
"""

import datetime as dt

from claimscope.sources.schemas import CLAIM_SCORES, CLAIMS_MASTER, POLICY_TERMS, POLICYHOLDERS

CLAIM_DEFAULTS = {
    "claim_id": "CLM0000000001",
    "customer_id": "CUS0000000001",
    "policy_type": "Auto",
    "claim_type": "Collision",
    "claim_date": dt.date(2024, 1, 15),
    "claim_amount": 1000.0,
    "deductible": 500,
    "payout_amount": 500.0,
    "claim_status": "Approved",
    "processing_days": 10,
    "adjuster_id": "ADJ001",
    "province": "ON",
    "claim_frequency_90d": 0,
    "amount_vs_avg_ratio": 1.0,
    "weekend_filing": 0,
    "late_reporting_days": 0,
    "documentation_score": 90,
    "witness_present": 1,
    "police_report_filed": 1,
    "previous_claims_count": 0,
    "policy_age_days": 400,
    "is_fraud": False,
    "loaded_at": dt.datetime(2024, 2, 1, 12, 0, 0),
}

CUSTOMER_DEFAULTS = {
    "customer_id": "CUS0000000001",
    "first_name": "Ana",
    "last_name": "Roy",
    "email": None,
    "phone": None,
    "date_of_birth": None,
    "age": 40,
    "gender": "F",
    "province": "ON",
    "city": "Town",
    "postal_code": "A1A 1A1",
    "customer_since": dt.date(2020, 1, 1),
    "credit_score": 700,
    "has_auto_policy": True,
    "has_home_policy": True,
    "premium_tier": "Silver",
}


def _frame(spark, schema, defaults, rows):
    names = schema.fieldNames()
    data = [tuple({**defaults, **r}.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, schema)


def claims(spark, *rows):
    return _frame(spark, CLAIMS_MASTER, CLAIM_DEFAULTS, rows)


def customers(spark, *rows):
    return _frame(spark, POLICYHOLDERS, CUSTOMER_DEFAULTS, rows)


def scores(spark, *rows):
    defaults = {"claim_id": "CLM0000000001", "run_id": 1, "anomaly_score": 10.0, "ml_fraud_probability": None,
                "scored_at": dt.datetime(2024, 3, 1)}
    return _frame(spark, CLAIM_SCORES, defaults, rows)


def terms(spark):
    rows = []
    for ptype, cap, ded in (("Auto", 150000.0, (1000, 750, 500, 250)), ("Home", 500000.0, (2000, 1500, 1000, 500))):
        for tier, d in zip(("Bronze", "Silver", "Gold", "Platinum"), ded):
            rows.append((ptype, tier, d, cap))
    return spark.createDataFrame(rows, POLICY_TERMS)


def cid(i):
    return f"CLM{i:010d}"
