"""The command-line runner's parameter parsing and job lookup."""

import pytest

from claimscope.__main__ import find_job, parse_params
from claimscope.plans import reports, scoring


def test_parameters_are_typed():
    params = parse_params(["start=2025-01-01", "policy_types=Auto,Home", "k=5", "min_amount=10.5", "pattern=clm0+1$"])
    assert params == {"start": "2025-01-01", "policy_types": ["Auto", "Home"], "k": 5, "min_amount": 10.5,
                      "pattern": "clm0+1$"}


def test_jobs_are_found_by_name():
    assert find_job("monthly_fraud_trend") is reports.monthly_fraud_trend
    assert find_job("score_claims") is scoring.score_claims
    with pytest.raises(SystemExit):
        find_job("no_such_job")
