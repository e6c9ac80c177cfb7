"""DuckDB statements of what the deterministic jobs return.

Each ``<name>.sql`` file states one job's result over the tables registered as
views under their own names (claims_master, policyholders, claim_scores,
policy_terms, claims_csv), with the job's default parameters. They serve as an
independent second implementation in the tests: money is summed in exact cents
and scores are rounded halves-to-even, as the jobs do.
"""

from __future__ import annotations

from importlib import resources

# Jobs whose result equals another job's statement at default parameters.
SHARED_STATEMENTS = {
    "filter_claims": "scored_claims",
    "explore_claims": "scored_claims",
    "search_claims": "scored_claims",
    "stream_current_claims": "dedupe_claims",
    "stream_monthly_claims_trend": "monthly_claims_trend",
    "stream_monthly_fraud_trend": "monthly_fraud_trend",
}


def statement(name: str) -> str:
    """The SQL text stating job ``name``'s result."""
    file = SHARED_STATEMENTS.get(name, name) + ".sql"
    return resources.files(__package__).joinpath(file).read_text(encoding="utf-8")


def statements() -> dict[str, str]:
    """Every job with a SQL statement of its result."""
    names = [p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return {name: statement(name) for name in sorted(names + list(SHARED_STATEMENTS))}
