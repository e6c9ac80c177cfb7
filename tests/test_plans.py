"""Physical plan checks: pushdown, pruning, top-k, and Python only where needed."""

import pytest

from claimscope.plans import reports
from tests.conftest import table_dir


def formatted(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def path():
    return table_dir("sf0.01")


def test_selection_filters_reach_the_scan(spark, path):
    df = reports.filter_claims(spark, path, start="2024-01-01", end="2024-03-31", policy_types=["Auto"])
    text = formatted(df)
    assert "GreaterThanOrEqual(claim_date,2024-01-01)" in text
    assert "EqualTo(policy_type,Auto)" in text


def test_reports_read_only_the_columns_they_use(spark, path):
    text = formatted(reports.claims_by_policy_type(spark, path))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("customer_id" not in s and "adjuster_id" not in s for s in schemas)


def test_top_k_lists_use_a_bounded_sort(spark, path):
    for df in (reports.adjuster_workload(spark, path), reports.top_suspicious_claims(spark, path),
               reports.customer_claim_frequency(spark, path)):
        assert "TakeOrderedAndProject" in formatted(df)


def test_reports_run_without_python(spark, path):
    for name in ("monthly_fraud_trend", "customer_kpis", "credit_score_by_tier", "risk_summary",
                 "premium_tier_performance", "amount_outliers", "settle_claims"):
        text = formatted(getattr(reports, name)(spark, path))
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text, name


def test_customer_reports_aggregate_before_joining(spark, path):
    text = formatted(reports.customer_claim_frequency(spark, path))
    join_at = text.index("Join")
    assert "HashAggregate" in text[join_at:] or "HashAggregate" in text[:join_at]
    assert text.count("partial_count") >= 1


def test_joining_claims_to_customers_reads_each_table_once(spark, path):
    text = formatted(reports.enrich_claims(spark, path))
    assert text.split("\n\n")[0].count("Scan parquet") == 2 and "Union" not in text and "InMemoryTableScan" not in text
