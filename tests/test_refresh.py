"""The daily refresh over several deliveries, against one merge of all files."""

import pytest

from claimscope.plans import refresh, scoring
from claimscope.plans.intake import merge_claim_intake
from claimscope.session import job_dir
from claimscope.sources import sinks
from claimscope.sources.schemas import CLAIM_SCORES
from tests.rows import claims, customers, scores
from tests.test_intake import GOOD, HEADER

# Made-up files; each replaces, adds or damages something.
FILES = {
    "a.csv": [HEADER, GOOD, GOOD.replace("Approved", "Denied"), GOOD.replace("CLM0000000101", "CLM1")],
    "b.csv": [HEADER, GOOD.replace("Approved", "Closed"), GOOD.replace("CLM0000000101", "CLM7"), "broken", ""],
    "c.csv": [HEADER],
    "d.csv": [HEADER, GOOD.replace("CLM0000000101", "CLM7"), GOOD.replace("CLM0000000101", "CLM8")],
}
LOG = [("a.csv", 3, 0, 1, 1, 3), ("b.csv", 2, 1, 1, 1, 4), ("c.csv", 0, 0, 0, 0, 4), ("d.csv", 2, 0, 1, 1, 5)]


@pytest.fixture()
def folder(spark, scratch, monkeypatch):
    """A table folder with two claims; new claims get a fixed score, without fitting models."""
    def fixed(spark, path, current, known):
        new = current.join(known, "claim_id", "left_anti").selectExpr(
            "claim_id", "2L as run_id", "50D as anomaly_score", "cast(null as double) as ml_fraud_probability", "timestamp_ntz'2024-01-01' as scored_at")
        return None if new.isEmpty() else new

    monkeypatch.setattr(scoring, "scores_of_new_claims", fixed)
    claims(spark, {"claim_id": "CLM1"}, {"claim_id": "CLM2"}).write.parquet(f"{scratch}/claims_master.parquet")
    customers(spark, {}).write.parquet(f"{scratch}/policyholders.parquet")
    scores(spark, {"claim_id": "CLM1"}, {"claim_id": "GONE"}).write.parquet(f"{scratch}/claim_scores.parquet")
    return scratch


def deliver(spark, folder, *names):
    rows = [(name, n, line) for name in names for n, line in enumerate(FILES[name], start=1)]
    spark.createDataFrame(rows, "file_name string, line_no bigint, line string").write.mode("append").parquet(f"{folder}/claims_csv.parquet")


def state(spark, folder):
    run = sinks.latest_complete_run(spark, job_dir(spark, "refresh_claims", folder))
    read = spark.read.parquet
    return run, sorted(map(tuple, read(f"{run}/claims").collect()), key=str), sorted(r.claim_id for r in read(f"{run}/scores").collect())


def test_files_delivered_over_several_runs_end_as_one_merge(spark, folder, monkeypatch):
    deliver(spark, folder, "a.csv")
    assert list(map(tuple, refresh.refresh_claims(spark, folder).collect())) == LOG[:1]
    deliver(spark, folder, "b.csv", "c.csv", "d.csv")
    # A run that stops before its end merges nothing.
    with monkeypatch.context() as stopped:
        stopped.setattr(sinks, "mark_complete", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.refresh_claims(spark, folder)
    assert sorted(map(tuple, refresh.refresh_claims(spark, folder).collect())) == LOG
    before = state(spark, folder)
    assert before[1] == sorted(map(tuple, merge_claim_intake(spark, folder).collect()), key=str)
    assert before[2] == ["CLM0000000101", "CLM2", "CLM7", "CLM8"]
    assert sorted(map(tuple, refresh.refresh_claims(spark, folder).collect())) == LOG
    assert state(spark, folder) == before
