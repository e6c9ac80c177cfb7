"""Claim history and reserves on small invented claims: late and repeated versions,
and a development triangle worked out by hand."""

import datetime as dt
import itertools

from claimscope.operators import history, scoring
from claimscope.plans import history as jobs
from claimscope.sources import snapshots
from claimscope.session import job_dir
from tests.rows import claims


def loaded(month, day=1, year=2024):
    return dt.datetime(year, month, day)


VERSIONS = [{"claim_id": "A", "loaded_at": loaded(k), "claim_status": s} for k, s in ((1, "Under Review"), (3, "Approved"), (5, "Closed"))]
VERSIONS += [{"claim_id": "B", "loaded_at": loaded(2), "claim_amount": None}, {"claim_id": "A", "loaded_at": loaded(4), "claim_status": "Approved"}]


def in_order(rows):
    return sorted(map(tuple, rows), key=lambda r: (r[0], r[-3]))


def test_history_is_the_same_whatever_order_versions_are_delivered_in(spark):
    whole = in_order(history.claim_history(claims(spark, *VERSIONS, VERSIONS[0])).collect())
    assert [(r[0], r[-3], r[-2], r[-1]) for r in whole] == [
        ("A", 1, loaded(3), False), ("A", 2, loaded(4), False), ("A", 3, loaded(5), False), ("A", 4, None, True), ("B", 1, None, True)]
    for first, second in ((VERSIONS[:1], VERSIONS[1:]), (VERSIONS[2:], VERSIONS[:2]), (VERSIONS[1:4], [VERSIONS[4], VERSIONS[4], *VERSIONS[:2]])):
        stored = history.claim_history(claims(spark, *first))
        assert in_order(history.extended_history(stored, claims(spark, *second)).collect()) == whole
    assert history.extended_history(history.claim_history(claims(spark, *VERSIONS)), claims(spark, *VERSIONS[:3])) is None


def test_later_deliveries_are_added_to_the_stored_history(spark, scratch):
    table = f"{scratch}/claims_master.parquet"
    claims(spark, VERSIONS[2], VERSIONS[3]).write.parquet(table)
    assert jobs.claim_history(spark, scratch).count() == 2
    assert jobs.claim_history(spark, scratch).count() == 2
    claims(spark, *VERSIONS).write.mode("append").parquet(table)
    rows = jobs.claim_history(spark, scratch).collect()
    assert in_order(rows) == in_order(history.claim_history(claims(spark, *VERSIONS)).collect())
    # A call without anything new stored nothing.
    assert snapshots.committed_versions(spark, f"{job_dir(spark, 'claim_history', scratch)}/history") == [1, 2]


def test_reserves_equal_a_triangle_worked_out_by_hand(spark):
    def version(claim_id, accident, load, paid, status="Approved"):
        return {"claim_id": claim_id, "claim_date": accident, "loaded_at": load, "payout_amount": paid, "claim_status": status}

    first, second, third = dt.date(2024, 1, 5), dt.date(2024, 4, 1), dt.date(2024, 9, 30)
    cl = claims(
        spark, version("A", first, loaded(3, 31), 100.0), version("A", first, loaded(5), 150.0), version("A", first, loaded(8), 150.0, "Denied"),
        version("B", first, loaded(9, 30), 300.0), version("B", first, loaded(9, 30), 300.0), version("C", first, loaded(1), None),
        version("D", second, loaded(6, 30), 80.0), version("D", second, loaded(7, 1), 100.0), version("E", third, loaded(9, 30), 40.0),
        version("F", dt.date(2024, 10, 1), loaded(9), 999.0), version("G", first, loaded(10, 1), 999.0), version("E", third, loaded(11), 999.0))
    triangle = history.development_triangle(cl, "2024-09-30")
    assert sorted(map(tuple, triangle.collect())) == [
        ("2024Q1", 0, 10000), ("2024Q1", 1, 15000), ("2024Q1", 2, 30000), ("2024Q2", 0, 8000), ("2024Q2", 1, 10000), ("2024Q3", 0, 4000)]
    # From age 0 to 1 payouts grew by 250 / 180, from 1 to 2 by 300 / 150.
    assert [tuple(r) for r in history.estimate_reserves(triangle).collect()] == [
        ("2024Q1", 2, 300.0, 300.0, 0.0), ("2024Q2", 1, 100.0, 200.0, 100.0), ("2024Q3", 0, 40.0, 111.11, 71.11)]


def test_model_versions_are_ranked_pair_by_pair(spark):
    fraud = {"A": True, "B": True, "C": False, "D": False, "E": None}
    cl = claims(spark, *({"claim_id": k, "is_fraud": v} for k, v in fraud.items()))
    # Claim X is no longer in the claims; v10 came after v9 and has no classifier; v11 shares no claim with it.
    given = {"v9": {"A": 80, "B": 40, "C": 40, "D": 10, "X": 70}, "v10": {"A": 60, "B": 75, "E": 20, "X": 69.96, "C": 80}, "v11": {"D": 5}}
    rows = [(k, v, float(x), None, loaded(n)) for n, (v, own) in enumerate(given.items(), 1) for k, x in own.items()]
    ms = spark.createDataFrame(rows, "claim_id string, model_version string, anomaly_score double, ml_fraud_probability double, scored_at timestamp_ntz")
    got = {r["model_version"]: r for r in scoring.compare_model_versions(ms, cl).collect()}
    assert list(got) == list(given)
    for version, own in given.items():
        pairs = [(own[a] > own[b]) + (own[a] == own[b]) / 2 for a, b in itertools.product(own, own) if fraud.get(a) and fraud.get(b) is False]
        assert got[version]["auc"] == (sum(pairs) / len(pairs) if pairs else None)
    assert tuple(got["v9"])[5:] == (None, None, None) and tuple(got["v11"])[5:] == (0, None, 0)
    assert tuple(got["v10"])[5:] == (4, 13.75, 3)
