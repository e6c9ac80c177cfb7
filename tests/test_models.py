"""Properties of the isolation forest, the classifier and the scoring job."""

import datetime as dt
import os
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from claimscope.models import isolation_forest as iso
from claimscope.operators import features
from claimscope.plans import modeling, scoring
from claimscope.sources import sinks, tables
from tests.conftest import table_dir
from tests.rows import cid, claims


def _points(spark, n=600, outliers=5, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(0.0, 1.0, size=(n, 3))
    x[:outliers] += 12.0
    rows = [(f"K{i:05d}", *map(float, x[i])) for i in range(n)]
    return spark.createDataFrame(rows, "claim_id string, a double, b double, c double")


def test_average_path_length():
    assert iso.average_path_length(np.array([1.0, 2.0]))[0] == 0.0
    assert iso.average_path_length(np.array([1.0, 2.0]))[1] == 1.0
    c256 = float(iso.average_path_length(256.0))
    assert c256 == pytest.approx(2 * (np.log(255) + 0.5772156649015329) - 2 * 255 / 256)


def test_forest_ranks_planted_outliers_first(spark):
    df = _points(spark)
    model = iso.fit_isolation_forest(df, ["a", "b", "c"], trees=50, sample=128, seed=7)
    nodes = model.nodes
    assert nodes["tree_id"].nunique() == 50
    assert nodes.groupby("tree_id").size().max() <= 2 * 128 - 1
    assert nodes["depth"].max() <= 7
    scored = iso.anomaly_scores(spark, df, model).orderBy(F.col("anomaly_score").desc()).collect()
    top = {r.claim_id for r in scored[:5]}
    assert top == {f"K{i:05d}" for i in range(5)}
    values = [r.anomaly_score for r in scored]
    assert max(values) == 100.0 and min(values) == 0.0


def test_forest_is_independent_of_partitioning(spark):
    df = _points(spark, n=300)
    a = iso.fit_isolation_forest(df.repartition(1), ["a", "b", "c"], trees=20, sample=64, seed=1).nodes
    b = iso.fit_isolation_forest(df.repartition(5), ["a", "b", "c"], trees=20, sample=64, seed=1).nodes
    key = ["tree_id", "node_id"]
    assert a.sort_values(key).reset_index(drop=True).equals(b.sort_values(key).reset_index(drop=True))


def test_scores_are_those_of_a_plain_walk_and_need_little_memory():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(10_000, 4))
    x[:, 1] = x[:, 1] > 0
    nodes = pd.concat([iso.grow_tree(x[t * 40:t * 40 + 64], t, 1, 6) for t in range(200)])
    forest = iso.IsolationForestModel(list("abcd"), 64, nodes).arrays()
    tracemalloc.start()
    got = iso.score_batch(x, forest)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # One number for each row and tree would be 16 MB.
    assert peak < 4_000_000

    trees = [{n.node_id: n for n in tree.itertuples()} for _, tree in nodes.groupby("tree_id")]
    for row in range(0, len(x), 500):
        lengths = []
        for tree in trees:
            node = tree[0]
            while node.feature >= 0:
                node = tree[node.left if x[row, node.feature] < node.threshold else node.right]
            lengths.append(node.depth + float(iso.average_path_length(float(node.size))))
        assert got[row] == pytest.approx(2 ** (-np.mean(lengths) / float(iso.average_path_length(64.0))))


def test_stored_rows_are_read_by_column(spark):
    rows = sinks.stored(spark.range(5).selectExpr("id", "id * 2 as twice", "cast(null as string) as none"))
    assert sorted(map(tuple, rows.collect())) == [(i, 2 * i, None) for i in range(5)]
    assert "ReadSchema: struct<twice:bigint>" in rows.select("twice")._jdf.queryExecution().toString()


def test_scoring_leaves_nothing_in_the_executors_memory(spark):
    df = _points(spark, n=40)
    model = iso.fit_isolation_forest(df, ["a", "b", "c"], trees=3, sample=16)
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    assert iso.anomaly_scores(spark, df, model).count() == 40
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before


def test_one_row_batch_has_no_anomaly_score(spark):
    df = _points(spark, n=1, outliers=0)
    model = iso.fit_isolation_forest(df, ["a", "b", "c"], trees=5, sample=256)
    row = iso.anomaly_scores(spark, df, model).first()
    assert row.anomaly_score is None


def test_unsupervised_job_has_no_classifier_outputs(spark, scratch):
    path = table_dir("sf0.001")
    out = scoring.run_scoring(spark, path, use_labels=False, out=os.path.join(scratch, "anomaly-only"))
    scores = scoring.read_scores(spark, out)
    assert scores.filter(F.col("ml_fraud_probability").isNotNull()).count() == 0
    assert scores.filter(F.col("risk_score") != F.rint(F.col("anomaly_score") * 10) / 10).count() == 0
    assert not sinks.path_exists(spark, os.path.join(out, "feature_importance"))


def test_batch_statistics_do_not_depend_on_partitioning(spark):
    from claimscope.operators import features
    from claimscope.sources import tables

    cl = tables.claims(spark, table_dir("sf0.001"))
    one, many = cl.repartition(1), cl.repartition(9)
    def flags(df):
        return sorted((r.claim_id, str(r.loaded_at), r.high_amount_flag) for r in features.high_amount_flag(df).collect())

    assert flags(one) == flags(many)
    a = {(r.claim_id, str(r.loaded_at)): r.claim_amount for r in
         features.standardize_features(features.feature_matrix(one)).collect()}
    b = {(r.claim_id, str(r.loaded_at)): r.claim_amount for r in
         features.standardize_features(features.feature_matrix(many)).collect()}
    assert a.keys() == b.keys()
    assert all(a[k] == pytest.approx(b[k], rel=1e-9, abs=1e-12) for k in a)
    df = _points(spark, n=200)
    model = iso.fit_isolation_forest(df, ["a", "b", "c"], trees=10, sample=64, seed=3)
    s1 = {r.claim_id: r.anomaly_score for r in iso.anomaly_scores(spark, df.repartition(1), model).collect()}
    s2 = {r.claim_id: r.anomaly_score for r in iso.anomaly_scores(spark, df.repartition(6), model).collect()}
    assert s1 == s2


def test_a_stopped_run_is_redone_not_skipped(spark, scratch):
    path = table_dir("sf0.001")
    base = os.path.join(scratch, "stopped")
    # A run that stopped after writing part of its outputs leaves an unmarked folder.
    stopped = os.path.join(base, "run=1")
    spark.createDataFrame([("CLM0", 1.0)], "claim_id string, anomaly_score double").write.mode("overwrite").csv(
        os.path.join(stopped, "scores")
    )
    assert sinks.latest_complete_run(spark, base) is None
    out = scoring.run_scoring(spark, path, use_labels=False, out=base)
    assert out != stopped and sinks.is_complete(spark, out)
    assert sinks.latest_complete_run(spark, base) == out
    assert scoring.read_scores(spark, out).filter("claim_id = 'CLM0'").count() == 0
    assert scoring.read_scores(spark, out).count() > 1


def test_models_and_scores_follow_new_claims(spark, scratch):
    source = table_dir("sf0.001")
    for name in ("claims_master", "claim_scores", "policyholders"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    first = scoring.run_scoring(spark, scratch)
    scored = scoring.score_new_claims(spark, scratch)
    current = tables.claims(spark, scratch).select("claim_id").distinct()
    assert current.join(scored, "claim_id", "left_anti").isEmpty()
    rows = scored.count()
    assert scoring.score_new_claims(spark, scratch).count() == rows

    # A made-up claim from a province that no earlier claim had.
    new = tables.claims(spark, scratch).limit(1).withColumn("claim_id", F.lit("CLM-new")).withColumn("province", F.lit("ZZ"))
    new.write.mode("append").parquet(f"{scratch}/claims_master.parquet")
    again = scoring.score_new_claims(spark, scratch)
    assert again.count() == rows + 1 and again.filter("claim_id = 'CLM-new'").count() == 1
    assert modeling.anomaly_scores(spark, scratch).filter("claim_id = 'CLM-new'").count() == 1
    assert modeling.fraud_probability(spark, scratch).filter("claim_id = 'CLM-new'").count() == 1
    assert scoring.run_scoring(spark, scratch) != first


def test_values_unknown_to_a_vocabulary_get_the_next_code(spark):
    fitted = claims(spark, {"province": "ON"}, {"province": "AB"}, {"province": "on"}, {"province": None})
    vocab = features.fit_vocabularies(fitted)
    rows = features.with_codes(fitted, vocab, ["province"]).select("province", "province_encoded").collect()
    assert {tuple(r) for r in rows} == {("AB", 0), ("ON", 1), ("on", 2), (None, None)}
    later = claims(spark, {"province": "ZZ"}, {"province": "ON"})
    rows = features.with_codes(later, vocab, ["province"]).select("province", "province_encoded").collect()
    assert {tuple(r) for r in rows} == {("ZZ", 3), ("ON", 1)}


def test_backtest_learns_only_from_earlier_claims(spark, scratch):
    def rows(later_ratio):
        """Invented claims; ratio and label of the last half-year vary."""
        each = []
        for k in range(240):
            month, fraud = 1 + k % 18, k % 5 == 0
            late = month > 12
            each.append({"claim_id": cid(k), "claim_date": dt.date(2023 + (month - 1) // 12, (month - 1) % 12 + 1, 3),
                         "is_fraud": fraud != (late and later_ratio > 5), "claim_type": "New" if late else "Fire", "amount_vs_avg_ratio": (4.0 if fraud else 1.0) * (later_ratio if late else 1) + k % 7 / 10})
        return claims(spark, *each, {"claim_id": "X", "is_fraud": None})

    found = []
    for ratio in (1.0, 9.0):
        rows(ratio).write.parquet(f"{scratch}/{ratio}/claims_master.parquet")
        found.append([tuple(r) for r in modeling.backtest_fraud_model(spark, f"{scratch}/{ratio}").collect()])
    assert [r[:3] for r in found[0]] == [("2023H2", 84, 78), ("2024H1", 162, 78)]
    assert found[0][0] == found[1][0] and found[0][1] != found[1][1]
    assert found[0][0][4] > 0.9 and found[0][1][4] > 0.9


def test_fitting_stores_only_columns_that_the_models_read(spark, monkeypatch):
    stored, materialize = [], sinks.materialize
    monkeypatch.setattr(sinks, "materialize", lambda df: stored.append(set(df.columns)) or materialize(df))
    cur = claims(spark, *[{"claim_id": cid(i), "claim_amount": 100.0 + i} for i in range(20)])
    models, z, _ = scoring.fit_models(spark, cur, use_labels=False, trees=2, sample=8)
    assert stored and not stored[0] & {"customer_id", "adjuster_id", "payout_amount", "deductible", "claim_date"}
    assert set(features.FEATURES) <= set(z.columns) and z.count() == 20
