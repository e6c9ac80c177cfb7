"""Streaming jobs against their batch results, restarts, and the published outputs."""

import datetime as dt
import os

from pyspark.sql import functions as F

from claimscope.operators import analytics, fraud, portfolio, prepare
from claimscope.session import job_dir
from claimscope.sources import sinks, tables
from claimscope.streaming import claims_stream
from tests.conftest import assert_rows_match
from tests.rows import cid, claims, customers, scores


def _write_folder(spark, folder, cl, cs, people):
    cl.write.mode("overwrite").parquet(os.path.join(folder, "claims_master.parquet"))
    cs.write.mode("overwrite").parquet(os.path.join(folder, "claim_scores.parquet"))
    people.write.mode("overwrite").parquet(os.path.join(folder, "policyholders.parquet"))


def test_streams_match_batch_and_survive_restart(spark, scratch):
    first = claims(
        spark,
        {"claim_id": cid(1), "claim_date": dt.date(2024, 1, 5), "claim_amount": 100.0, "loaded_at": dt.datetime(2024, 2, 1)},
        {"claim_id": cid(2), "claim_date": dt.date(2024, 2, 5), "claim_amount": None, "loaded_at": dt.datetime(2024, 2, 1)},
    )
    cs = scores(spark, {"claim_id": cid(1), "anomaly_score": 80.0}, {"claim_id": cid(3), "anomaly_score": 30.0})
    _write_folder(spark, scratch, first, cs, customers(spark, {}))
    trend = claims_stream.stream_monthly_claims_trend(spark, scratch)
    assert_rows_match(trend.collect(), portfolio.monthly_claims_trend(first).collect())
    current = claims_stream.stream_current_claims(spark, scratch)
    assert_rows_match(current.collect(), prepare.dedupe_claims(first).collect())

    # A late file: an older version of claim 1 and a row for January, loaded long after.
    late = claims(
        spark,
        {"claim_id": cid(1), "claim_date": dt.date(2024, 1, 5), "claim_amount": 90.0, "loaded_at": dt.datetime(2023, 12, 1)},
        {"claim_id": cid(3), "claim_date": dt.date(2024, 1, 20), "claim_amount": 50.0, "loaded_at": dt.datetime(2025, 6, 1)},
    )
    late.write.mode("append").parquet(os.path.join(scratch, "claims_master.parquet"))
    everything = first.unionByName(late)
    trend = claims_stream.stream_monthly_claims_trend(spark, scratch)
    assert_rows_match(trend.collect(), portfolio.monthly_claims_trend(everything).collect())
    current = {r.claim_id: r.claim_amount for r in claims_stream.stream_current_claims(spark, scratch).collect()}
    assert current == {cid(1): 100.0, cid(2): None, cid(3): 50.0}
    fraud_trend = claims_stream.stream_monthly_fraud_trend(spark, scratch)
    assert_rows_match(fraud_trend.collect(), fraud.monthly_fraud_trend(prepare.scored_claims(everything, cs)).collect())
    # Running again with nothing new changes nothing.
    again = claims_stream.stream_monthly_claims_trend(spark, scratch)
    assert_rows_match(again.collect(), portfolio.monthly_claims_trend(everything).collect())


def test_export_is_named_by_date_and_replaced(spark, scratch):
    cl = claims(spark, {"claim_id": cid(1)}, {"claim_id": cid(2), "claim_status": "Denied"})
    sc = prepare.scored_claims(cl, scores(spark, {"claim_id": cid(1)}, {"claim_id": cid(2)}))
    path = sinks.export_selection(analytics.explore_claims(sc, statuses=["Denied"]), scratch, "2025-07-01")
    assert path.endswith("claims_export_20250701")
    sinks.export_selection(analytics.explore_claims(sc), scratch, dt.date(2025, 7, 1))
    back = spark.read.option("header", True).csv(path)
    assert back.count() == 2


def test_csv_round_trip_by_header_name(spark, scratch):
    from claimscope.sources import tables

    cl = claims(
        spark,
        {"claim_id": cid(1), "claim_type": "Water Damage", "claim_amount": 1234.56, "is_fraud": True},
        {"claim_id": cid(2), "claim_amount": None, "claim_status": " Denied", "loaded_at": dt.datetime(2024, 5, 1, 8, 30)},
    )
    sinks.publish_tables({"claims_master": cl}, scratch)
    back = tables.read_csv_table(spark, os.path.join(scratch, "claims_master"), cl.schema)
    want = [tuple(r) for r in cl.withColumn("is_fraud", F.lit(None).cast("boolean")).collect()]
    assert_rows_match([tuple(r) for r in back.collect()], want)


def test_dashboard_document_carries_stored_importances(spark, scratch):
    from claimscope.operators import summary
    from tests.rows import customers as people

    cl = claims(spark, {"claim_id": cid(1)})
    cs = scores(spark, {"claim_id": cid(1), "anomaly_score": 80.0})
    imp = spark.createDataFrame([(f"f{i}", float(i) / 66) for i in range(12)], "feature string, importance double")
    doc = summary.dashboard_document(spark, cl, people(spark, {}), prepare.score_fields(cs),
                                     prepare.scored_claims(cl, cs), importance=imp).first().document
    assert [f.feature for f in doc.featureImportance] == [f"f{i}" for i in range(11, 1, -1)]


def test_the_stored_current_claims_hold_only_the_latest_versions(spark, scratch):
    sent = claims(
        spark,
        {"claim_id": cid(1), "claim_status": "Under Review", "loaded_at": dt.datetime(2024, 1, 1)},
        {"claim_id": cid(1), "claim_status": "Approved", "loaded_at": dt.datetime(2024, 3, 1)},
        {"claim_id": cid(2), "loaded_at": dt.datetime(2024, 1, 1)},
    )
    _write_folder(spark, scratch, sent, scores(spark, {"claim_id": cid(1)}), customers(spark, {}))
    claims_stream.stream_current_claims(spark, scratch)
    again = claims(
        spark,
        {"claim_id": cid(1), "claim_status": "Denied", "loaded_at": dt.datetime(2024, 2, 1)},
        {"claim_id": cid(2), "claim_status": "Closed", "loaded_at": dt.datetime(2024, 5, 1)},
    )
    again.write.mode("append").parquet(os.path.join(scratch, "claims_master.parquet"))
    claims_stream.stream_current_claims(spark, scratch)
    folder = job_dir(spark, "stream_current_claims", scratch)
    want = prepare.dedupe_claims(sent.unionByName(again)).collect()
    stored = claims_stream.stored_claims(spark, f"{folder}/current_claims").drop("bucket")
    assert_rows_match(stored.collect(), want)
    # A replayed micro-batch leaves the table as it is.
    claims_stream.upsert_claims(again, 1, folder)
    assert_rows_match(claims_stream.stored_claims(spark, f"{folder}/current_claims").drop("bucket").collect(), want)
