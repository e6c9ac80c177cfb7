"""Incremental jobs over claim rows as they arrive.

Each job reads claims_master as a file stream, keeps its progress in a
checkpoint folder and writes its result table through ``foreachBatch`` as a
versioned snapshot numbered by the micro-batch id. A restart resumes from the
checkpoint; a replayed micro-batch rewrites the same version, so rows are
never lost or counted twice.

* ``stream_monthly_claims_trend``: a streaming aggregation per claim month;
  late rows (loaded long after their claim date) update their own month.
* ``stream_monthly_fraud_trend``: claim rows joined to the stored scores (a
  stream-static join), then the same monthly aggregation of risk fields.
* ``stream_current_claims``: each micro-batch is merged into the current-claims
  table by claim id; an older version arriving later never replaces a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.functions.calendar import month_key
from claimscope.functions.risk import HIGH_RISK_CATEGORIES, with_risk_fields
from claimscope.operators import prepare
from claimscope.session import job_dir
from claimscope.sources import sinks, snapshots, tables
from claimscope.sources.schemas import CLAIMS_MASTER, CLAIMS_MASTER_COLUMNS

# Partitions of the current-claims table; a micro-batch replaces those it touches.
CLAIM_BUCKETS = 256
CLAIM_BUCKET = f"cast(pmod(xxhash64(claim_id), {CLAIM_BUCKETS}) as int)"
STORED_CLAIMS = T.StructType([*CLAIMS_MASTER.fields, T.StructField("bucket", T.IntegerType())])

MONTHLY_TREND_SCHEMA = "month string, claim_count bigint, total_amount double, avg_amount double"
MONTHLY_FRAUD_SCHEMA = (
    "month string, total_claims bigint, high_risk_claims bigint, avg_risk_score double, flagged_amount double"
)


def claim_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """claims_master as a stream of file batches, with its declared schema.

    A table stored as a folder of part files is streamed as that folder; a
    table stored as a single file is streamed from its parent folder with a
    file-name filter, since a file stream watches folders."""
    reader = spark.readStream.schema(CLAIMS_MASTER)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    location = tables.table_path(path, "claims_master")
    if sinks.is_folder(spark, location):
        return reader.parquet(location)
    parent, _, name = location.rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(parent)


def _run(query_writer, checkpoint: str) -> None:
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _cents(col: str, places: int = 2):
    return F.rint(F.col(col) * F.lit(float(10 ** places))).cast("bigint")


def monthly_trend_state(claims: DataFrame) -> DataFrame:
    """Running monthly totals of a claim stream: rows, exact cents, non-null amounts."""
    return claims.groupBy(month_key("claim_date").alias("month")).agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.sum(_cents("claim_amount")).alias("_cents"),
        F.count("claim_amount").alias("_amounts"),
    )


def finish_monthly_trend(state: DataFrame) -> DataFrame:
    total = (F.col("_cents") / F.lit(100.0)).cast("double")
    return state.select(
        "month",
        "claim_count",
        total.alias("total_amount"),
        F.try_divide(total, F.col("_amounts").cast("double")).alias("avg_amount"),
    )


def _snapshot_writer(base: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        snapshots.write_version(batch, base, batch_id + 1)

    return write


def stream_monthly_claims_trend(spark: SparkSession, path: str) -> DataFrame:
    """Maintain the monthly claims trend from the claim stream; returns the
    latest committed result table, month ascending."""
    folder = job_dir(spark, "stream_monthly_claims_trend", path)
    base = f"{folder}/monthly"
    trend = finish_monthly_trend(monthly_trend_state(claim_stream(spark, path)))
    _run(trend.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(base)), f"{folder}/checkpoint")
    return snapshots.read_latest(spark, base, spark.createDataFrame([], MONTHLY_TREND_SCHEMA).schema).orderBy("month")


def stream_monthly_fraud_trend(spark: SparkSession, path: str) -> DataFrame:
    """Maintain the monthly fraud trend from the claim stream joined to the
    stored scores; unscored claims never count."""
    folder = job_dir(spark, "stream_monthly_fraud_trend", path)
    base = f"{folder}/monthly"
    # The stored scores are the static side of every micro-batch's join: keep
    # the three needed columns cached instead of rescanning the table per batch.
    scores = tables.claim_scores(spark, path).select("claim_id", "anomaly_score", "ml_fraud_probability").persist()
    scored = with_risk_fields(claim_stream(spark, path).join(scores, "claim_id", "inner"))
    state = scored.groupBy(month_key("claim_date").alias("month")).agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.count_if(F.col("risk_category").isin(HIGH_RISK_CATEGORIES)).alias("high_risk_claims"),
        F.sum(_cents("risk_score", 1)).alias("_risk_tenths"),
        F.count("risk_score").alias("_risks"),
        F.sum(F.when(F.col("flagged_for_review"), _cents("claim_amount"))).alias("_flagged_cents"),
    )
    trend = state.select(
        "month",
        "total_claims",
        "high_risk_claims",
        F.try_divide((F.col("_risk_tenths") / F.lit(10.0)).cast("double"), F.col("_risks").cast("double")).alias(
            "avg_risk_score"
        ),
        F.coalesce((F.col("_flagged_cents") / F.lit(100.0)).cast("double"), F.lit(0.0)).alias("flagged_amount"),
    )
    _run(trend.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(base)), f"{folder}/checkpoint")
    scores.unpersist()
    return snapshots.read_latest(spark, base, spark.createDataFrame([], MONTHLY_FRAUD_SCHEMA).schema).orderBy("month")


def upsert_claims(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Bring the current-claims table under ``folder`` up to date with one micro-batch.

    The table is partitioned by a hash of the claim id, and only partitions that the
    batch touches are read and replaced. Their new rows are stored first: if the
    batch is stopped while it replaces partitions, its replay takes those rows
    instead of reading partitions that may be incomplete.
    """
    spark = batch.sparkSession
    table, merged = f"{folder}/current_claims", f"{folder}/merged"
    if batch_id not in snapshots.committed_versions(spark, merged):
        newest = sinks.materialize(prepare.dedupe_claims(batch).withColumn("bucket", F.expr(CLAIM_BUCKET)))
        if sinks.path_exists(spark, table):
            touched = [row.bucket for row in newest.select("bucket").distinct().collect()]
            newest = newest.unionByName(stored_claims(spark, table).filter(F.col("bucket").isin(touched)))
        rows = prepare.dedupe_claims(newest.select(*CLAIMS_MASTER_COLUMNS)).withColumn("bucket", F.expr(CLAIM_BUCKET))
        snapshots.write_version(rows, merged, batch_id)
    rows = snapshots.read_version(spark, merged, STORED_CLAIMS, batch_id)
    (rows.hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(table))


def stored_claims(spark: SparkSession, table: str) -> DataFrame:
    """The current-claims table with its partition column, bucket."""
    return spark.read.schema(STORED_CLAIMS).parquet(table)


def stream_current_claims(spark: SparkSession, path: str) -> DataFrame:
    """Keep the current-claims table up to date from the claim stream and return
    its rows: one per claim, the version with the latest ``loaded_at``, in whatever
    order versions arrived. Exact repeats change nothing."""
    folder = job_dir(spark, "stream_current_claims", path)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_claims(batch, batch_id, folder)

    _run(claim_stream(spark, path).writeStream.foreachBatch(upsert), f"{folder}/checkpoint")
    table = f"{folder}/current_claims"
    if not sinks.path_exists(spark, table):
        return spark.createDataFrame([], CLAIMS_MASTER)
    return stored_claims(spark, table).select(*CLAIMS_MASTER_COLUMNS)
