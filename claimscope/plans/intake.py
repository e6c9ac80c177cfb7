"""Claim intake jobs: validate delivered files and merge them into the
current claims.

Outputs live under the session's shared working folder, keyed by the input
folder: ``ingest_claims_csv/.../claims`` and ``.../quarantine`` (overwritten
on every run, so a rerun over the same files gives the same tables) and the
versioned ``current_claims`` table written by the merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimscope.plans import reports
from claimscope.session import job_dir
from claimscope.sources import intake, sinks, snapshots, tables
from claimscope.sources.schemas import CLAIM_COLUMNS, CLAIMS_MASTER, CLAIMS_MASTER_COLUMNS


def ingest_claims_csv(spark: SparkSession, path: str) -> DataFrame:
    """Parse the intake files once, write the valid rows as a typed claims table
    and the invalid lines to quarantine, and return the valid rows."""
    out = job_dir(spark, "ingest_claims_csv", path)
    parsed = sinks.materialize(intake.parse_lines(tables.claims_csv(spark, path)))
    sinks.write_parquet(intake.valid_claims(parsed), f"{out}/claims")
    sinks.write_parquet(intake.quarantine(parsed), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/claims")


def latest_intake(valid: DataFrame) -> DataFrame:
    """One intake row per claim: the one from the greatest (file_name, line_no)."""
    w = Window.partitionBy("claim_id").orderBy(F.col("file_name").desc(), F.col("line_no").desc())
    return valid.withColumn("_pick", F.row_number().over(w)).filter("_pick = 1").drop("_pick")


def merge_intake(current: DataFrame, valid: DataFrame) -> DataFrame:
    """Upsert: a claim with an intake row takes its 21 columns from it (and no
    load time yet); other claims keep their current row. The label always
    comes from the current claim.

    Both joins are by claim id; adaptive execution broadcasts the intake where it
    turns out small.

    ``valid`` should be a stored or materialized table of validated rows (as
    the ingest job writes), not the lazy parse: planning the parse's wide
    validation expressions together with these joins is needlessly costly.
    """
    incoming = latest_intake(valid).select(*[F.col(c).alias(f"_i_{c}") for c in CLAIM_COLUMNS])
    replaced = current.join(incoming, current["claim_id"] == incoming["_i_claim_id"], "left")
    has_intake = F.col("_i_claim_id").isNotNull()
    updated = replaced.select(
        *[F.when(has_intake, F.col(f"_i_{c}")).otherwise(F.col(c)).alias(c) for c in CLAIM_COLUMNS],
        F.col("is_fraud"),
        F.when(has_intake, F.lit(None)).otherwise(F.col("loaded_at")).cast("timestamp_ntz").alias("loaded_at"),
    )
    known = current.select(F.col("claim_id").alias("_known_id"))
    new = incoming.join(known, incoming["_i_claim_id"] == known["_known_id"], "left_anti").select(
        *[F.col(f"_i_{c}").alias(c) for c in CLAIM_COLUMNS],
        F.lit(None).cast("boolean").alias("is_fraud"),
        F.lit(None).cast("timestamp_ntz").alias("loaded_at"),
    )
    return updated.select(*CLAIMS_MASTER_COLUMNS).unionByName(new.select(*CLAIMS_MASTER_COLUMNS))


def with_newer_claims(stored: DataFrame, current: DataFrame) -> DataFrame:
    """``stored`` with the rows of ``current`` that it lacks or holds in an older
    version. A stored row without a load time came from an intake file and stays,
    but every claim in ``current`` has its label from there."""
    known = stored.select("claim_id", F.col("loaded_at").alias("_stored_at"), F.lit(True).alias("_known"))
    newer = (current.join(known, "claim_id", "left").filter("_known is null or loaded_at > _stored_at")
             .select(*CLAIMS_MASTER_COLUMNS))
    labels = current.select("claim_id", F.col("is_fraud").alias("_label"), F.lit(True).alias("_labelled"))
    kept = stored.join(newer.select("claim_id"), "claim_id", "left_anti").join(labels, "claim_id", "left")
    kept = kept.withColumn("is_fraud", F.when(F.col("_labelled"), F.col("_label")).otherwise(F.col("is_fraud")))
    return kept.select(*CLAIMS_MASTER_COLUMNS).unionByName(newer)


def merge_claim_intake(spark: SparkSession, path: str) -> DataFrame:
    """Merge validated intake rows into the stored claims table and return its new
    version. The table starts as the current claims; each later merge builds on
    what the last one left, so claims of earlier deliveries stay. Merging the same
    intake again stores identical rows. Intake rows come from the table the ingest
    job writes (it runs first)."""
    valid = ingest_claims_csv(spark, path)
    current = reports.dedupe_claims(spark, path)
    base = f"{job_dir(spark, 'merge_claim_intake', path)}/current_claims"
    last = snapshots.latest_version(spark, base)
    if last:
        current = with_newer_claims(snapshots.read_version(spark, base, CLAIMS_MASTER, last), current)
    version = (last or 0) + 1
    snapshots.write_version(merge_intake(current, valid), base, version)
    return snapshots.read_version(spark, base, CLAIMS_MASTER, version)
