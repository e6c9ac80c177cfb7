"""The daily refresh: new intake files into the stored claims, scores for new
claims, and the dashboard document.

Each run that finds new files writes a folder of its own, marked complete last:

    claims/       the stored claims after the run
    scores/       scores of claims that the delivered scores lack
    quarantine/   invalid lines of the run's files, with the reason
    dashboard/    the dashboard document
    files/        a row for every file merged so far

The next run builds on the newest complete folder. One that was stopped leaves no
mark, so its files are merged again from where they were, and none is merged twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimscope.operators.prepare import dedupe_claims
from claimscope.plans import publish, scoring
from claimscope.plans.intake import merge_intake
from claimscope.session import job_dir
from claimscope.sources import intake, sinks, tables
from claimscope.sources.schemas import CLAIM_SCORES, CLAIMS_MASTER

FILES = ("file_name string, valid_lines bigint, quarantined_lines bigint, claims_added bigint, "
         "claims_replaced bigint, claims_total bigint")


def file_log(files: DataFrame, parsed: DataFrame, stored: DataFrame) -> DataFrame:
    """A row for each of ``files``, as if merged into ``stored`` one after another by
    name: a claim is added by the first file that has it, unless it was stored, and
    replaced by all others."""
    lines = parsed.groupBy("file_name").agg(
        F.count_if(F.col("reason").isNull()).alias("valid_lines"), F.count_if(F.col("reason").isNotNull()).alias("quarantined_lines"))
    sent = parsed.filter("reason is null").select("claim_id", "file_name").distinct()
    known = stored.select("claim_id", F.lit(True).alias("known"))
    earlier = F.row_number().over(Window.partitionBy("claim_id").orderBy("file_name")) > 1
    merged = sent.join(known, "claim_id", "left").withColumn("replaced", F.col("known").isNotNull() | earlier)
    merged = merged.groupBy("file_name").agg(F.count_if(~F.col("replaced")).alias("claims_added"), F.count_if("replaced").alias("claims_replaced"))
    rows = files.join(lines, "file_name", "left").join(merged, "file_name", "left").na.fill(0)
    # One row a file.
    total = stored.count() + F.sum("claims_added").over(Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("claims_total", total)


def refresh_claims(spark: SparkSession, path: str) -> DataFrame:
    """Merge the intake files that no earlier run has merged, in the order of their
    names; returns the log of all files. Without new files nothing is written."""
    base = job_dir(spark, "refresh_claims", path)
    last = sinks.latest_complete_run(spark, base)
    lines = tables.claims_csv(spark, path)
    if last:
        done = spark.read.schema(FILES).parquet(f"{last}/files")
        lines = lines.join(done.select("file_name"), "file_name", "left_anti")
        if lines.isEmpty():
            return done
        stored = spark.read.schema(CLAIMS_MASTER).parquet(f"{last}/claims")
        added = spark.read.schema(CLAIM_SCORES).parquet(f"{last}/scores")
    else:
        done, added = spark.createDataFrame([], FILES), spark.createDataFrame([], CLAIM_SCORES)
        stored = sinks.materialize(dedupe_claims(tables.claims(spark, path)))
    out = sinks.new_run_folder(base)
    parsed = sinks.materialize(intake.parse_lines(lines))
    sinks.write_parquet(intake.quarantine(parsed), f"{out}/quarantine")
    sinks.write_parquet(merge_intake(stored, intake.valid_claims(parsed)), f"{out}/claims")
    current = spark.read.schema(CLAIMS_MASTER).parquet(f"{out}/claims")
    new = scoring.scores_of_new_claims(spark, path, current, tables.claim_scores(spark, path).unionByName(added))
    sinks.write_parquet(added if new is None else added.unionByName(new), f"{out}/scores")
    scores = tables.claim_scores(spark, path).unionByName(spark.read.schema(CLAIM_SCORES).parquet(f"{out}/scores"))
    publish.write_document(spark, current, scores, tables.policyholders(spark, path), publish.stored_importance(spark, path), out)
    log = file_log(lines.select("file_name").distinct(), parsed, stored).select(*done.columns)
    sinks.write_parquet(done.unionByName(log), f"{out}/files")
    sinks.mark_complete(spark, out)
    return spark.read.schema(FILES).parquet(f"{out}/files")
