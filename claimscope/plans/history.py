"""Jobs over all delivered versions of the claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimscope.operators import history
from claimscope.session import job_dir
from claimscope.sources import sinks, snapshots, tables


def claim_history(spark: SparkSession, path: str) -> DataFrame:
    """Every delivered version of each claim with the time it was valid. The history is
    a stored table: a call adds the versions that it lacks, and stores nothing if
    there are none."""
    table = f"{job_dir(spark, 'claim_history', path)}/history"
    last = snapshots.latest_version(spark, table)
    delivered = tables.claims(spark, path)
    if last is None:
        found = history.claim_history(delivered)
    else:
        found = history.extended_history(snapshots.read_version(spark, table, history.CLAIM_HISTORY, last), delivered)
    if found is not None:
        last = (last or 0) + 1
        snapshots.write_version(found, table, last)
    return snapshots.read_version(spark, table, history.CLAIM_HISTORY, last)


def estimate_reserves(spark: SparkSession, path: str, as_of: str = "2025-06-30") -> DataFrame:
    """What claims of each accident quarter will still cost, seen from the end of
    ``as_of``, a quarter's last day. Writes the development triangle as a table."""
    table = f"{job_dir(spark, 'estimate_reserves', path)}/triangle/as_of={as_of}"
    sinks.write_parquet(history.development_triangle(tables.claims(spark, path), as_of), table)
    return history.estimate_reserves(spark.read.parquet(table))
