"""Session settings and the shared working folder.

``build_session`` returns a session tuned for the jobs in this package: adaptive
query execution with skew-join splitting (one fleet customer or adjuster can hold
a large share of all claims), Arrow transfer for the few Python steps, UTC
session time and no web UI.

Jobs that write tables (intake, merges, scoring outputs, stream state) put them
under the folder named by ``spark.checkpoint.dir``; on a cluster that is shared
storage that survives the loss of any executor.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession

from claimscope import __version__

SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app: str = "claimscope", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the package's settings applied."""
    builder = SparkSession.builder.appName(app).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in SCALE_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints: ``spark.checkpoint.dir``.

    A cluster session without that setting is an error, since executors could
    not read each other's files. A local session, where every task shares one
    machine, gets a new temporary folder instead.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if not (context.master == "local" or context.master.startswith("local[")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="claimscope-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(path)
    return path.rstrip("/")


def settled(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and kept in the shared checkpoint folder, so that
    later steps neither compute it again nor depend on any executor."""
    work_dir(frame.sparkSession)
    return frame.checkpoint()


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Output folder of ``job`` for the input folder ``source``.

    Keyed by a digest of the source path and the library version, so that
    runs over different inputs, or by another version of these jobs, never
    reuse each other's outputs.
    """
    key = f"{__version__}:{source.rstrip('/')}"
    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:12]
    return f"{work_dir(spark)}/claimscope/{job}/{digest}"
