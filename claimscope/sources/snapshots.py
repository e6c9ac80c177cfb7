"""Versioned snapshot tables.

A table is a folder of versions ``v=<n>``; a version counts once Spark has
committed it (its ``_SUCCESS`` marker exists), and readers take the highest
committed version. Writers never overwrite the version they read, so a stopped
write leaves the previous version intact, and rewriting the same version
number is idempotent, which is what stream micro-batch replays rely on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_versions(spark: SparkSession, base: str) -> list[int]:
    """Committed version numbers under ``base``, ascending."""
    p, fs = _fs(spark, base)
    if not fs.exists(p):
        return []
    versions = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            try:
                n = int(name[2:])
            except ValueError:
                continue
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                versions.append(n)
    return sorted(versions)


def latest_version(spark: SparkSession, base: str, below: int | None = None) -> int | None:
    """Highest committed version, optionally only those below ``below``."""
    versions = [v for v in committed_versions(spark, base) if below is None or v < below]
    return versions[-1] if versions else None


def version_path(base: str, version: int) -> str:
    return f"{base.rstrip('/')}/v={version}"


def write_version(df: DataFrame, base: str, version: int) -> str:
    """Write ``df`` as version ``version`` of the table (replacing an
    uncommitted or earlier attempt at the same version)."""
    path = version_path(base, version)
    df.write.mode("overwrite").parquet(path)
    return path


def read_version(spark: SparkSession, base: str, schema: T.StructType, version: int | None) -> DataFrame:
    """A version of the table, or an empty frame of ``schema`` when there is none."""
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(base, version))


def read_latest(spark: SparkSession, base: str, schema: T.StructType) -> DataFrame:
    return read_version(spark, base, schema, latest_version(spark, base))
