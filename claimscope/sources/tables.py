"""Readers for the warehouse tables.

A table folder holds one dataset per table, named ``<table>.<fmt>`` (a file or a
directory of part files). Every reader applies the declared schema, so column
pruning and filter pushdown reach the scan and no schema inference runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.sources.schemas import TABLE_SCHEMAS


def table_path(base: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` under the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.{fmt}"


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headered CSV files and type their columns by header name.

    Columns are matched by name, not position, so files that leave a column
    out (published claims carry no fraud label) still line up; a missing
    column reads as NULL.
    """
    raw = spark.read.option("header", True).option("encoding", "UTF-8").csv(path)
    present = set(raw.columns)
    return raw.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema (Parquet, or headered CSV)."""
    schema = TABLE_SCHEMAS[name]
    path = table_path(base, name, fmt)
    if fmt == "csv":
        return read_csv_table(spark, path, schema)
    return spark.read.schema(schema).format(fmt).load(path)


def read_tables(spark: SparkSession, base: str, fmt: str = "parquet",
                names: tuple[str, ...] = ("claims_master", "policyholders", "claim_scores")) -> dict[str, DataFrame]:
    """Read several tables and register each as a temporary view of its own name."""
    frames = {}
    for name in names:
        df = read_table(spark, base, name, fmt)
        df.createOrReplaceTempView(name)
        frames[name] = df
    return frames


def file_state(table: DataFrame) -> str:
    """A digest of the files behind ``table``: their paths, sizes and change times.
    It changes whenever a file is added, removed or replaced. No column is read."""
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = table.select(file.alias("file")).distinct()
    count, total = files.agg(F.count("file"), F.sum(F.col("file").cast("decimal(38,0)"))).first()
    return f"{count} files, {total}"


def claims(spark: SparkSession, base: str) -> DataFrame:
    """Claim rows as delivered: repeats and re-sent versions included."""
    return read_table(spark, base, "claims_master")


def policyholders(spark: SparkSession, base: str) -> DataFrame:
    """Customer master, one row per customer."""
    return read_table(spark, base, "policyholders")


def claim_scores(spark: SparkSession, base: str) -> DataFrame:
    """Stored output of earlier scoring runs, one row per scored claim."""
    return read_table(spark, base, "claim_scores")


def claims_csv(spark: SparkSession, base: str) -> DataFrame:
    """Raw intake files, one row per text line."""
    return read_table(spark, base, "claims_csv")


def policy_terms(spark: SparkSession, base: str) -> DataFrame:
    """Deductible schedule and amount caps per policy type and tier."""
    return read_table(spark, base, "policy_terms")
