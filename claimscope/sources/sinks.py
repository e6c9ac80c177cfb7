"""Writers: published tables, dated exports and complete-set markers.

Paths are checked through the Hadoop FileSystem of the session, so the same
code works on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from claimscope.session import work_dir

COMPLETE_MARKER = "_COMPLETE"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a set of outputs under ``folder`` was finished by ``mark_complete``."""
    return path_exists(spark, f"{folder}/{COMPLETE_MARKER}/_SUCCESS")


def mark_complete(spark: SparkSession, folder: str, note: str = "") -> None:
    """Record that every output under ``folder`` has been written. Written last,
    so a stopped run leaves no marker and its partial outputs are rewritten."""
    spark.createDataFrame([(note or dt.datetime.now(dt.UTC).isoformat(),)], "note string").coalesce(1).write.mode(
        "overwrite"
    ).text(f"{folder}/{COMPLETE_MARKER}")


def completion_note(spark: SparkSession, folder: str) -> str:
    """The note that ``mark_complete`` left with a finished set of outputs."""
    return spark.read.text(f"{folder}/{COMPLETE_MARKER}").first()[0]


def new_run_folder(base: str) -> str:
    """A fresh folder for one run of a job under ``base``: ``run=<millis>``."""
    return f"{base.rstrip('/')}/run={int(time.time() * 1000)}"


def latest_complete_run(spark: SparkSession, base: str) -> str | None:
    """The newest run folder under ``base`` whose outputs are complete, if any.

    Runs never overwrite each other, so a run stopped part-way only leaves an
    unmarked folder behind and readers keep using the last complete run.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(base)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    runs = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("run=") and name[4:].isdigit():
            folder = f"{base.rstrip('/')}/{name}"
            if is_complete(spark, folder):
                runs.append((int(name[4:]), folder))
    return max(runs)[1] if runs else None


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with UTF-8 CSV files carrying a header row. Values are
    written exactly: Spark's CSV writer trims blanks by default, which would
    turn a stored ' Denied' into 'Denied'."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def publish_tables(tables: dict[str, DataFrame], folder: str, fmt: str = "csv") -> None:
    """Overwrite each table under ``folder/<name>``; the fraud label is dropped
    from every table before it is written."""
    for name, df in tables.items():
        out = df.drop("is_fraud")
        path = f"{folder}/{name}"
        if fmt == "csv":
            write_csv(out, path)
        else:
            out.write.mode("overwrite").format(fmt).save(path)


# Writing the reporting tables is publishing them: the label never leaves.
write_tables = publish_tables


def export_name(as_of: str | dt.date) -> str:
    """Folder name of a claim export dated ``as_of``: claims_export_YYYYMMDD."""
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    return f"claims_export_{day:%Y%m%d}"


def export_selection(sel: DataFrame, folder: str, as_of: str | dt.date) -> str:
    """Write a claim selection, all columns, as UTF-8 CSV with a header under
    ``folder/claims_export_YYYYMMDD``, replacing an export of the same name."""
    path = f"{folder.rstrip('/')}/{export_name(as_of)}"
    write_csv(sel, path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Cut a reused intermediate's lineage: a reliable checkpoint in the
    session's checkpoint folder when one is set, else a persisted copy."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to the shared working folder, for steps that
    each read only some of its columns; ``materialize`` keeps whole rows."""
    path = f"{work_dir(df.sparkSession)}/claimscope/stored/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Materialize ``df`` with at least one partition per core of the cluster.

    Adaptive execution merges small shuffle outputs into few partitions, which
    suits a single pass but leaves cores idle in iterative work (model fitting,
    Python scoring) that reads the same rows many times. Without ``partitions``
    they are only ever added, so large inputs keep their own layout; with it,
    there are that many, rounded up to the same number for each core.
    """
    df = materialize(df)
    found, cores = df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    wanted = max(cores, found) if partitions is None else cores * max(1, -(-partitions // cores))
    return df if found == wanted else materialize(df.repartition(wanted))
