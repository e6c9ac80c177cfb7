"""Token counts of the documents in flat token files without an index.

A token file is a plain run of little-endian ids; an end id follows each document.
The files are cut into blocks that tasks read by offset and search for end ids with
vector operations. A prefix scan over the blocks' counts and last ends then tells
each block where its first document began and how many came before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimscope.session import settled

BLOCK_BYTES = 1 << 24


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store of a path or URI as tasks open it, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^(\w+):/(?=[^/])", r"\1:///", path))


def count_tokens(spark: SparkSession, folder: str, end_id: int, id_bytes: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """A row for each document of the token files in ``folder``: path, document
    (its number in the file, from 0), start (ids before it), n_tokens (without the
    end id) and complete: false for ids after the last end id. Files without ids
    have no rows; two end ids in a row hold an empty document. The folder must be
    in a store that the tasks can open (local or shared disk, HDFS, S3, GCS).
    """
    block = max(block_bytes // id_bytes, 1)
    files = (spark.read.format("binaryFile").load(folder).select("path", F.floor(F.col("length") / id_bytes).alias("total"))
             .filter("total > 0"))
    blocks = files.select("path", "total", F.explode(F.expr(f"sequence(0L, total - 1, {block}L)")).alias("at"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, total, at in zip(*(c.to_pylist() for c in batch.columns)):
                store, inner = file_system(path)
                with store.open_input_file(inner) as file:
                    data = file.read_at(min(block, total - at) * id_bytes, at * id_bytes)
                ends = at + np.flatnonzero(np.frombuffer(data, f"<u{id_bytes}") == end_id)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([total], pa.int64()), pa.array([at], pa.int64()), pa.array([ends], pa.list_(pa.int64()))],
                    names=["path", "total", "at", "ends"])

    spread = blocks.repartition("path", "at")
    found = settled(spread.mapInArrow(search, "path string, total bigint, at bigint, ends array<bigint>"))
    earlier = Window.partitionBy("path").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    sums = found.select("path", "at", F.size("ends").alias("n"), F.array_max("ends").alias("last"))
    scan = sums.select("path", "at", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("number"),
                       (F.coalesce(F.max("last").over(earlier), F.lit(-1)) + 1).alias("begin"))
    # The last block also closes what follows the last end id.
    open_end = (F.col("at") + block >= F.col("total")) & (
        F.coalesce(F.array_max("ends"), F.col("begin") - 1) < F.col("total") - 1)
    ends = F.when(open_end, F.concat("ends", F.array("total"))).otherwise(F.col("ends"))
    rows = found.join(scan, ["path", "at"]).withColumn("ends", ends)
    starts = F.transform("ends", lambda end, k: F.struct(
        F.when(k == 0, F.col("begin")).otherwise(F.get("ends", k - 1) + 1).alias("start"), end.alias("end")))
    each = rows.select("path", "total", "number", F.posexplode(starts).alias("k", "x"))
    return each.select("path", (F.col("number") + F.col("k")).alias("document"), "x.start",
                       (F.col("x.end") - F.col("x.start")).alias("n_tokens"), (F.col("x.end") < F.col("total")).alias("complete"))
