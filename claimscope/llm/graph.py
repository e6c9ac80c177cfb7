"""Connected components of a large graph of links between integer ids."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.session import work_dir


def stored(frame: DataFrame) -> DataFrame:
    """``frame`` written as a table under the shared checkpoint folder and read
    again. Unlike a checkpoint, the table doesn't hand on what the planner inferred
    about its columns, which over many steps with renamed ids outgrows the data."""
    path = f"{work_dir(frame.sparkSession)}/steps/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _oriented(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger end to its smaller; loops dropped."""
    return (edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .distinct())


def _flattened(parents: DataFrame) -> DataFrame:
    """Follow (node, root) pointers to their ends, doubling the reach each time."""
    parents = stored(parents)
    while True:
        above = parents.select(F.col("node").alias("root"), F.col("root").alias("_next"))
        step = stored(parents.join(above, "root", "left")
                       .select("node", F.coalesce("_next", "root").alias("root"),
                               F.col("_next").isNotNull().alias("_moved")))
        parents = step.drop("_moved")
        if step.filter("_moved").isEmpty():
            return parents


def relabelled(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the ids in ``column`` by their component; ids without a label stay."""
    found = labels.select(F.col("node").alias(column), F.col("root").alias("_root"))
    return rows.join(found, column, "left").withColumn(column, F.coalesce("_root", column)).drop("_root")


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b) that isn't the smallest
    of its component; ``root`` is that smallest node.

    Every round hangs each node below its smallest neighbour, follows those
    pointers to their ends and contracts the edges to what still joins different
    trees, so the number of rounds grows with the logarithm of the number of
    nodes. Each state is a table in the checkpoint folder. Only emptiness tests
    reach the driver.
    """
    edges = stored(_oriented(edges))
    labels = None
    while True:
        roots = _flattened(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")))
        labels = roots if labels is None else stored(relabelled(labels, "root", roots).unionByName(roots))
        if roots.isEmpty():
            return labels
        edges = stored(_oriented(relabelled(relabelled(edges, "a", roots), "b", roots)))
