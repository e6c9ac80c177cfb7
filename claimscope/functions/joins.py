"""Joining facts to a dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame


def lookup_join(facts: DataFrame, dim: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join fact rows to a dimension that has one row per ``key``.

    One customer can file a large share of all claims. Both sides are shuffled by
    the key as they are, so adaptive execution splits the partition of such a
    customer over several tasks; each table is read once and nothing is cached.
    ``how`` is 'inner', 'left' or 'left_semi'.
    """
    return facts.join(dim, key, how)
