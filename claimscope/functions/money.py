"""Exact sums and averages of money and one-decimal scores.

Summing doubles gives results that depend on the order rows arrive in, so two
runs over the same data can differ in the last bits. Amounts carry two decimal
places; summing them as whole cents in a 64-bit integer is exact, independent of
partitioning, and as fast as a double sum.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _units(col: Column | str, places: int) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.rint(c * F.lit(float(10 ** places))).cast("bigint")


def exact_sum(col: Column | str, places: int = 2) -> Column:
    """Sum of values with ``places`` decimals; NULL when there are none."""
    return (F.sum(_units(col, places)) / F.lit(float(10 ** places))).cast("double")


def exact_sum_or_zero(col: Column | str, places: int = 2) -> Column:
    """As ``exact_sum`` but 0 when there is nothing to add."""
    return F.coalesce(exact_sum(col, places), F.lit(0.0))


def exact_avg(col: Column | str, places: int = 2) -> Column:
    """Average of the non-null values; NULL when there are none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_divide(exact_sum(c, places), F.count(c).cast("double"))


def sum_when(cond: Column, col: Column | str, places: int = 2) -> Column:
    """Exact sum of ``col`` over rows where ``cond`` holds, 0 when none."""
    c = F.col(col) if isinstance(col, str) else col
    return exact_sum_or_zero(F.when(cond, c), places)


def pct(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator as a double; NULL on a zero denominator."""
    return F.try_divide(numerator.cast("double") * F.lit(100.0), denominator.cast("double"))
