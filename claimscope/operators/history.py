"""Claim versions over time, and what the past development of payouts says about
claims that are still open."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.sources.schemas import CLAIMS_MASTER, CLAIMS_MASTER_COLUMNS

CLAIM_HISTORY = T.StructType([
    *CLAIMS_MASTER.fields,
    T.StructField("version", T.IntegerType(), True),
    T.StructField("valid_to", T.TimestampNTZType(), True),
    T.StructField("is_current", T.BooleanType(), True),
])


def claim_history(cl: DataFrame) -> DataFrame:
    """``cl``, with each claim's versions numbered by ``loaded_at`` and the time that
    they were valid: from ``loaded_at``, included, to ``valid_to``, excluded; the
    current version has none. Exact repeats collapse into one row.

    All steps need the rows of one claim in order, so there is one shuffle."""
    of_claim = Window.partitionBy("claim_id").orderBy("loaded_at")
    repeat = (F.row_number().over(of_claim) > 1) & F.lag("loaded_at").over(of_claim).eqNullSafe(F.col("loaded_at"))
    once = cl.withColumn("_repeat", repeat).filter("not _repeat").drop("_repeat")
    return once.withColumns({
        "version": F.row_number().over(of_claim),
        "valid_to": F.lead("loaded_at").over(of_claim),
        "is_current": F.lead(F.lit(1)).over(of_claim).isNull(),
    })


def extended_history(stored: DataFrame, cl: DataFrame) -> DataFrame | None:
    """The ``stored`` history with the versions of ``cl`` that it lacks, in whatever
    order they arrive; None if it has them all. Only claims with a new version are
    numbered again."""
    key = ["claim_id", "loaded_at"]
    new = cl.join(stored.select(*key), key, "left_anti").select(*CLAIMS_MASTER_COLUMNS)
    if new.isEmpty():
        return None
    touched = new.select("claim_id").distinct()
    again = stored.join(touched, "claim_id", "left_semi").select(*CLAIMS_MASTER_COLUMNS).unionByName(new)
    return stored.join(touched, "claim_id", "left_anti").unionByName(claim_history(again))


def _quarter(day: Column) -> Column:
    """Calendar quarters since year 0."""
    return F.year(day) * 4 + F.quarter(day) - 1


def development_triangle(cl: DataFrame, as_of: str) -> DataFrame:
    """(accident_quarter, age, cents): what the claims of a quarter had been paid
    ``age`` quarters later, by the versions loaded until then. Only claims dated and
    versions loaded up to ``as_of`` count, and of those only approved ones pay.

    A version adds its payout at the age it was loaded and takes it back at the age
    it was replaced, so versions add up to one row per quarter and age before any is
    repeated for later ages."""
    last = F.lit(as_of).cast("date")
    known = claim_history(cl.select("claim_id", "claim_date", "claim_status", "payout_amount", "loaded_at")
                          .filter(F.col("loaded_at") < F.date_add(last, 1)))
    quarter = _quarter(F.col("claim_date"))
    cents = F.when(F.col("claim_status") == "Approved", F.rint(F.col("payout_amount") * 100).cast("bigint"))
    changes = known.filter(F.col("claim_date") <= last).select(
        quarter.alias("quarter"), F.coalesce(cents, F.lit(0)).alias("cents"),
        F.greatest(_quarter(F.col("loaded_at")) - quarter, F.lit(0)).alias("begin"),
        F.when(F.col("valid_to").isNotNull(), F.greatest(_quarter(F.col("valid_to")) - quarter, F.lit(0))).alias("end"))
    changes = changes.select("quarter", F.explode(F.array(
        F.struct(F.col("begin").alias("age"), "cents"), F.struct(F.col("end").alias("age"), (-F.col("cents")).alias("cents")))).alias("x"))
    changes = changes.select("quarter", "x.*").filter("age is not null").groupBy("quarter", "age").agg(F.sum("cents").alias("cents"))
    # From here on there is at most one row for each quarter and age.
    ages = changes.select("quarter").distinct().select(
        "quarter", F.explode(F.sequence(F.lit(0), _quarter(last) - F.col("quarter"))).alias("age"))
    so_far = Window.partitionBy("quarter").orderBy("age")
    name = F.concat(F.floor(F.col("quarter") / 4), F.lit("Q"), F.col("quarter") % 4 + 1)
    return ages.join(changes, ["quarter", "age"], "left").select(
        name.alias("accident_quarter"), "age", F.coalesce(F.sum("cents").over(so_far), F.lit(0)).alias("cents"))


def estimate_reserves(triangle: DataFrame) -> DataFrame:
    """Chain ladder: each quarter's latest payouts times the growth that earlier
    quarters showed from each age to the next. The reserve is what is still to come,
    negative where payouts shrink."""
    by_age = Window.partitionBy("accident_quarter").orderBy("age")
    steps = triangle.withColumn("later", F.lead("cents").over(by_age))
    growth = steps.filter("later is not null").groupBy("age").agg(
        F.coalesce(F.try_divide(F.sum("later"), F.sum("cents")), F.lit(1.0)).alias("factor"))
    factors = growth.agg(F.sort_array(F.collect_list(F.struct("age", "factor")))).scalar()
    latest = steps.filter("later is null").withColumn("factors", factors)
    ahead = F.aggregate(F.filter("factors", lambda x: x["age"] >= F.col("age")), F.lit(1.0), lambda product, x: product * x["factor"])
    paid = F.col("cents") / 100
    return latest.select(
        "accident_quarter", "age", paid.alias("paid"), F.round(paid * ahead, 2).alias("ultimate"),
        F.round(paid * ahead - paid, 2).alias("reserve")).orderBy("accident_quarter")
