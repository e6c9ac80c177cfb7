"""Parser and validator of the claim intake files.

Intake files arrive as text lines (file_name, line_no, line). Line 1 of each
file is the header with the 21 claim columns. Each later line is split on
commas outside double quotes, quotes are removed, fields are trimmed and an
empty field is NULL. A line is valid when it has exactly 21 fields, a claim
id, a real yyyy-MM-dd claim date, a policy type of exactly Auto or Home,
plain decimal numbers (or nothing) in every numeric column and a claim amount
that is not negative. Valid lines become typed claim rows; every other
non-empty line is quarantined with the reason it failed.

All of it is built-in string and regex expressions, evaluated per line inside
whole-stage code generation; no line is handled in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.sources.schemas import CLAIM_FIELDS

# A comma and the field after it, read from left to right: quoted parts may hold
# commas, and a quote that is never closed reaches to the end of the line.
FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
POLICY_TYPES = ["Auto", "Home"]

QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]


def _clean(field: Column) -> Column:
    cleaned = F.regexp_replace(F.regexp_replace(field, '"', ""), r"^[ \t]+|[ \t]+\z", "")
    return F.when(cleaned != "", cleaned)


def _typed(dtype: T.DataType, text: Column) -> Column:
    if isinstance(dtype, T.IntegerType):
        return text.try_cast("int")
    if isinstance(dtype, T.DoubleType):
        return text.try_cast("double")
    if isinstance(dtype, T.DateType):
        return F.try_to_date(text, "yyyy-MM-dd")
    return text


def _acceptable(dtype: T.DataType, text: Column, value: Column) -> Column:
    """Whether a field's text is acceptable for its column: NULL or a plain
    number for numeric columns, a real yyyy-MM-dd date for the claim date."""
    if isinstance(dtype, T.IntegerType):
        return text.isNull() | (text.rlike(INTEGER_TEXT) & value.isNotNull())
    if isinstance(dtype, T.DoubleType):
        return text.isNull() | (text.rlike(DECIMAL_TEXT) & value.isNotNull())
    return text.isNotNull() & text.rlike(DATE_TEXT) & value.isNotNull()


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every non-header, non-empty line with its typed fields and the first
    failed check as ``reason`` (NULL when the line is valid).

    Built as a few narrow projections that refer to earlier columns by name,
    so every expression stays small.
    """
    line = F.regexp_replace(F.col("line"), r"\r\z", "")
    body = lines.filter(F.col("line_no") > 1).withColumn("_text", line).filter(F.col("_text") != "")
    body = body.withColumn("_fields", F.transform(F.regexp_extract_all(F.concat(F.lit(","), "_text"), F.lit(FIELD), 1), _clean))
    texts = body.select(
        "file_name", "line_no", "line", F.size("_fields").alias("_n"),
        *[F.get(F.col("_fields"), i).alias(f"_t_{n}") for i, (n, _) in enumerate(CLAIM_FIELDS)],
    )
    typed = texts.select("*", *[_typed(t, F.col(f"_t_{n}")).cast(t).alias(n) for n, t in CLAIM_FIELDS])
    checked_fields = [(n, t) for n, t in CLAIM_FIELDS if not isinstance(t, T.StringType)]
    checked = typed.select(
        "*", *[_acceptable(t, F.col(f"_t_{n}"), F.col(n)).alias(f"_ok_{n}") for n, t in checked_fields]
    )
    reason = (
        F.when(F.col("_n") != len(CLAIM_FIELDS), F.concat(F.lit("expected 21 fields, got "), F.col("_n").cast("string")))
        .when(F.col("_t_claim_id").isNull(), F.lit("missing claim_id"))
        .when(~F.coalesce(F.col("_t_policy_type").isin(POLICY_TYPES), F.lit(False)), F.lit("bad policy_type"))
    )
    for n, _ in checked_fields:
        reason = reason.when(~F.col(f"_ok_{n}"), F.lit(f"bad {n}"))
    reason = reason.when(F.coalesce(F.col("claim_amount") < 0, F.lit(False)), F.lit("negative claim_amount"))
    return checked.select("file_name", "line_no", "line", *[n for n, _ in CLAIM_FIELDS], reason.alias("reason"))


def valid_claims(parsed: DataFrame) -> DataFrame:
    """Typed claim rows of the valid lines, with file_name and line_no."""
    return parsed.filter(F.col("reason").isNull()).select(*[n for n, _ in CLAIM_FIELDS], "file_name", "line_no")


def quarantine(parsed: DataFrame) -> DataFrame:
    """Invalid lines with file_name, line_no, their text and the reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
