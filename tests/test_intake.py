"""Intake validation against a direct Python reading of the same lines, and the merge."""

import csv
import datetime as dt
import re

from claimscope.plans import intake as intake_job
from claimscope.sources import intake, sinks
from claimscope.sources.schemas import CLAIM_FIELDS
from tests.rows import claims

HEADER = ",".join(n for n, _ in CLAIM_FIELDS)
GOOD = "CLM0000000101,CUS0000000001,Auto,Collision,2025-05-20,1243.74,500,743.74,Approved,11,ADJ001,AB,1,1.1971,0,3,93,1,1,0,3667"

# Made-up intake lines, including every kind of damage the files are known to carry.
LINES = [
    "﻿" + HEADER,
    GOOD,
    GOOD,
    GOOD.replace("CLM0000000101", "CLM0000000102").replace("Collision", '"Water Damage"').replace("Auto", "Home"),
    GOOD.replace("CLM0000000101", "CLM0000000103") + "\r",
    "",
    "\r",
    ",".join(GOOD.split(",")[:18]),
    GOOD + ",extra",
    GOOD.replace("2025-05-20", "yesterday"),
    GOOD.replace("2025-05-20", "2025-02-30"),
    GOOD.replace("1243.74", '"1,243.74"'),
    GOOD.replace("1243.74", "$1243.74"),
    GOOD.replace("1243.74", "-5.00"),
    GOOD.replace("CLM0000000101", ""),
    GOOD.replace("Auto", " auto "),
    GOOD.replace("CLM0000000101", "CLM0000000104").replace("Auto", " Auto "),
    GOOD.replace("CLM0000000101", "CLM0000000105").replace(",11,", ",11.5,"),
    GOOD.replace("CLM0000000101", "CLM0000000106").replace(",1243.74,", ",,").replace(",743.74,", ",,"),
    GOOD.replace("CLM0000000101", "CLM0000000107").replace(",3667", ",99999999999"),
]

INT_RE = re.compile(r"^[+-]?[0-9]+$")
DEC_RE = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def python_reading(lines):
    """Direct reading: (valid claim ids with line numbers, quarantined line numbers)."""
    valid, bad = [], []
    for no, line in enumerate(lines, start=1):
        if no == 1:
            continue
        text = line[:-1] if line.endswith("\r") else line
        if text == "":
            continue
        fields = [f.replace('"', "").strip(" \t") or None for f in next(csv.reader([text]))]
        ok = len(fields) == 21 and fields[0] is not None and fields[2] in ("Auto", "Home")
        if ok:
            row = dict(zip([n for n, _ in CLAIM_FIELDS], fields))
            try:
                dt.date.fromisoformat(row["claim_date"]) if re.match(r"^\d{4}-\d{2}-\d{2}$", row["claim_date"] or "") else 1 / 0
            except (ValueError, ZeroDivisionError):
                ok = False
            for name, dtype in CLAIM_FIELDS:
                v = row[name]
                if v is None or dtype.simpleString() in ("string", "date"):
                    continue
                if dtype.simpleString() == "int":
                    ok = ok and bool(INT_RE.match(v)) and -(2**31) <= int(v) < 2**31
                else:
                    ok = ok and bool(DEC_RE.match(v))
            if ok and row["claim_amount"] is not None and float(row["claim_amount"]) < 0:
                ok = False
        (valid if ok else bad).append(no)
    return valid, bad


def _lines_frame(spark, lines, name="intake/a.csv"):
    return spark.createDataFrame([(name, i, line) for i, line in enumerate(lines, start=1)],
                                 "file_name string, line_no bigint, line string")


def test_validation_matches_direct_reading(spark):
    parsed = intake.parse_lines(_lines_frame(spark, LINES))
    valid = sorted(r.line_no for r in intake.valid_claims(parsed).collect())
    bad = sorted(r.line_no for r in intake.quarantine(parsed).collect())
    want_valid, want_bad = python_reading(LINES)
    assert valid == want_valid
    assert bad == want_bad
    assert not set(valid) & set(bad)
    rows = {r.line_no: r for r in intake.valid_claims(parsed).collect()}
    assert rows[4].claim_type == "Water Damage"
    assert rows[5].policy_age_days == 3667
    assert rows[17].policy_type == "Auto"
    assert rows[19].claim_amount is None
    assert rows[2].claim_date == dt.date(2025, 5, 20)


def test_merge_prefers_latest_intake_and_keeps_label(spark):
    current = claims(
        spark,
        {"claim_id": "CLM1", "claim_status": "Under Review", "is_fraud": True, "loaded_at": dt.datetime(2024, 1, 1)},
        {"claim_id": "CLM2", "claim_status": "Approved", "is_fraud": False, "loaded_at": dt.datetime(2024, 1, 2)},
    )
    lines_a = [HEADER, GOOD.replace("CLM0000000101", "CLM1").replace("Approved", "Denied")]
    lines_b = [HEADER, GOOD.replace("CLM0000000101", "CLM1").replace("Approved", "Closed"),
               GOOD.replace("CLM0000000101", "CLM3")]
    lines = _lines_frame(spark, lines_a, "intake/a.csv").unionByName(_lines_frame(spark, lines_b, "intake/b.csv"))
    # The merge job reads the ingest job's written table; materialize the parse the same way.
    valid = intake.valid_claims(sinks.materialize(intake.parse_lines(lines)))
    merged = {r.claim_id: r for r in intake_job.merge_intake(current, valid).collect()}
    assert set(merged) == {"CLM1", "CLM2", "CLM3"}
    assert merged["CLM1"].claim_status == "Closed"
    assert merged["CLM1"].is_fraud is True and merged["CLM1"].loaded_at is None
    assert merged["CLM2"].loaded_at == dt.datetime(2024, 1, 2)
    assert merged["CLM3"].is_fraud is None


def test_fields_are_read_from_left_to_right(spark):
    lines = [HEADER, GOOD + "\r\r", GOOD.replace("Collision", '"Collision'), '"a,b",c' + "," * 19]
    frame = spark.createDataFrame([("made-up.csv", n, line) for n, line in enumerate(lines, start=1)],
                                  "file_name string, line_no int, line string")
    reasons = {r.line_no: r.reason for r in intake.parse_lines(frame).collect()}
    assert reasons[3] == "expected 21 fields, got 4"
    assert reasons[4] == "bad policy_type"
    assert reasons[2] is not None


def test_a_second_delivery_builds_on_the_first(spark, scratch):
    def deliver(*lines):
        rows = [("made-up.csv", n, line) for n, line in enumerate([HEADER, *lines], start=1)]
        spark.createDataFrame(rows, "file_name string, line_no int, line string").write.mode("overwrite").parquet(
            f"{scratch}/claims_csv.parquet")
        return {r.claim_id: r.claim_status for r in intake_job.merge_claim_intake(spark, scratch).collect()}

    claims(spark, {"claim_id": "CLM1", "claim_status": "Denied"}).write.parquet(f"{scratch}/claims_master.parquet")
    first = {"CLM1": "Denied", "CLM0000000101": "Approved"}
    assert deliver(GOOD) == first
    assert deliver(GOOD) == first
    other = GOOD.replace("CLM0000000101", "CLM0000000102")
    assert deliver(other) == first | {"CLM0000000102": "Approved"}
    claims(spark, {"claim_id": "CLM3", "claim_status": "Closed"}).write.mode("append").parquet(
        f"{scratch}/claims_master.parquet")
    assert deliver(other) == first | {"CLM0000000102": "Approved", "CLM3": "Closed"}


def test_merged_claims_take_their_label_from_the_newest_version(spark, scratch):
    rows = [("made-up.csv", n, line) for n, line in enumerate([HEADER, GOOD], start=1)]
    spark.createDataFrame(rows, "file_name string, line_no int, line string").write.parquet(f"{scratch}/claims_csv.parquet")
    for month, label in ((1, False), (2, True), (3, None)):
        row = {"claim_id": "CLM0000000101", "is_fraud": label, "loaded_at": dt.datetime(2024, month, 1)}
        claims(spark, row).write.mode("append").parquet(f"{scratch}/claims_master.parquet")
        assert [r.is_fraud for r in intake_job.merge_claim_intake(spark, scratch).collect()] == [label]
