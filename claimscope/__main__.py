"""Run one job on a table folder from the command line.

    python -m claimscope <job> <table folder> [--show N] [--out PATH] [--param key=value ...]

Without ``--out`` the first rows are printed; with it the result is written as
Parquet. Parameters are passed to the job as strings (lists separated by
commas), e.g. ``--param start=2025-01-01 --param policy_types=Auto,Home``.
"""

from __future__ import annotations

import argparse

from claimscope.plans import intake, modeling, publish, reports, scoring
from claimscope.session import build_session
from claimscope.streaming import claims_stream

JOB_MODULES = [reports, modeling, scoring, intake, publish, claims_stream]
LIST_PARAMS = {"policy_types", "statuses", "categories"}
NUMBER_PARAMS = {"min_amount", "max_amount", "min_score", "above", "amount", "multiple", "z", "review",
                 "investigate", "test"}
INT_PARAMS = {"k", "n", "days", "min_claims", "sla_days", "seed"}


def find_job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def parse_params(pairs: list[str]) -> dict:
    params = {}
    for pair in pairs:
        key, _, value = pair.partition("=")
        if key in LIST_PARAMS:
            params[key] = [v for v in value.split(",") if v]
        elif key in NUMBER_PARAMS:
            params[key] = float(value)
        elif key in INT_PARAMS:
            params[key] = int(value)
        else:
            params[key] = value
    return params


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="claimscope", description="Run a claims analytics job.")
    parser.add_argument("job")
    parser.add_argument("folder", help="folder holding <table>.parquet datasets")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--param", action="append", default=[])
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    df = find_job(args.job)(spark, args.folder, **parse_params(args.param))
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
