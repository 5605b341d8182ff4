"""Run one job from the command line and write its result.

    python -m tillroll landing_store_spending /data/receipts --out /data/out/spend --format parquet
    python -m tillroll spending_summary /data/receipts --param period=90d --param as_of=2025-06-30 --out ...
    python -m tillroll --list

Parameters are passed as ``name=value``; dates are ``yyyy-mm-dd``, integers and
``none`` are converted, anything else stays text.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import re

from tillroll import jobs
from tillroll.session import build_session


def _job_names() -> list[str]:
    return sorted(
        n for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if not n.startswith("_") and f.__module__ == jobs.__name__
    )


def _value(text: str):
    if text.lower() == "none":
        return None
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        return dt.date.fromisoformat(text)
    if re.fullmatch(r"-?\d+", text):
        return int(text)
    if text.lower() in ("true", "false"):
        return text.lower() == "true"
    return text


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="tillroll", description="Run one receipt-analytics job.")
    p.add_argument("job", nargs="?")
    p.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet inputs")
    p.add_argument("--out", help="output path; without it the first rows are shown")
    p.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    p.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    p.add_argument("--master", default=None, help="Spark master for a new session (default: the environment's)")
    p.add_argument("--list", action="store_true", help="list the available jobs")
    a = p.parse_args(argv)
    if a.list or not a.job:
        print("\n".join(_job_names()))
        return
    if a.job not in _job_names() or not a.data_dir:
        p.error(f"unknown job {a.job!r} or missing data folder; use --list")
    params = dict(kv.split("=", 1) for kv in a.param)
    spark = build_session(a.master) if a.master else build_session()
    df = getattr(jobs, a.job)(spark, a.data_dir, **{k: _value(v) for k, v in params.items()})
    if not a.out:
        df.show(20, truncate=False)
        return
    w = df.write.mode("overwrite")
    if a.format == "csv":
        w.option("header", "true").option("escape", '"').csv(a.out)
    elif a.format == "json":
        w.option("ignoreNullFields", "false").json(a.out)
    else:
        w.parquet(a.out)


if __name__ == "__main__":
    main()
