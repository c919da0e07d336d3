"""Run one job from the command line and save its result.

    python -m riskfeatures JOB DATA_DIR OUTPUT [--master local[8]] [--partition-by COL ...]

``JOB`` is any function of :mod:`riskfeatures.plans.catalog`; the result is written as
Parquet to ``OUTPUT`` (replaced if present).  ``--list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from riskfeatures.plans import catalog
from riskfeatures.session import build_session


def jobs() -> dict[str, str]:
    out = {}
    for name, fn in inspect.getmembers(catalog, inspect.isfunction):
        if not name.startswith("_") and fn.__module__ == catalog.__name__:
            doc = inspect.getdoc(fn) or ""
            out[name] = doc.splitlines()[0] if doc else ""
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m riskfeatures", description="Run a risk-feature job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master; omit on a cluster (spark-submit sets it)")
    parser.add_argument("--partition-by", nargs="*", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, doc in sorted(available.items()):
            print(f"{name:36s} {doc}")
        return 0
    if args.job not in available or not (args.data_dir and args.output):
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR/OUTPUT; see --list")
    spark = build_session(master=args.master, app_name=f"riskfeatures-{args.job}")
    df = getattr(catalog, args.job)(spark, args.data_dir)
    writer = df.write.mode("overwrite")
    if args.partition_by:
        writer = writer.partitionBy(*args.partition_by)
    writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
