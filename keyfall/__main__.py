"""Run one job from the command line and store its result.

    python -m keyfall <job> <tables_folder> <output_path> [--format parquet|json|csv]
    python -m keyfall --list

The job reads ``<tables_folder>/<table>.parquet`` and its result is written to
``<output_path>``.  The session comes from the usual ``spark-defaults.conf`` /
``spark-submit`` settings, with the recommended SQL settings added.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from keyfall.plans import jobs


def available_jobs() -> dict:
    """Job name to function: every public function of :mod:`keyfall.plans.jobs` taking (spark, root)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="keyfall", description="Run one keyfall job and store its result.")
    parser.add_argument("job")
    parser.add_argument("tables")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    if argv is None:
        argv = sys.argv[1:]
    if "--list" in argv:
        for name, fn in sorted(available_jobs().items()):
            summary = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:28s} {summary}")
        return 0
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.job not in found:
        parser.error(f"unknown job {args.job!r}; use --list")
    spark = _session()
    result = found[args.job](spark, args.tables)
    result.write.mode("errorifexists").format(args.format).save(args.output)
    return 0


def _session():
    from pyspark.sql import SparkSession
    from keyfall.session import RECOMMENDED_CONF
    builder = SparkSession.builder.appName("keyfall")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


if __name__ == "__main__":
    sys.exit(main())
