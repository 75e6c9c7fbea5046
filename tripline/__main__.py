"""Run one job over a folder of tables and write its result as Parquet.

    spark-submit --py-files tripline.zip -m tripline daily_totals /data/tables /data/out/daily_totals
    python -m tripline --list

The session comes from ``spark-submit`` (or a local default). The result is
written with ``--mode`` (default: an existing target is an error).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tripline import jobs


def available_jobs() -> dict[str, object]:
    """Public functions of ``tripline.jobs`` taking (spark, root, ...)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tripline", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables", nargs="?", help="folder holding the standard tables")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append", "ignore"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list:
        for name, fn in sorted(found.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.tables and args.output):
        parser.error("job, tables and output are required")
    if args.job not in found:
        parser.error(f"unknown job {args.job!r}; see --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tripline-{args.job}").getOrCreate()
    result = found[args.job](spark, args.tables)
    result.write.mode(args.mode).parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
