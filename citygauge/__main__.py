"""Command line: run one job over a folder of tables.

    python -m citygauge <job> <tables-folder> [--as-of 2024-05-01T00:00:00Z] [--out folder] [--show N]

Without ``--out`` the first rows are printed; with it the result is written as
Parquet. ``python -m citygauge --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from citygauge.jobs import documents, ingest, quality, reports, rollups, views
from citygauge.session import build_session

MODULES = (reports, views, documents, rollups, ingest, quality)


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "root"] and not name.startswith("_"):
                jobs[name] = fn
    return jobs


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="citygauge", description="Run a citygauge job over a folder of tables.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet files or <table> folders")
    parser.add_argument("--as-of", dest="as_of", help="reporting instant, ISO-8601 (UTC when no offset)")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if args.job not in jobs or not args.root:
        parser.error(f"unknown job {args.job!r} or missing tables folder; see --list")
    fn = jobs[args.job]
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = args.as_of.replace("T", " ").removesuffix("Z")
    spark = build_session(args.master)
    result = fn(spark, args.root, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
