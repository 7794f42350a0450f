"""Run one job, or the pipeline for a chosen date, from the command line.

    python -m farebox list
    python -m farebox JOB DATA_DIR [--show N] [--out PATH]
    python -m farebox monthly DATA_DIR --lake ROOT --as-of 2026-02-15 [--at 2026-02-15T06:00:00]
    python -m farebox backfill DATA_DIR --lake ROOT --start 2025-06-01 --end 2025-12-01 --snapshot 2025-11-01

``--out`` writes the result as Parquet instead of showing rows.  ``monthly``
loads the month two months before ``--as-of`` into the tables under
``--lake`` (rerunnable); ``backfill`` rebuilds every table from all landed
months with zones from one snapshot.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job function of ``(spark, root)`` in the job modules."""
    from farebox.plans import analytics, jobs, reports
    from farebox.streaming import jobs as streams
    found: dict[str, Callable] = {}
    for module in (jobs, reports, analytics, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "root"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m farebox", description="Run a farebox job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder with the landed tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--lake", help="table root for 'monthly' and 'backfill'")
    parser.add_argument("--as-of", help="run date for 'monthly' (yyyy-MM-dd)")
    parser.add_argument("--at", help="load instant (UTC); defaults to now")
    parser.add_argument("--start", help="first pickup day for 'backfill'")
    parser.add_argument("--end", help="day after the last pickup day for 'backfill'")
    parser.add_argument("--snapshot", help="zone snapshot date for 'backfill'")
    args = parser.parse_args(argv)
    if args.job in ("monthly", "backfill"):
        return _run_pipeline(parser, args)
    registry = available_jobs()
    if args.job == "list":
        for name, fn in registry.items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error("give a job from 'list' and a data folder")
    from farebox.session import local_session
    spark = SparkSession.getActiveSession() or local_session()
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


def _run_pipeline(parser: argparse.ArgumentParser, args) -> int:
    import datetime as dt

    from farebox.plans import inputs
    from farebox.plans.lakehouse import Lakehouse
    from farebox.plans.pipeline import backfill, run_month, write_initial_zones
    from farebox.session import local_session

    if not args.data_dir or not args.lake:
        parser.error("give a data folder and --lake")
    spark = SparkSession.getActiveSession() or local_session()
    at = args.at or dt.datetime.now(dt.timezone.utc).isoformat()
    data = inputs.trip_inputs(spark, args.data_dir)
    lake = Lakehouse(spark, args.lake)
    if args.job == "monthly":
        if not args.as_of:
            parser.error("give --as-of")
        result = run_month(lake, data, args.as_of, at)
    else:
        if not (args.start and args.end and args.snapshot):
            parser.error("give --start, --end and --snapshot")
        write_initial_zones(lake, inputs.snapshot_rows(spark, args.data_dir, args.snapshot), at)
        result = backfill(lake, data, f"{args.start} 00:00:00", f"{args.end} 00:00:00", None, at)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
