"""Run one job over a folder of tables and write its result as Parquet.

    python -m tickscope JOB TABLES_DIR OUTPUT [--master local[8]] [--partitions N]

JOB is the name of a job function in ``tickscope.plans`` (for example
``live_snapshot``, ``descriptive_stats``, ``batch_report`` or
``live_stream_job``); ``python -m tickscope --list`` prints them all.
OUTPUT must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tickscope.plans import csv_files, events, history, messages, report, streams, tables_out

MODULES = (history, messages, csv_files, events, report, streams, tables_out)


def jobs() -> dict:
    """Every public ``(spark, tables_dir)`` job function of the plans modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found.setdefault(name, fn)
    # The events reader job is named apart from the operator it wraps.
    found["events_as_ticks"] = found.pop("events_as_ticks_job")
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tickscope", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--partitions", type=int, default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("JOB, TABLES_DIR and OUTPUT are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    from tickscope.session import build_session

    spark = build_session(args.master, app_name=f"tickscope-{args.job}", shuffle_partitions=args.partitions)
    available[args.job](spark, args.tables_dir).write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
