"""Run a ready-made job, or a workflow on a batch of requests, from the command line.

    python -m shiftledger list
    python -m shiftledger run billable_hours_monthly /data/staffing --out /data/reports/bhm
    python -m shiftledger run order_fill_rate /data/staffing --show 20
    python -m shiftledger apply create_orders /data/staffing /in/requests.parquet /data/orders-2026-01-15

With ``--out`` the result is written as Parquet to a new folder; otherwise
``--show`` rows are printed. Any Spark setting can be passed with
``--conf key=value``. ``apply`` writes the changed tables and a decision per
request to a new folder.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from .operators.transactions import WORKFLOWS
from .plans import audit, billing, finance, privacy, quality, reports, snapshots, streams, upkeep
from .session import build_session
from .sources.tables import load_tables

MODULES = (reports, quality, billing, finance, audit, privacy, snapshots, streams, upkeep)


def available_jobs() -> dict[str, object]:
    """Every public ``(spark, data_dir)`` function of the plan modules, by name."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                    jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shiftledger", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of tables")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=20, help="rows to print without --out")
    run.add_argument("--conf", action="append", default=[], help="Spark setting key=value")
    apply = sub.add_parser("apply", help="check a batch of requests and write the changed tables")
    apply.add_argument("workflow", choices=sorted(WORKFLOWS))
    apply.add_argument("data_dir")
    apply.add_argument("requests", help="Parquet file or folder with the requests")
    apply.add_argument("out", help="new folder for the changed tables and the decisions")
    apply.add_argument("--actor", default="shiftledger", help="who is named in the change log")
    apply.add_argument("--conf", action="append", default=[], help="Spark setting key=value")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.command == "list":
        print("\n".join(sorted(jobs)))
        return 0
    if args.command == "apply":
        spark = build_session(f"shiftledger-{args.workflow}", **dict(item.partition("=")[::2] for item in args.conf))
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        WORKFLOWS[args.workflow](load_tables(spark, args.data_dir), spark.read.parquet(args.requests), args.out, now, args.actor) \
            .show(20, truncate=False)
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    overrides = dict(item.partition("=")[::2] for item in args.conf)
    spark = build_session(f"shiftledger-{args.job}", **overrides)
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
