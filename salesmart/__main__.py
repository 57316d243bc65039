"""Run one job over a folder of tables and write its result as Parquet.

    python -m salesmart JOB ROOT OUT [--master local[8]]
    python -m salesmart --list

JOB is the name of a job function in ``salesmart.jobs`` (for example
``weekly_sales_aggregate`` or ``backfill_weeks``); ROOT holds the input
tables; OUT receives the result, replaced if it exists.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from salesmart.jobs import customers, extracts, history, sales, sampling, warehouse

MODULES = (sales, extracts, customers, history, sampling, warehouse)


def available_jobs() -> dict:
    """Public functions of the job modules that take (spark, root)."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m salesmart", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        for name in sorted(jobs):
            print(name)
        return 0
    if not (args.job and args.root and args.out) or args.job not in jobs:
        parser.print_help()
        return 2
    from salesmart.session import build_session
    spark = build_session(args.master, app_name=f"salesmart-{args.job}")
    jobs[args.job](spark, args.root).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
