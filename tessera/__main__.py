"""Command line: run one report over a folder of Parquet tables, or over files.

    python -m tessera list
    python -m tessera run top_destinations --tables /data/tables --show 20
    python -m tessera run similar_movies_top_k --tables /data/tables --out /data/neighbours
    python -m tessera run movie_recommendation_report --set ratings_csv=/data/ratings.csv \\
        --set titles_path=/data/titles.txt --set search=Garden --show 20

The result is printed (``--show``) and/or written as Parquet (``--out``).
Set ``spark.checkpoint.dir`` to shared storage when running on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tessera.jobs import enrolment, friends, movies, recommend, sentiment, sorting, text, timelines, travel
from tessera.session import build_session

_MODULES = [text, sentiment, sorting, enrolment, travel, movies, recommend, friends, timelines]


def report_jobs() -> dict:
    """Every job by name: functions whose first parameter is the session."""
    jobs = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if (not name.startswith("_") and inspect.isfunction(fn) and fn.__module__ == module.__name__
                    and next(iter(inspect.signature(fn).parameters), None) == "spark"):
                jobs[name] = fn
    return jobs


def arguments(job, tables: str | None, settings: list[str]) -> dict:
    """The job's arguments from ``--tables`` and ``--set name=value``; whole numbers become numbers.

    Raises ValueError if a name is unknown or a required argument is missing.
    """
    given = dict(s.partition("=")[::2] for s in settings)
    if tables is not None:
        given["tables"] = tables
    params = {n: p for n, p in inspect.signature(job).parameters.items() if n != "spark"}
    unknown = sorted(set(given) - set(params))
    missing = [n for n, p in params.items() if p.default is inspect.Parameter.empty and n not in given]
    if unknown or missing:
        raise ValueError("; ".join(f"{what}: {', '.join(names)}" for what, names in
                                   (("unknown", unknown), ("missing", missing)) if names))
    return {n: int(v) if isinstance(params[n].default, int) else v for n, v in given.items()}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tessera")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run one report")
    run.add_argument("name")
    run.add_argument("--tables", help="folder holding <table>.parquet files")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", dest="settings",
                     help="an argument of the report, such as the path of a file that it reads")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    jobs = report_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.name not in jobs:
        print(f"unknown report {args.name!r}; see `python -m tessera list`", file=sys.stderr)
        return 2
    try:
        given = arguments(jobs[args.name], args.tables, args.settings)
    except ValueError as error:
        print(f"{args.name}: {error}", file=sys.stderr)
        return 2
    result = jobs[args.name](build_session(args.master), **given)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
