"""Command line: rebuild all tables, or run one query to Parquet.

    python -m skyledger refresh --input /data/raw --output /data/out
    python -m skyledger query clean_daily_traffic --input /data/raw --output /data/out/daily
    python -m skyledger list
"""

from __future__ import annotations

import argparse
import sys

from skyledger.plans import (cases, companies, comparison, environment, esg, history, panel, prices,
                             reports, sheets, traffic, trends)
from skyledger.streaming import movements

MODULES = [traffic, sheets, prices, cases, companies, environment, esg, reports, panel,
           comparison, history, trends, movements]


def query_functions() -> dict:
    """Every public ``(spark, root)`` query of the plan modules, by name."""
    import inspect
    out = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                out[name] = fn
    return dict(sorted(out.items()))


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="skyledger")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="stage all tables and rebuild the reports")
    r.add_argument("--input", required=True)
    r.add_argument("--output", required=True)
    q = sub.add_parser("query", help="run one query and write it as Parquet")
    q.add_argument("name")
    q.add_argument("--input", required=True)
    q.add_argument("--output", required=True)
    sub.add_parser("list", help="list the queries")
    for p in (r, q):
        p.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(query_functions()))
        return 0
    from skyledger.session import build_session
    spark = build_session(args.master)
    if args.command == "refresh":
        for row in reports.refresh(spark, args.input, args.output).collect():
            print(f"{row.table_name}\t{row.rows}")
        return 0
    fn = query_functions().get(args.name)
    if fn is None:
        print(f"unknown query {args.name!r}", file=sys.stderr)
        return 2
    fn(spark, args.input).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
