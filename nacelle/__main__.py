"""Run one named query over a data folder and write its result as Parquet.

    python -m nacelle QUERY DATA_DIR OUT_DIR [--master local[8]]
    python -m nacelle --list
"""

from __future__ import annotations

import argparse
import sys

from nacelle.plans import audits, deployments, farm_windows, feed, fleet_reports, readings, sequences, sinks, streams

MODULES = (farm_windows, readings, fleet_reports, feed, sinks, audits, sequences, streams, deployments)


def available() -> dict:
    """Every public query function of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                params = list(getattr(fn, "__code__").co_varnames[:2]) if hasattr(fn, "__code__") else []
                if params == ["spark", "data_dir"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="nacelle", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true", help="list the query names")
    args = parser.parse_args(argv)
    queries = available()
    if args.list or not args.query:
        print("\n".join(sorted(queries)))
        return 0
    if args.query not in queries or not (args.data_dir and args.out_dir):
        parser.error(f"unknown query or missing folders; one of: {', '.join(sorted(queries))}")
    from nacelle.session import build_session
    spark = build_session(args.master)
    queries[args.query](spark, args.data_dir).write.mode("errorifexists").parquet(args.out_dir)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
