"""Run one depot query and show or save its result.

    python -m mirrorline.depot QUERY BASE_DIR [--out PATH] [--rows N]
    python -m mirrorline.depot --list
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from . import catalog_queries, change_queries, control_queries, history_queries, report_queries, staging_queries

MODULES = (catalog_queries, change_queries, control_queries, history_queries, report_queries, staging_queries)


def available() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "base_dir"]:
                    found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m mirrorline.depot")
    parser.add_argument("query", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this path instead of showing it")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--list", action="store_true", help="list the queries")
    args = parser.parse_args()
    queries = available()
    if args.list or not args.query:
        for name in sorted(queries):
            print(f"{name:32s} {(queries[name].__doc__ or '').strip().splitlines()[0]}")
        return
    spark = SparkSession.builder.appName(f"mirrorline-{args.query}").getOrCreate()
    df = queries[args.query](spark, args.base_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.rows, truncate=60)


if __name__ == "__main__":
    main()
