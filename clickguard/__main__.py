"""Run one query over a data folder and write its result as Parquet.

    python -m clickguard QUERY DATA_DIR OUT_DIR [--master local[*]]
    python -m clickguard --list
"""

from __future__ import annotations

import argparse
import sys

from clickguard.catalog import queries


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clickguard", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    args = parser.parse_args(argv)
    known = queries()
    if args.list:
        for name in sorted(known):
            doc = (known[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if not (args.query and args.data_dir and args.out_dir):
        parser.error("QUERY, DATA_DIR and OUT_DIR are required")
    if args.query not in known:
        parser.error(f"unknown query {args.query!r}; see --list")
    from pyspark.sql import SparkSession

    from clickguard.session import build_session

    if args.master:
        spark = build_session(args.master, f"clickguard-{args.query}")
    else:
        spark = SparkSession.builder.appName(f"clickguard-{args.query}").getOrCreate()
    known[args.query](spark, args.data_dir).write.parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
