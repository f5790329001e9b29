"""Run a built-in query over a folder of Parquet tables, or list the available queries."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from feedwarden.queries.catalog import all_queries
from feedwarden.session import local_settings, start_session
from feedwarden.sources.workspace import clear_workspace


def main(argv: Sequence[str] | None = None) -> None:
    queries = all_queries()
    parser = argparse.ArgumentParser(
        prog="python -m feedwarden.queries", description=__doc__
    )
    parser.add_argument(
        "name",
        nargs="?",
        choices=queries,
        metavar="name",
        help="leave out to list the queries",
    )
    parser.add_argument(
        "--data", metavar="FOLDER", default=".", help="the folder that holds the tables"
    )
    parser.add_argument(
        "--out",
        metavar="FOLDER",
        help="write the result to this new folder instead of showing it",
    )
    parser.add_argument(
        "--store",
        metavar="FOLDER",
        help="keep the query's model or other outputs in this folder",
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of the cluster",
    )
    args = parser.parse_args(argv)
    if args.name is None:
        for name, query in queries.items():
            print(f"{name:35}{query.__doc__.splitlines()[0]}")
        return
    query = queries[args.name]
    options = {"store": args.store} if args.store else {}
    if options and "store" not in inspect.signature(query).parameters:
        parser.error(f"{args.name} takes no --store")
    spark = start_session(local_settings(args.local) if args.local else None)
    try:
        result = query(spark, args.data, **options)
        if args.out:
            result.write.parquet(args.out)
        else:
            result.show(50, truncate=60)
    finally:
        clear_workspace(spark)
        spark.stop()


if __name__ == "__main__":
    main()
