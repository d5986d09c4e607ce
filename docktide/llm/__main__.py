"""CLI for the corpus queries: ``python -m docktide.llm <query> --data <folder> [--output <new folder>]``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from docktide.llm import queries
from docktide.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query, and write its result as Parquet or print its first rows."""
    parser = argparse.ArgumentParser("docktide.llm")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(query).parameters) == ["spark", "data_dir"]:
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "--data", required=True, help="folder of the input tables"
            )
            subparser.add_argument("--output", help="new folder for the result")
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session(f"docktide {args.command}")
    result = getattr(queries, args.command)(spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
