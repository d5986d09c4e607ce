"""Command-line interface: ``python -m docktide <query or job> --data <folder> [options]``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from docktide.catalog import discover_queries
from docktide.jobs import upkeep
from docktide.jobs.build import build_succeeded
from docktide.jobs.catalogue import register_tables
from docktide.session import build_session, cached
from docktide.settings import POLL_INTERVAL
from docktide.sources.inputs import MissingTable
from docktide.sources.store import save
from docktide.streaming.runner import Schedule

_TIME_OPTIONS = {
    "since": "start of the reporting period",
    "as_of": "the current time (default: now)",
    "night": "the time to plan for (default: now)",
    "cutoff": "learn from what precedes this time, and predict what follows",
}

# Commands whose result determines the exit code, so that a scheduler can detect failures.
_SUCCESS_CHECKS: dict[str, Callable[[DataFrame], bool]] = {
    "daily_build": build_succeeded,
    "quality_report": lambda report_df: report_df.filter("not passed").isEmpty(),
    "source_freshness": lambda freshness_df: freshness_df.orderBy("as_of")
    .first()
    .status
    != "error",
}


def _build_parser(queries: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "docktide", description="Times are ISO 8601, in UTC unless they name a zone."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(name: str, function: Callable) -> argparse.ArgumentParser:
        docstring = inspect.getdoc(function)
        return subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )

    for name, function in queries.items():
        params = inspect.signature(function).parameters
        command = add_command(name, function)
        command.add_argument("--data", required=True, help="folder of the input tables")
        command.add_argument(
            "--output", required="output_dir" in params, help="folder to publish to"
        )
        command.add_argument(
            "--show", type=int, default=25, help="number of result rows to print"
        )
        for option in _TIME_OPTIONS.keys() & params.keys():
            flag = f"--{option.replace('_', '-')}"
            command.add_argument(
                flag,
                type=datetime.fromisoformat,
                metavar="TIME",
                help=_TIME_OPTIONS[option],
            )
        if "url" in params:
            command.add_argument("--url", help="JDBC address of the warehouse")
        if "from_marts" in params:
            command.add_argument(
                "--from-marts",
                action="store_true",
                help="read the marts published in --data",
            )
        if "schedule" in params:
            command.add_argument(
                "--run-minutes",
                type=float,
                default=0,
                help="how long to run (default: one pass)",
            )
            command.add_argument(
                "--interval-seconds", type=float, default=POLL_INTERVAL.total_seconds()
            )
            command.add_argument("--files-per-batch", type=int)
    for function in (upkeep.compact, upkeep.retired_folders):
        add_command(function.__name__, function).add_argument(
            "--output", required=True, help="published folder"
        )
    sql_command = subparsers.add_parser(
        "sql", help="Run a SQL statement over the tables of a published folder."
    )
    sql_command.add_argument("statement")
    sql_command.add_argument("--data", required=True, help="published folder")
    return parser


def _build_query_kwargs(
    function: Callable, options: argparse.Namespace
) -> dict[str, object]:
    """Build a query's keyword arguments from the parsed command-line options."""
    params = inspect.signature(function).parameters
    option_values = {**vars(options), "output_dir": options.output}
    kwargs = {
        name: value
        for name, value in option_values.items()
        if name in params and value is not None
    }
    if "schedule" in params:
        run_duration = timedelta(minutes=options.run_minutes)
        interval = timedelta(seconds=options.interval_seconds)
        kwargs["schedule"] = Schedule(run_duration, interval, options.files_per_batch)
    if "as_of" in params:
        # Streaming jobs default to None so that each micro-batch uses the current time.
        kwargs.setdefault("as_of", None if "schedule" in params else datetime.now(UTC))
    if "night" in params:
        kwargs.setdefault("night", datetime.now(UTC))
    return kwargs


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    queries = discover_queries()
    parser = _build_parser(queries)
    options = parser.parse_args(argv)
    name = options.command
    spark = SparkSession.getActiveSession() or build_session(f"docktide {name}")
    if name == "sql":
        register_tables(spark, options.data)
        spark.sql(options.statement).show(truncate=60)
        return 0
    if name == "compact":
        upkeep.compact(spark, options.output)
        return 0
    if name == "retired_folders":
        for folder in upkeep.retired_folders(spark, options.output):
            print(folder)
        return 0

    kwargs = _build_query_kwargs(queries[name], options)
    try:
        result_df = queries[name](spark, options.data, **kwargs)
    except MissingTable as error:
        parser.error(str(error))
    if options.output and "output_dir" not in kwargs:
        result_df = save(options.output, name, result_df)
    if name not in _SUCCESS_CHECKS:
        result_df.show(options.show, truncate=60)
        return 0
    with cached(result_df):
        result_df.show(options.show, truncate=60)
        return 0 if _SUCCESS_CHECKS[name](result_df) else 1
