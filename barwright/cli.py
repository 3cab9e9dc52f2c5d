"""Command-line interface: ``python -m barwright <job> <input> [options]``."""

import argparse
import json
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from barwright.catalog import Query, all_queries
from barwright.plans.analytics import DEFAULT_PRICE_FILES, market_analytics_job
from barwright.plans.classification import (
    direction_classifier_job,
    direction_model_search,
)
from barwright.plans.nightly import nightly_close_run
from barwright.plans.quality import validate_bars
from barwright.plans.regression import price_forecast_job
from barwright.sources.sinks import DEFAULT_TABLE, DatabaseTable, write_parquet
from barwright.workspace import materialize

_JOBS = {
    "analytics": market_analytics_job,
    "forecast": price_forecast_job,
    "classify": direction_classifier_job,
    "search": direction_model_search,
    "validate": validate_bars,
    "nightly": nightly_close_run,
}


def _query_summary(query: Query) -> str:
    return query.__doc__.splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="barwright")
    subparsers = parser.add_subparsers(dest="command", required=True)
    commands = {
        name: subparsers.add_parser(name, help=_query_summary(job).replace("%", "%%"))
        for name, job in _JOBS.items()
    }
    commands["query"] = subparsers.add_parser(
        "query", help="Run any query by its name."
    )
    commands["query"].add_argument("name", choices=all_queries(), metavar="name")
    subparsers.add_parser("list", help="Describe all queries.")

    for name, command in commands.items():
        command.add_argument(
            "source",
            nargs="?",
            default=DEFAULT_PRICE_FILES,
            help="a data folder, or CSV price files where they suffice (default: %(default)s)",
        )
        command.add_argument(
            "--output",
            default=f"output/{name}",
            help="the folder for the result and a job's tables (default: %(default)s)",
        )
    db_group = commands["analytics"].add_argument_group("database")
    db_group.add_argument("--jdbc-url")
    db_group.add_argument("--jdbc-table", default=DEFAULT_TABLE)
    db_group.add_argument(
        "--jdbc-properties", type=Path, help="a JSON file of connection settings"
    )
    commands["nightly"].add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="load what had arrived by this time",
    )
    return parser


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.command == "query":
        return all_queries()[args.name](spark, args.source)
    options = {}
    if args.command == "nightly":
        options["as_of"] = args.as_of
    elif args.command == "analytics" and args.jdbc_url:
        properties_path = args.jdbc_properties
        properties = json.loads(properties_path.read_text()) if properties_path else {}
        options["database"] = DatabaseTable(args.jdbc_url, args.jdbc_table, properties)
    return _JOBS[args.command](spark, args.source, args.output, **options)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job or query, write its result to ``<output>/result`` and print the first rows."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:32}{_query_summary(query)}")
        return
    spark = SparkSession.builder.appName(f"barwright {args.command}").getOrCreate()
    result = materialize(_run_command(spark, args))
    write_parquet(result, f"{args.output}/result")
    result.show()
