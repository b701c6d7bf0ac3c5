"""Command-line interface with one subcommand per query and one option per query parameter."""

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillflow.queries import (
    dashboard,
    devices,
    dimensions,
    feeds,
    live_orders,
    order_history,
    predictions,
    products,
    sales,
)
from tillflow.session import build_session
from tillflow.shop import Shop
from tillflow.sources.scratch import release_scratch
from tillflow.sources.topics import KafkaBroker, StartingOffsets
from tillflow.streaming.runs import Run

QUERY_MODULES = (
    feeds,
    dimensions,
    devices,
    live_orders,
    order_history,
    dashboard,
    sales,
    products,
    predictions,
)

OPTION_HELP = {
    "as_json": "return the dashboard's JSON reply instead of rows",
    "as_of": "the day on which ages and recency are measured",
    "consume_from": "where a consumer group without stored positions starts: earliest or latest",
    "consumer": "the consumer group whose read positions the database keeps",
    "crash_at": "the UTC time at which the job is made to crash",
    "cut": "the first day that the model may not learn from",
    "date": "the day to report on",
    "dimensions": "the folder of the stored dimension tables; by default the output",
    "driver": "the class of the JDBC driver",
    "idle_minutes": "the longest pause within a session",
    "isolation_level": "the transaction isolation level, such as READ_COMMITTED, or NONE",
    "iterations": "the number of PageRank iterations",
    "last_stage_only": "only follow the topics of the earlier stages, which other applications run",
    "line_position": "the last position of the line topic not to deliver",
    "live_output": "read the tables in this output folder of the live jobs, instead of the inputs",
    "no_crash": "book without rehearsing a crash, as a job that keeps running must",
    "offset": "the number of hits to skip",
    "order_position": "the last position of the order topic not to deliver",
    "output": "the folder for the tables that the job stores; without it they are discarded",
    "places": "the length of each ranking",
    "positions_table": "the name of the database table of read positions",
    "preview": "print up to 1,000 rows of each batch",
    "report_only": "report from the database table as it stands, without running the jobs that fill it",
    "search": "the words to look for, any of which is a match",
    "since": "the UTC day or time from which messages count as new",
    "size": "the number of hits on a page",
    "sql": "the query to run on the database",
    "table": "the name of the database table",
    "url": "the JDBC URL of the database",
}
START_HELP = 'where to start on Kafka without saved progress: earliest, latest, or offsets like {"TOPIC":{"0":5}}'


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="tillflow", description="Run a retail analytics job or report."
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in all_queries().items():
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--input",
            required=True,
            help="a folder of tables, kafka://SERVERS or topics:FOLDER",
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result as Parquet to this new folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
        for parameter in _get_query_parameters(query):
            if parameter.name == "run":
                _add_run_options(subparser)
            else:
                _add_option(subparser, parameter)
    return parser.parse_args(argv)


def run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the query selected by the parsed command-line arguments."""
    query = all_queries()[args.query]
    query_kwargs = {
        parameter.name: (
            _build_run(spark, args)
            if parameter.name == "run"
            else getattr(args, parameter.name)
        )
        for parameter in _get_query_parameters(query)
    }
    source_options = {
        name: value
        for name, value in vars(args).items()
        if name in ("batch_limit", "group", "start")
    }
    return query(spark, Shop.at(spark, args.input, **source_options), **query_kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillflow").setLevel(logging.INFO)
    spark = build_session(args.query)
    try:
        result_df = run_query(spark, args)
        if args.save:
            result_df.write.parquet(args.save)
        elif args.show:
            result_df.show(args.show, truncate=False)
    finally:
        release_scratch()
        spark.stop()


def _get_query_parameters(query: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return a query's parameters, excluding the leading session and input location."""
    return list(inspect.signature(query).parameters.values())[2:]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    option_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    help_text = OPTION_HELP[parameter.name]
    if option_type is bool:
        parser.add_argument(flag, action="store_true", help=help_text)
    else:
        default_suffix = "" if parameter.default is None else " (default: %(default)s)"
        parser.add_argument(
            flag,
            type=option_type,
            default=parameter.default,
            help=help_text + default_suffix,
        )


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        required=True,
        help="the folder for tables, topics and quarantined rows",
    )
    parser.add_argument(
        "--progress",
        required=True,
        help="the folder for saved progress; reuse it to resume",
    )
    parser.add_argument(
        "--kafka",
        metavar="SERVERS",
        help="publish to Kafka instead of to folders below the output",
    )
    parser.add_argument("--group", help="the Kafka consumer group")
    parser.add_argument("--start", type=_start, default="earliest", help=START_HELP)
    parser.add_argument(
        "--lateness",
        type=int,
        default=5,
        help="seconds of grace before a wait counts as over",
    )
    parser.add_argument(
        "--batch-limit",
        type=int,
        help="the most input files, or Kafka messages, per micro-batch",
    )
    mode_group = parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every, say, '5 seconds'",
    )
    mode_group.add_argument(
        "--final",
        action="store_true",
        help="the input has ended: settle the rows that still wait",
    )


def _start(text: str) -> StartingOffsets:
    return text if text in ("earliest", "latest") else json.loads(text)


def _build_run(spark: SparkSession, args: argparse.Namespace) -> Run:
    broker = args.kafka and KafkaBroker(
        spark, args.kafka, args.batch_limit, args.group, args.start
    )
    return Run(
        spark, args.output, args.progress, args.every, args.final, args.lateness, broker
    )
