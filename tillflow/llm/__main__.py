"""CLI for the corpus operators: ``python -m tillflow.llm QUERY --input FOLDER --save FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillflow.llm import queries
from tillflow.session import build_session
from tillflow.sources.scratch import scratch_scope

QUERIES = (
    queries.toxicity_grades,
    queries.quality_scores,
    queries.jaccard_join,
    queries.embedding_dedup,
    queries.benchmark_leaks,
    queries.source_mix,
    queries.token_counts,
    queries.warc_round_trip,
)


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="tillflow.llm",
        description="Apply an operator to a folder of corpus tables.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        subparser.add_argument(
            "--input",
            required=True,
            metavar="FOLDER",
            help="the folder of Parquet tables",
        )
        subparser.add_argument(
            "--save",
            required=True,
            metavar="FOLDER",
            help="write the result to this new folder",
        )
        subparser.set_defaults(query=query)
    return parser.parse_args(argv)


def save_result(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected query, write the result as Parquet and clean up intermediate tables."""
    with scratch_scope():
        args.query(spark, args.input).write.parquet(args.save)


if __name__ == "__main__":
    chosen = parse_arguments(None)
    with build_session(chosen.query.__name__) as session:
        save_result(session, chosen)
