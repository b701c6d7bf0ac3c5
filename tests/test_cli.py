import inspect
import re
from pathlib import Path

import pytest
from pyspark.sql.streaming import DataStreamReader

from tests.support import make_order_line, order, collect_sorted_rows
from tillflow import cli


def run_cli_query(spark, *arguments):
    return cli.run_query(spark, cli.parse_arguments(arguments))


def test_passes_options_to_query(spark, small):
    page = run_cli_query(
        spark,
        "sku_search_page",
        "--input",
        small,
        "--search",
        "RED",
        "--offset",
        "1",
        "--size",
        "2",
    )
    assert collect_sorted_rows(page, "place") == [(2,), (3,)]


def test_streaming_job_requires_output_and_progress_paths(capsys):
    with pytest.raises(SystemExit):
        cli.parse_arguments(["dau_job", "--input", "anywhere"])
    assert "--output, --progress" in capsys.readouterr().err


def test_dau_job_consumes_log_collector_output(spark, inbox):
    inbox.deliver(
        "log_request",
        {"body": '{"common":{"mid":7},"start":{},"ts":"5"}'},
        {"body": '{"common":{"mid":8}}'},
    )
    path_args = ["--output", inbox.output, "--progress", inbox.progress]
    run_cli_query(spark, "log_collector_job", "--input", inbox.path, *path_args)
    devices = run_cli_query(
        spark, "dau_job", "--input", f"topics:{inbox.output}/topics", *path_args
    )
    assert collect_sorted_rows(devices, "mid", "ts") == [("7", 5)]


@pytest.mark.parametrize("start", ["latest", '{"ODS_ORDER_INFO": {"0": 5, "1": 9}}'])
def test_passes_consumer_group_and_starting_offsets_to_kafka_reader(
    spark, inbox, monkeypatch, start
):
    def fake_load(reader, **options):
        raise ConnectionError(options)

    monkeypatch.setattr(DataStreamReader, "load", fake_load)
    path_args = [
        "--input",
        "kafka://broker.invalid:9092",
        "--output",
        inbox.output,
        "--progress",
        inbox.progress,
    ]
    with pytest.raises(ConnectionError) as exc_info:
        run_cli_query(
            spark,
            "topic_resume_from_offsets",
            *path_args,
            "--group=redo",
            "--start",
            start,
            "--line-position=1",
        )
    expected_options = {
        "format": "kafka",
        "subscribe": "ODS_ORDER_INFO",
        "kafka.group.id": "redo",
        "startingOffsets": start,
    }
    assert expected_options.items() <= exc_info.value.args[0].items()


def test_missing_input_path_raises_instead_of_reading_empty_stream(spark, inbox):
    with pytest.raises(FileNotFoundError):
        run_cli_query(
            spark,
            "dau_job",
            "--input",
            f"{inbox.path}x",
            "--output",
            inbox.output,
            "--progress",
            inbox.progress,
        )


def test_catalogue_documents_every_query_once():
    catalogue = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    documented = [
        (name, bool(live_marker))
        for name, live_marker in re.findall(
            r"^\| `(\w+)`( \*live\*)?", catalogue, re.MULTILINE
        )
    ]
    registered = [
        (name, "run" in inspect.signature(query).parameters)
        for name, query in cli.all_queries().items()
    ]
    assert sorted(documented) == sorted(registered)
