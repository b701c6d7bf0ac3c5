"""Tests for business rules against hand-computed cases, and for the persisted output of batch jobs."""

import json

import pytest

from tests.support import app_log, at, epoch_ms_at, order, collect_sorted_rows
from tillflow.cli import all_queries
from tillflow.queries import devices, feeds
from tillflow.streaming import orders


def test_top_level_start_marks_launch_unless_null_or_empty_string(spark, inbox):
    topic_by_body = {
        '{"start":{"entry":"icon"}}': "start",
        '{"start":{}}': "start",
        '{"start":""}': "event",
        '{"start":null}': "event",
        '{"page":{"start":{}},\n"Start":{}}': "event",
        # Intentionally truncated JSON.
        '{"start":{': "rejected",
    }
    inbox.deliver("log_request", *[{"body": body} for body in topic_by_body])
    run = inbox.run()
    assert (
        dict(
            collect_sorted_rows(
                feeds.log_collector_job(spark, inbox.path, run), "body", "topic"
            )
        )
        == topic_by_body
    )
    for topic in ("start", "event"):
        assert collect_sorted_rows(run.broker.topic(topic).read(), "body") == sorted(
            (b,) for b in topic_by_body if topic_by_body[b] == topic
        )


def test_late_log_merges_two_stored_sessions(spark, inbox):
    def run_sessionization():
        return collect_sorted_rows(
            devices.stream_device_sessions(spark, inbox.path, inbox.run())
        )

    inbox.deliver("app_log", app_log("a", 0, launch=False), app_log("a", 3600))
    assert len(run_sessionization()) == 2
    inbox.deliver(
        "app_log", app_log("a", 1800, launch=False), app_log("a", 0), app_log("a", 3600)
    )
    assert run_sessionization() == [("a", epoch_ms_at(0), epoch_ms_at(3600), 3, 2)]


@pytest.mark.parametrize(
    "name",
    ["log_decode"],
)
def test_rerun_is_idempotent(side_by_side, small, tmp_path_factory, name):
    def assert_idempotent(spark, name):
        output_dir = tmp_path_factory.mktemp(name)
        first_result, second_result = (
            collect_sorted_rows(all_queries()[name](spark, small, output_dir))
            for _ in range(2)
        )
        assert first_result and first_result == second_result

    side_by_side(assert_idempotent)
