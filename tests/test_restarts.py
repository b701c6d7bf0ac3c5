"""Tests that streaming jobs produce the same result regardless of micro-batch boundaries and crashes."""

import itertools
import json
import random
import threading
import time
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException
from tests.support import app_log, make_change_record, order, collect_sorted_rows
from tillflow import schemas
from tillflow.cli import all_queries
from tillflow.queries import feeds
from tillflow.shop import Shop
from tillflow.sources.scratch import materialize
from tillflow.sources.tables import Table
from tillflow.sources.topics import FolderBroker
from tillflow.streaming import devices, dimensions, orders


def test_resume_from_offsets_is_idempotent_without_new_input(spark, inbox):
    inbox.deliver("order_info", order(1, seq=10), order(2, seq=20), order(2, seq=20))
    for _ in range(2):
        delivered_df = feeds.topic_resume_from_offsets(
            spark, inbox.path, inbox.run(), order_position=10
        )
        assert collect_sorted_rows(delivered_df, "topic", "messages", "first_seq") == [
            ("ODS_ORDER_INFO", 2, 20)
        ]


def test_running_jobs_pick_up_new_files_and_parent_dimension_updates(spark, inbox):
    def wait_for_rows(table, column, expected):
        deadline = time.monotonic() + 120
        while collect_sorted_rows(table.read(), column) != expected:
            assert time.monotonic() < deadline
            time.sleep(0.3)

    run = inbox.run(every="200 milliseconds")
    shop = Shop.at(spark, inbox.path)
    try:
        skus = dimensions.maintain_sku_dimension(run, shop)
        daily_devices = devices.maintain_daily_devices(run, shop.log_stream())
        inbox.deliver("base_trademark", make_change_record(0, tm_id=1, tm_name="first"))
        inbox.deliver("sku_info", make_change_record(1, id=1, tm_id=1))
        inbox.deliver("app_log", app_log("a", 0))
        wait_for_rows(skus, "tm_name", [("first",)])
        inbox.deliver(
            "base_trademark", make_change_record(2, tm_id=1, tm_name="second")
        )
        inbox.deliver("sku_info", make_change_record(3, id=2, tm_id=1))
        wait_for_rows(skus, "tm_name", [("first",), ("second",)])
        wait_for_rows(daily_devices, "mid", [("a",)])
    finally:
        run.stop()


@pytest.mark.parametrize("topics_reached", [1, 2, 3])
def test_cdc_router_crash_preserves_dependency_order(
    spark, inbox, monkeypatch, topics_reached
):
    tables = ["spu_info", "user_info", "sku_info", "order_info", "order_detail"]
    envelopes = [
        {"table": table, "type": "insert", "data": {"id": 1}} for table in tables
    ]
    inbox.deliver(
        "cdc_event", *[{"body": json.dumps(envelope)} for envelope in envelopes]
    )
    run = inbox.run()
    original_move = run.broker.folder.move
    move_counter = itertools.count()

    def move_or_crash(source, target):
        if next(move_counter) == topics_reached:
            raise ConnectionError("storage is gone")
        original_move(source, target)

    monkeypatch.setattr(run.broker.folder, "move", move_or_crash)
    with pytest.raises(StreamingQueryException, match="storage is gone"):
        feeds.cdc_route_job(spark, inbox.path, run)
    published = [
        table
        for table in tables
        if not run.broker.topic(schemas.change_topic(table)).read().isEmpty()
    ]
    assert published == tables[:topics_reached]
    assert feeds.cdc_route_job(spark, inbox.path, inbox.run()).count() == len(tables)


def test_batch_cleans_up_only_its_own_scratch_tables(spark, inbox):
    def write_scratch(df):
        return [
            Path(urlparse(uri).path) for uri in materialize(df, "numbers").inputFiles()
        ]

    inbox.deliver("order_info", order(1))
    session_files = write_scratch(spark.range(3))
    batch_files = []
    with inbox.run() as run:
        orders_df = Shop.at(spark, inbox.path).stream("order_info")
        run.start(
            "job",
            orders_df,
            lambda batch_df, _: run.together(
                lambda: batch_files.extend(write_scratch(batch_df))
            ),
        )
    assert batch_files and not any(path.exists() for path in batch_files)
    assert all(path.exists() for path in session_files)


def test_stage_waits_for_its_own_jobs_only(spark, inbox):
    inbox.deliver("order_info", order(1))
    orders_df = Shop.at(spark, inbox.path).stream("order_info")
    stage_ended = threading.Event()
    finished_jobs = []
    with inbox.run() as run:
        run.start(
            "beside",
            orders_df,
            lambda *_: finished_jobs.append(
                "beside" if stage_ended.wait(60) else "timed out"
            ),
        )
        with run.stage():
            run.start("within", orders_df, lambda *_: finished_jobs.append("within"))
        stage_ended.set()
    assert finished_jobs == ["within", "beside"]
