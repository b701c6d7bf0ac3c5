"""Tests for stored tables, topics, databases and scratch space."""

import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.support import (
    NOON,
    TODAY,
    at,
    executed_plan,
    create_df,
    money,
    collect_sorted_rows,
)
from tillflow import schemas
from tillflow.operators.picking import latest_per_key
from tillflow.schemas import DATE, LONG, MONEY, TEXT, TIME, build_schema
from tillflow.sources import scratch, tables, topics, upkeep
from tillflow.sources.folders import Folder
from tillflow.sources.tables import KeyedTable, Table
from tillflow.sources.upkeep import Compactor

ROW_SCHEMA = build_schema(dt=DATE, id=LONG, seq=LONG)
TOMORROW = TODAY + datetime.timedelta(days=1)

BOUNDARY_SCHEMA = build_schema(id=LONG, amount=MONEY, name=TEXT, day=DATE, time=TIME)
BOUNDARY_ROWS = [
    (
        -(2**63),
        money("-9999999999999999.99"),
        "",
        datetime.date(1900, 1, 1),
        at(0.000001),
    ),
    (0, None, None, None, None),
    (2**63 - 1, money("0.10"), '汉字😀 "q"\n\t' * 9000 + " ", TODAY, NOON),
]


def list_parquet_files(folder: Path) -> set[Path]:
    return set(folder.glob("**/*.parquet"))


@pytest.mark.parametrize("partition", [None, "dt"])
def test_append_skips_replayed_and_empty_batches(spark, tmp_path, partition):
    table = Table(spark, tmp_path, ROW_SCHEMA, partition)
    table.append(create_df(spark, ROW_SCHEMA, []), batch_id=0)
    assert (
        table.is_empty()
        and not list_parquet_files(tmp_path)
        and collect_sorted_rows(table.read()) == []
    )

    table.append(create_df(spark, ROW_SCHEMA, [(TODAY, 1, 1)]), batch_id=1)
    written_files = list_parquet_files(tmp_path)
    table.append(create_df(spark, ROW_SCHEMA, [(TODAY, 1, 1)]), batch_id=1)
    assert list_parquet_files(tmp_path) == written_files


def test_replay_writes_missing_partitions_of_partial_batch(spark, tmp_path):
    table = Table(spark, tmp_path, ROW_SCHEMA, "dt")
    batch_rows = [(TODAY, 1, 1), (TOMORROW, 2, 2)]
    table.append(create_df(spark, ROW_SCHEMA, batch_rows[:1]), batch_id=0)
    table.append(create_df(spark, ROW_SCHEMA, batch_rows), batch_id=0)
    assert collect_sorted_rows(table.read()) == batch_rows


def test_upsert_and_replace_leave_other_partitions_unchanged(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ROW_SCHEMA, ["dt", "id"], latest_per_key, "dt")
    table.upsert(
        create_df(
            spark, ROW_SCHEMA, [(TODAY, 1, 1), (TOMORROW, 1, 5), (TOMORROW, 2, 2)]
        )
    )
    todays_files = list_parquet_files(tmp_path / f"dt={TODAY}")
    table.upsert(create_df(spark, ROW_SCHEMA, [(TOMORROW, 1, 3), (TOMORROW, 2, 6)]))
    snapshot_df = table.read()
    table.replace(create_df(spark, ROW_SCHEMA, [(TOMORROW, 3, 0)]))

    assert collect_sorted_rows(snapshot_df) == [
        (TODAY, 1, 1),
        (TOMORROW, 1, 5),
        (TOMORROW, 2, 6),
    ]
    assert collect_sorted_rows(table.read()) == [(TODAY, 1, 1), (TOMORROW, 3, 0)]
    assert list_parquet_files(tmp_path / f"dt={TODAY}") == todays_files
    assert [commit.name for commit in Compactor(table).superseded()] == [
        f"dt={TOMORROW}/commit={n}-{n}" for n in (0, 1)
    ]
    assert "PartitionFilters: [isnotnull(dt" in executed_plan(
        table.read().filter(col("dt") == TODAY)
    )


def test_overwrite_with_empty_df_clears_table(spark, tmp_path):
    tables.overwrite_table(create_df(spark, ROW_SCHEMA, [(TODAY, 1, 1)]), tmp_path)
    assert (
        collect_sorted_rows(
            tables.overwrite_table(create_df(spark, ROW_SCHEMA, []), tmp_path)
        )
        == []
    )


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ROW_SCHEMA, ["id"], latest_per_key)
    table.upsert(create_df(spark, ROW_SCHEMA, [(TODAY, 1, 1)]))
    failing_df = spark.range(9).selectExpr(
        "current_date() AS dt", "id", "if(id = 7, raise_error('poison'), 9L) AS seq"
    )
    with pytest.raises(Exception, match="poison"):
        table.upsert(failing_df)
    assert collect_sorted_rows(table.read()) == [(TODAY, 1, 1)]


@pytest.mark.parametrize("partition", [None, "dt"])
def test_compaction_limits_folder_count_and_keeps_previous_run_files(
    spark, tmp_path, monkeypatch, partition
):
    monkeypatch.setattr(upkeep, "MAX_FOLDERS", 3)
    monkeypatch.setattr(upkeep, "READER_GRACE_SECONDS", 0)

    def open_table():
        return KeyedTable(
            spark, tmp_path, ROW_SCHEMA, ["dt", "id"], sum_per_key, partition
        )

    def sum_per_key(df, keys):
        return df.groupBy(*keys).agg(F.sum("seq").alias("seq"))

    open_table().upsert(create_df(spark, ROW_SCHEMA, [(TODAY, 0, 1)]), batch_id=0)
    previous_run_files = list_parquet_files(tmp_path)
    table = open_table()
    compactor = Compactor(table)
    for batch_id in [1, 2, 3, 3, *range(4, 12)]:
        table.upsert(create_df(spark, ROW_SCHEMA, [(TODAY, batch_id % 2, 1)]), batch_id)
        compactor.tidy()
        assert table.read(before=batch_id).agg(F.sum("seq")).first()[0] == batch_id

    assert collect_sorted_rows(table.read()) == [(TODAY, 0, 6), (TODAY, 1, 6)]
    assert len({Path(uri).parent for uri in table.read().inputFiles()}) <= 3
    assert previous_run_files <= list_parquet_files(tmp_path) and not list(
        tmp_path.glob("**/commit=1-1")
    )


def test_folder_does_not_discard_preexisting_paths(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    Folder(spark, tmp_path).discard("theirs")
    assert (tmp_path / "theirs").exists()


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in uri
        for uri in scratch.materialize(spark.range(3), "numbers").inputFiles()
    )


def test_records_round_trip_through_topic(spark, tmp_path):
    broker = topics.FolderBroker(spark, tmp_path)
    df = create_df(spark, BOUNDARY_SCHEMA, BOUNDARY_ROWS).withColumns(
        {"seq": col("id"), "arrived_at": lit(NOON)}
    )
    for _ in range(2):
        broker.publish(
            topics.to_messages(df, "extremes", BOUNDARY_SCHEMA, key="id"), batch_id=0
        )
    messages_df = broker.topic("extremes").read()
    assert (
        collect_sorted_rows(
            topics.from_messages(messages_df, BOUNDARY_SCHEMA), *BOUNDARY_SCHEMA.names
        )
        == BOUNDARY_ROWS
    )
    assert ("0", '{"id":0}') in collect_sorted_rows(messages_df, "key", "body")
    assert collect_sorted_rows(broker.topic("unused").read()) == []


def test_kafka_records_preserve_seq_and_change_type(spark):
    message = (2**40, at(0.000001), None, "7", '{"id":7}')
    sent_df = topics.to_kafka_records(
        create_df(spark, schemas.MESSAGE, [message]).withColumn("topic", lit("orders"))
    )
    received_df = sent_df.withColumns(
        {"partition": lit(2), "offset": lit(1).cast("long"), "timestamp": lit(at(9))}
    )
    assert collect_sorted_rows(topics.from_kafka_records(received_df)) == [message]

    headerless_df = topics.from_kafka_records(
        received_df.withColumn("headers", when(lit(False), col("headers")))
    )
    assert collect_sorted_rows(headerless_df, "seq", "arrived_at") == [
        (topics.MAX_KAFKA_PARTITIONS + 2, at(9))
    ]
