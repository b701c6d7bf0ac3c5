"""Tests that task count grows with input volume while task size stays bounded."""

import threading

import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    expr,
    least,
    lit,
    spark_partition_id,
    timestamp_seconds,
)

from tests.support import (
    NOON,
    TODAY,
    PipelineHarness,
    make_order_line,
    collect_sorted_rows,
)
from tillflow import schemas
from tillflow.operators import skew
from tillflow.operators.running import OrderedGroups
from tillflow.plans import audits
from tillflow.session import get_shuffle_partitions, run_concurrently
from tillflow.shop import Shop
from tillflow.streaming.runs import computed_once

# A synthetic 1 KB SKU name that compresses poorly.
LONG_SKU_NAME_EXPR = "array_join(transform(sequence(0, 7), n -> sha2(string(id * 8 + n), 512)), '') AS sku_name"


@pytest.fixture
def inbox(spark, tmp_path) -> PipelineHarness:
    """Return a pipeline harness with an isolated session and auto-broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return PipelineHarness(session, tmp_path)


@pytest.fixture
def tiny_tasks(monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1000, raising=False)


def count_rows_by(group_key: Column, df: DataFrame) -> list[int]:
    return [
        row["count"]
        for row in df.select(group_key.alias("part")).groupBy("part").count().collect()
    ]


def write_generated_rows(
    inbox: PipelineHarness,
    table: str,
    num_rows: int,
    *column_exprs: str,
    num_files: int = 8,
) -> None:
    """Append rows with sequential ids starting at 0, with creation and arrival times set to noon."""
    generated_df = inbox.spark.range(0, num_rows, 1, num_files).selectExpr(
        "id", "id AS seq", *column_exprs
    )
    timestamped_df = generated_df.withColumns(
        {"arrived_at": lit(NOON), "create_time": lit(NOON)}
    )
    timestamped_df.to(schemas.INPUTS[table]).write.mode("append").parquet(
        f"{inbox.path}/{table}.parquet"
    )


@pytest.mark.parametrize(("own", "most"), [(None, 4), ("1g", 4), ("1m", 1)])
def test_backlog_read_limits_files_per_partition(inbox, own, most):
    conf_key = "spark.sql.files.maxPartitionBytes"
    partition_sizes = []
    if own:
        inbox.spark.conf.set(conf_key, own)
    for line_id in range(40):
        inbox.deliver("order_detail", make_order_line(line_id, 1))
    with inbox.run() as run:
        lines_df = Shop.at(inbox.spark, inbox.path).stream("order_detail")
        run.start(
            "lines",
            lines_df,
            lambda batch_df, _: partition_sizes.extend(
                count_rows_by(spark_partition_id(), batch_df)
            ),
        )
    assert sum(partition_sizes) == 40 and max(partition_sizes) <= most
    assert inbox.spark.conf.get(conf_key, None) == own


def test_large_group_is_sorted_in_tasks_of_bounded_size(inbox, tiny_tasks):
    df = inbox.spark.range(30_000).selectExpr("0 AS key", "id AS step")
    groups = OrderedGroups.sized_by(df, "key", ["step"])
    running_counts_df = groups.before(
        groups.arrange(df), ahead=(F.sum, lit(1))
    ).withColumn("task", spark_partition_id())
    correct_row_count = count_if(expr("coalesce(ahead, 0) = step")).alias("rows")
    task_sizes = [
        task.rows
        for task in running_counts_df.groupBy("task").agg(correct_row_count).collect()
    ]
    assert sum(task_sizes) == 30_000 and max(task_sizes) < 6000


def test_duplicates_across_tasks_count_as_one_message(inbox, tiny_tasks):
    seq = least("id", lit(20_000))
    arrived_at = timestamp_seconds(seq + int(NOON.timestamp()))
    messages_df = inbox.spark.range(0, 30_000, 1, 12).select(
        seq.alias("seq"), arrived_at.alias("arrived_at")
    )
    assert collect_sorted_rows(
        audits.audit_delivery_quality({"orders": messages_df})
    ) == [("orders", TODAY, 20_001, 9999, 0, 1000)]


def test_shuffle_partitions_are_sized_for_largest_active_batch(inbox, tiny_tasks):
    spark, partition_counts = inbox.spark, []
    start_barrier = threading.Barrier(2, timeout=60)
    large_batch_done = threading.Event()

    def run_large_batch():
        computed_once(
            lambda *_: (
                start_barrier.wait(),
                partition_counts.append(get_shuffle_partitions(spark)),
            )
        )(spark.range(9000), 0)
        large_batch_done.set()

    def process_small_batch(*_):
        start_barrier.wait()
        large_batch_done.wait(60)
        partition_counts.append(get_shuffle_partitions(spark))

    run_concurrently(
        spark,
        run_large_batch,
        lambda: computed_once(process_small_batch)(spark.range(5000), 0),
    )
    assert [*partition_counts, get_shuffle_partitions(spark)] == [9, 5, 2]
