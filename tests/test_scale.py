"""Tests for the physical plan properties that determine how jobs scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tests.support import TODAY, executed_plan, collect_sorted_rows
from tillflow.functions.times import start_of_day
from tillflow.operators import joins
from tillflow.operators.baskets import Baskets
from tillflow.operators.picking import first_per_key
from tillflow.operators.ranges import Ranges
from tillflow.operators.running import OrderedGroups
from tillflow.plans import facts
from tillflow.shop import Shop


@pytest.fixture
def cluster(spark):
    """Return a session with auto-broadcast joins disabled and a 20 KB skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    return session


def make_skewed_df(spark):
    return spark.range(0, 360_000, 1, 8).selectExpr(
        "xxhash64(id) AS step", "if(id % 3 = 0, 0, id % 5000) AS key"
    )


def test_lookup_join_uses_skew_join_against_aggregate(cluster):
    facts_df = make_skewed_df(cluster)
    joined_df = joins.lookup_join(facts_df, facts_df.groupBy("key").count(), "key")
    assert "skew=true" in executed_plan(joined_df.agg(F.max("step"), F.max("count")))


@pytest.mark.parametrize("step", ["step", "0"], ids=["distinct", "copies"])
def test_hot_key_is_detected_and_split_into_balanced_ranges(cluster, step):
    df = make_skewed_df(cluster).withColumn("step", expr(step))
    assert OrderedGroups.sized_by(df.filter("key > 0"), "key", ["step"]).hot is None
    ranges_df = OrderedGroups.sized_by(df, "key", ["step"]).arrange(df).drop("step")
    assert (
        ranges_df.groupBy(*ranges_df.columns).count().agg(F.max("count")).first()[0]
        < 360_000 / 16
    )


def test_large_basket_is_not_expanded_into_pairs(spark):
    large_basket_df = spark.range(200_000).selectExpr("0L AS cart", "id AS thing")
    baskets = Baskets(
        large_basket_df.union(spark.range(3).selectExpr("1L", "id - 1")),
        "cart",
        "thing",
    )
    assert collect_sorted_rows(
        baskets.repeated_pairs(), "item_a", "item_b", "baskets"
    ) == [(0, 1, 2)]
    assert collect_sorted_rows(baskets.neighbour_counts().filter("item < 3")) == [
        (-1, 2),
        (0, 200_000),
        (1, 200_000),
        (2, 199_999),
    ]


def test_overlapping_large_baskets_are_not_expanded_into_pairs(spark):
    large_baskets_df = spark.range(200_000).selectExpr(
        "explode(if(id < 150000, array(0L, 1L), array(1L, 2L))) AS cart", "id"
    )
    extra_items_df = spark.sql(
        "VALUES (0L, -2L), (3L, -1L), (3L, -2L), (3L, 0L), (3L, 199999L)"
    )
    counts_df = (
        Baskets(large_baskets_df.union(extra_items_df), "cart", "id")
        .neighbour_counts()
        .filter("item < 2 OR item > 199997")
    )
    assert dict(collect_sorted_rows(counts_df)) == {
        -2: 150_002,
        -1: 3,
        0: 200_001,
        1: 200_000,
        199_998: 199_999,
        199_999: 200_001,
    }


def test_wide_backfill_deduplicates_orders_once(spark, small):
    wide_df = Shop.at(spark, small).wide_lines(TODAY)
    assert not any("order_info" in uri for uri in wide_df.inputFiles())


def test_outliers_do_not_widen_ranges(spark):
    ids_df = spark.range(5_000_000, 5_003_000).union(
        spark.sql("VALUES (4500000L), (-9223372036854775808L), (NULL)")
    )
    assert Ranges.of(ids_df, "id") == Ranges(
        [(-(2**63), -(2**63)), (4_500_000, 4_500_000), (5_000_000, 5_002_999)], 3002
    )
    sparse_ids_df = spark.range(20_000).selectExpr("xxhash64(id) AS id")
    ranges = Ranges.of(sparse_ids_df, "id")
    assert (
        len(ranges.bounds) <= 64
        and sparse_ids_df.filter(ranges.hold("id")).count() == ranges.count == 20_000
    )


def test_first_per_key_deduplicates_before_shuffle(cluster):
    plan = executed_plan(first_per_key(make_skewed_df(cluster), ["key"], ["step"]))
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit .* Partial", plan
    )


def test_daily_report_prunes_order_lines_with_predicate_pushdown(spark, medium):
    shop = Shop.at(spark, medium)
    source_dfs = shop.table("order_info"), shop.table("order_detail")
    _, lines_df = facts.filter_by_order_time(
        *source_dfs, start_of_day(TODAY), start_of_day(TODAY, 1)
    )
    assert 0 < lines_df.count() < shop.lines.count() / 5
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(id", executed_plan(lines_df)
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(10_000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_filter_by_keys_broadcasts_only_below_size_limit(
    cluster, monkeypatch, limit, join
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEY_BYTES", limit)
    df = cluster.range(100).selectExpr("-id AS value", "nullif(id, 5) AS key")
    filtered_df = joins.filter_by_keys(
        df, cluster.range(4, 7).selectExpr("nullif(id, 6) AS key")
    )
    assert join in executed_plan(filtered_df)
    assert collect_sorted_rows(filtered_df) == [(-4, 4)]
