"""Approximate aggregations using mergeable sketches of bounded size. Only the sketches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    trunc,
)

from tillflow.functions.nulls import is_non_empty
from tillflow.functions.times import utc_day
from tillflow.operators.sketches import sketch_per_group
from tillflow.schemas import MONEY
from tillflow.session import get_shuffle_partitions
from tillflow.sources.scratch import materialize

# Standard errors: 0.6% for the device sketch and 0.8% for the buyer sketch, which is exact up to 2^14 buyers.
DEVICE_SKETCH_BITS = 15
BUYER_SKETCH_BITS = 14
# Rank errors: under 0.1% for amounts and 0.02% for gaps.
AMOUNT_SKETCH_SIZE = 4096
GAP_SKETCH_SIZE = 16_384
# Count error is at most 3.5 / 16384, or 0.02%, of the daily log count.
MAX_TRACKED_DEVICES = 10_000
BRANDS_PER_TILE = 16


def build_device_sketches(launches: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of device ids per day and channel."""
    device_sketch = hll_sketch_agg("mid", DEVICE_SKETCH_BITS)
    return sketch_per_group(
        launches, ["dt", "ch"], device_sketch, hll_union_agg("sketch")
    ).drop("rows")


def estimate_active_devices(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and monthly distinct devices per channel by merging the daily sketches."""
    period_starts = {
        "day": col("dt"),
        "week": trunc("dt", "week"),
        "month": trunc("dt", "month"),
    }
    periods = sketches.withColumns(period_starts).unpivot(
        ["ch", "sketch"], list(period_starts), "period", "period_start"
    )
    return periods.groupBy("period", "period_start", "ch").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("devices")
    )


def estimate_brand_overlap(purchases: DataFrame) -> DataFrame:
    """Estimate the buyer union and intersection sizes for each brand pair, using one theta sketch per brand.

    The result is a triangular matrix with one entry per brand pair, regardless of the number of buyers. It is
    computed in square tiles, so a task only needs the sketches of two small blocks of brands.
    """
    buyer_sketch = theta_sketch_agg("user_id", BUYER_SKETCH_BITS)
    per_brand = sketch_per_group(
        purchases, ["tm_id"], buyer_sketch, theta_union_agg("sketch", BUYER_SKETCH_BITS)
    )
    sketches = materialize(per_brand, "brand-buyers")
    num_blocks = sketches.count() // BRANDS_PER_TILE + 1

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        tiled = sketches.select(
            col("tm_id").alias(f"tm_{suffix}"),
            col("sketch").alias(f"buyers_{suffix}"),
            pmod(F.hash("tm_id"), num_blocks).alias(f"run_{suffix}"),
            explode(sequence(lit(0), lit(num_blocks - 1))).alias(f"run_{other_suffix}"),
        )
        return tiled.repartition(
            get_shuffle_partitions(sketches.sparkSession), "run_a", "run_b"
        )

    brand_pairs = (
        build_join_side("a", "b")
        .join(build_join_side("b", "a").hint("merge"), ["run_a", "run_b"])
        .filter("tm_a < tm_b")
    )
    return brand_pairs.select(
        "tm_a",
        "tm_b",
        theta_sketch_estimate(
            theta_union("buyers_a", "buyers_b", BUYER_SKETCH_BITS)
        ).alias("either_buyers"),
        theta_sketch_estimate(theta_intersection("buyers_a", "buyers_b")).alias(
            "shared_buyers"
        ),
    )


def estimate_order_value_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate daily payment percentiles. The sketch stores integer cents, so each result is an actual paid amount."""
    cents = (col("final_total_amount") * 100).cast("bigint")
    quantiles = _estimate_daily_quantiles(
        orders, "create_time", cents, percentiles, 100, AMOUNT_SKETCH_SIZE
    )
    amount = (col("value").cast("decimal(20,0)") / 100).cast(MONEY)
    return quantiles.withColumn("value", amount).toDF("dt", "pct", "orders", "amount")


def estimate_arrival_gap_quantiles(
    pairs: DataFrame, permilles: Sequence[int] = (500, 900, 950, 990, 999)
) -> DataFrame:
    """Estimate daily quantiles of the arrival gap, in milliseconds, between an order and each of its lines."""
    gap_ms = expr("abs(unix_micros(line_at) - unix_micros(order_at)) div 1000")
    quantiles = _estimate_daily_quantiles(
        pairs, "order_at", gap_ms, permilles, 1000, GAP_SKETCH_SIZE
    )
    return quantiles.toDF("dt", "permille", "pairs", "gap_ms")


def estimate_heavy_hitter_devices(
    logs: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return devices estimated to produce at least ``min_share`` of a day's logs, using a frequent-items sketch."""
    top_k = int(1 / min_share) + 1
    max_tracked = max(MAX_TRACKED_DEVICES, top_k)
    daily_sketches = sketch_per_group(
        logs.filter(is_non_empty("mid")).withColumn("dt", utc_day("arrived_at")),
        ["dt"],
        build=expr(f"approx_top_k_accumulate(mid, {max_tracked})"),
        merge=expr(f"approx_top_k_combine(sketch, {max_tracked})"),
    )
    top_devices = inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    estimated = daily_sketches.select(
        "dt", top_devices.alias("mid", "logs"), col("rows").alias("day_logs")
    )
    return estimated.filter(col("logs") >= col("day_logs") * min_share)


def _estimate_daily_quantiles(
    df: DataFrame,
    time_column: str,
    value: Column,
    ranks: Sequence[int],
    rank_scale: int,
    sketch_size: int,
) -> DataFrame:
    """Return ``(dt, rank, rows, value)`` per rank and day of ``time_column``, over the non-null integer values."""
    daily_sketches = sketch_per_group(
        df.select(utc_day(time_column).alias("dt"), value.alias("value")).filter(
            isnotnull("value")
        ),
        ["dt"],
        build=kll_sketch_agg_bigint("value", sketch_size),
        merge=kll_merge_agg_bigint("sketch", sketch_size),
    )
    quantiles = kll_sketch_get_quantile_bigint(
        "sketch", lit([rank / rank_scale for rank in ranks])
    )
    per_rank = explode(map_from_arrays(lit(list(ranks)), quantiles)).alias(
        "rank", "value"
    )
    return daily_sketches.select("dt", "rows", per_rank).select(
        "dt", "rank", "rows", "value"
    )
