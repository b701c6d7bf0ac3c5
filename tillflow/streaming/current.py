"""Processing-time enrichment of orders and lines from the current state of the dimension tables.

This is the cheaper approach: it reads no dimension topics, keeps no version history and never revises a row. Results
therefore depend on the progress of the dimension jobs, whereas ``streaming.orders`` joins as of a fact's arrival time.
"""

import datetime
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillflow import schemas
from tillflow.plans import enrichment
from tillflow.plans.facts import REQUIRED_LINE_COLUMNS, REQUIRED_ORDER_COLUMNS
from tillflow.schemas import select_fields
from tillflow.shop import Shop
from tillflow.sources.feeds import BatchFeed, Feed, InterleavedInput, interleave_inputs
from tillflow.sources.topics import to_messages
from tillflow.streaming.dimensions import get_dimension_table, maintain_all_dimensions
from tillflow.streaming.orders import build_deduplicated_feed
from tillflow.streaming.runs import Run, computed_once

ORDER_TOPIC = "DWD_ORDER_INFO_CURRENT"
LINE_TOPIC = "DWD_ORDER_DETAIL_CURRENT"
ORDER_MESSAGE = select_fields(
    schemas.ENRICHED_ORDER, *set(schemas.ENRICHED_ORDER.names) - {"if_first_order"}
)


def build_deduplicated_fact_feeds(run: Run, shop: Shop) -> dict[str, Feed]:
    """Build feeds of the first valid delivery of each order and line, with all columns, keyed by input name."""
    with run.stage():
        return {
            table: build_deduplicated_feed(
                run, f"whole_{table}", shop.stream(table), required
            )
            for table, required in {
                "order_info": REQUIRED_ORDER_COLUMNS,
                "order_detail": REQUIRED_LINE_COLUMNS,
            }.items()
        }


def enrich_from_tables(
    run: Run, fact_feeds: Mapping[str, Feed], dimension_dir: str
) -> None:
    """Enrich the deduplicated ``fact_feeds`` from the current tables in ``dimension_dir`` and publish the results."""

    def read_dim(table: str, facts: DataFrame, join_key: str) -> DataFrame:
        return get_dimension_table(run.spark, dimension_dir, table).read(
            matching=facts.select(col(join_key).alias("id"))
        )

    def publish_orders(orders: DataFrame, batch_id: int) -> None:
        provinces = read_dim("base_province", orders, "province_id")
        users = read_dim("user_info", orders, "user_id")
        enriched = enrichment.enrich_orders(orders, provinces, users)
        run.broker.publish(
            to_messages(enriched, ORDER_TOPIC, ORDER_MESSAGE, key="id"), batch_id
        )

    def publish_lines(lines: DataFrame, batch_id: int) -> None:
        enriched = enrichment.with_sku_columns(
            lines, read_dim("sku_info", lines, "sku_id"), *schemas.SKU_LINEAGE.names
        )
        run.broker.publish(
            to_messages(enriched, LINE_TOPIC, schemas.ENRICHED_LINE, key="id"), batch_id
        )

    run.start(
        "current_orders",
        fact_feeds["order_info"].stream(),
        computed_once(publish_orders),
    )
    run.start(
        "current_lines",
        fact_feeds["order_detail"].stream(),
        computed_once(publish_lines),
    )


def replay_in_two_phases(
    run: Run, shop: Shop, dimension_dir: str, cutoff: Column, as_of: datetime.date
) -> None:
    """Run the dimension jobs and then enrichment on messages that arrived before ``cutoff``; repeat for the rest."""
    if run.every:
        raise ValueError(
            "A replay has an end. To keep enriching, run this job as the last stage only."
        )
    feeds = build_deduplicated_fact_feeds(run, shop) | {
        table: shop.feeds[table] for table in schemas.DIMENSION_TABLES
    }
    messages = interleave_inputs({name: feed.stream() for name, feed in feeds.items()})
    replay_feed = BatchFeed(run.spark, run.progress / "released", messages.schema)
    replay_shop = Shop(
        run.spark,
        {
            name: InterleavedInput(replay_feed, name, schemas.INPUTS[name])
            for name in feeds
        },
    )

    def load_phase(phase: int, predicate: Column) -> None:
        run.start(
            f"phase_{phase}",
            messages.filter(predicate),
            lambda df, batch_id: replay_feed.append(df, 2 * batch_id + phase),
        )

    for phase, predicate in enumerate(
        [col("arrived_at") < cutoff, col("arrived_at") >= cutoff], start=1
    ):
        with run.stage():
            load_phase(phase, predicate)
        with run.stage():
            maintain_all_dimensions(run, replay_shop, as_of, dimension_dir)
        with run.stage():
            enrich_from_tables(run, replay_shop.feeds, dimension_dir)
