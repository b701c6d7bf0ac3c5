"""The shop's input feeds and the cleaned views that jobs and reports build on."""

import datetime
from collections.abc import Collection
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from tillflow import schemas
from tillflow.functions.times import utc_day
from tillflow.plans import dimensions, enrichment, facts, first_orders, logs, payments
from tillflow.session import apply_defaults
from tillflow.sources.feeds import Feed, ParquetFeed, create_empty_df
from tillflow.sources.scratch import materialize
from tillflow.sources.topics import (
    Broker,
    ChangeFeed,
    FolderBroker,
    KafkaBroker,
    StartingOffsets,
)

RAW_FEEDS = ("log_request", "cdc_event")


class CollectedLogs(Feed):
    """The union of the log collector's launch and event topics, parsed as typed logs."""

    def __init__(self, broker: Broker):
        self.launches = broker.topic(logs.LAUNCH_TOPIC)
        self.events = broker.topic(logs.EVENT_TOPIC)

    def stream(self) -> DataFrame:
        return logs.to_typed_logs(self.launches.stream().union(self.events.stream()))

    def read(self) -> DataFrame:
        return logs.to_typed_logs(self.launches.read().union(self.events.read()))


class Shop:
    """Named input feeds with the schemas of ``schemas.INPUTS``. An input without a feed reads as empty."""

    def __init__(self, spark: SparkSession, feeds: dict[str, Feed]):
        apply_defaults(spark)
        self.spark = spark
        self.feeds = feeds

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        location: "Location",
        batch_limit: int | None = None,
        group: str | None = None,
        start: StartingOffsets = "earliest",
    ) -> "Shop":
        """Create a shop from a directory of ``<name>.parquet`` inputs, ``kafka://<servers>`` or ``topics:<folder>``.

        ``batch_limit`` is the maximum number of files or Kafka messages per micro-batch. ``group`` and ``start`` are
        passed to ``KafkaBroker``.
        """
        if isinstance(location, Shop):
            return location
        location = str(location)
        if location.startswith("kafka://"):
            return cls.on(
                spark,
                KafkaBroker(
                    spark, location.removeprefix("kafka://"), batch_limit, group, start
                ),
            )
        if location.startswith("topics:"):
            return cls.on(spark, FolderBroker(spark, location.removeprefix("topics:")))
        feeds = {
            name: ParquetFeed(
                spark, f"{location.rstrip('/')}/{name}.parquet", schema, batch_limit
            )
            for name, schema in schemas.INPUTS.items()
        }
        return cls(spark, feeds)

    @classmethod
    def on(cls, spark: SparkSession, broker: Broker) -> "Shop":
        """Create a shop from a broker's topics: raw feeds under their own names, collected logs and CDC events."""
        raw_feeds = {name: broker.topic(name) for name in RAW_FEEDS}
        cdc_feeds = {
            table: ChangeFeed(broker, table) for table in schemas.CAPTURED_TABLES
        }
        return cls(spark, raw_feeds | cdc_feeds | {"app_log": CollectedLogs(broker)})

    def only(self, names: Collection[str]) -> "Shop":
        """Return a shop with only the named feeds, to skip inputs that cannot affect the result."""
        return Shop(self.spark, {name: self.feeds[name] for name in names})

    def stream(self, name: str) -> DataFrame:
        return self._ready_to_parse(name, self.feeds[name].stream())

    def log_stream(self) -> DataFrame:
        return logs.flatten_logs(self.stream("app_log"))

    def table(self, name: str) -> DataFrame:
        """Read all rows received so far for an input."""
        if name not in self.feeds:
            return create_empty_df(self.spark, schemas.INPUTS[name])
        return self._ready_to_parse(name, self.feeds[name].read())

    def current(self, table: str) -> DataFrame:
        """Return a dimension's current rows, with the primary key renamed to ``id``."""
        key = schemas.primary_key(table)
        return dimensions.get_latest_changes(self.table(table), key).withColumnRenamed(
            key, "id"
        )

    def parent_changes(self) -> dict[str, DataFrame]:
        """Return the CDC records for categories, product families and brands, keyed by table name."""
        return {
            parent.table: self.table(parent.table) for parent in dimensions.SKU_PARENTS
        }

    def named_skus(self) -> DataFrame:
        """Return the current SKUs with parent names denormalized as of each SKU's last change."""
        return dimensions.add_sku_parent_names(
            self.current("sku_info"), self.parent_changes()
        )

    def users(self, as_of: datetime.date) -> DataFrame:
        return dimensions.label_users(self.current("user_info"), as_of)

    @cached_property
    def logs(self) -> DataFrame:
        return logs.flatten_logs(self.table("app_log"))

    @cached_property
    def launches(self) -> DataFrame:
        return logs.launches(self.logs)

    @cached_property
    def orders(self) -> DataFrame:
        """Deduplicated orders, with the order date as ``dt``."""
        return facts.deduplicate_orders(self.table("order_info")).withColumn(
            "dt", utc_day("create_time")
        )

    @cached_property
    def lines(self) -> DataFrame:
        return facts.deduplicate_lines(self.table("order_detail"))

    @cached_property
    def flagged_orders(self) -> DataFrame:
        """Orders with ``if_first_order`` computed over the full history."""
        return self._flagged(self.orders)

    def shares(self) -> DataFrame:
        """Return all order lines with their SKU, order time and allocated payment."""
        return payments.compute_line_revenue(
            self.orders, self.lines, sizes=self.table("order_detail")
        )

    def shares_between(self, start: Column, end: Column) -> DataFrame:
        """Return ``shares`` for orders placed in ``[start, end)``, skipping the rest of the history."""
        orders, raw_lines = facts.filter_by_order_time(
            self.table("order_info"), self.table("order_detail"), start, end
        )
        return payments.compute_line_revenue(
            orders, facts.deduplicate_lines(raw_lines), sizes=raw_lines
        )

    def wide_lines(self, as_of: datetime.date) -> DataFrame:
        """Build the wide table over the full history, using current dimension values."""
        # Flagging reads the orders twice, so materialize them to avoid repeating the deduplication.
        flagged = self._flagged(
            materialize(self.orders.drop("expire_time", "operate_time"), "orders")
        )
        orders = enrichment.enrich_orders(
            flagged, self.current("base_province"), self.users(as_of)
        )
        allocated = payments.allocate_historical_payments(
            orders, self.lines, sizes=self.table("order_detail")
        )
        return enrichment.wide_lines(
            enrichment.with_sku_columns(
                allocated, self.named_skus(), *schemas.SKU_LINEAGE.names
            )
        )

    def _flagged(self, orders: DataFrame) -> DataFrame:
        return first_orders.flag_first_orders(
            orders, first_orders.find_new_buyers(orders, self.table("user_state"))
        )

    def _ready_to_parse(self, name: str, df: DataFrame) -> DataFrame:
        return self.feeds[name].spread(df) if name in RAW_FEEDS else df


# A query's input location: any string that ``Shop.at`` accepts, or an existing ``Shop``.
Location = str | Shop
