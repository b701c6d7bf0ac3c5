"""Jobs that process the order stream and the order line stream independently."""

import datetime
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_format,
    expr,
    isnotnull,
    lit,
    struct,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    window,
)
from pyspark.sql.types import StructType

from tillflow import schemas
from tillflow.functions.documents import serialize_document
from tillflow.functions.money import sum_or_zero
from tillflow.functions.nulls import all_not_null, missing_field_reason
from tillflow.functions.times import utc_day
from tillflow.operators.joins import lookup_join
from tillflow.operators.picking import first_per_key, latest_per_key
from tillflow.operators.ranges import Ranges
from tillflow.operators.spans import with_session_start
from tillflow.plans import enrichment, first_orders
from tillflow.plans.dimensions import label_users
from tillflow.plans.facts import REQUIRED_LINE_COLUMNS, REQUIRED_ORDER_COLUMNS
from tillflow.schemas import (
    BOOL,
    DATE,
    LONG,
    MONEY,
    MONEY_SUM,
    TEXT,
    TIME,
    build_schema,
)
from tillflow.shop import Shop
from tillflow.sources.feeds import BatchFeed
from tillflow.sources.scratch import cached
from tillflow.sources.tables import KeyedTable, Table
from tillflow.streaming.deliveries import StreamDeduplicator
from tillflow.streaming.lookups import SKU_PARENT_KEYS, Lookups, start_with_lookups
from tillflow.streaming.revisions import (
    RevisionTable,
    to_revision_messages,
    compute_revisions,
)
from tillflow.streaming.runs import BatchHandler, Run, computed_once

# Output topics for enriched orders and lines. Downstream consumers subscribe to these names.
ORDER_TOPIC = "DWD_ORDER_INFO"
LINE_TOPIC = "DWD_ORDER_DETAIL"
# Maps each of an order's dimension tables to the foreign key column that references it.
ORDER_FOREIGN_KEYS = {"base_province": "province_id", "user_info": "user_id"}

ORDER_DOCUMENT = build_schema(
    dt=DATE,
    id=LONG,
    day_label=TEXT,
    seq=LONG,
    user_id=LONG,
    order_status=TEXT,
    final_total_amount=MONEY,
    document=TEXT,
)
DELIVERY = build_schema(seq=LONG, order_id=LONG, id=LONG, sku_id=LONG, arrived_at=TIME)
WINDOW_METRICS = build_schema(
    window_start=TIME, window_end=TIME, orders=LONG, buyers=LONG, amount=MONEY_SUM
)


def get_purchase_state_table(
    spark: SparkSession, output_dir: str, initial_state: DataFrame
) -> KeyedTable:
    """Return the table that tracks which users have ordered, seeding it from ``initial_state`` if it is empty."""
    merge = first_orders.merge_purchase_state
    state = KeyedTable(
        spark,
        f"{output_dir}/purchase_state",
        schemas.PURCHASE_STATE,
        ["user_id"],
        merge,
    )
    if state.is_empty():
        state.append(initial_state)
    return state


def enrich_orders(run: Run, shop: Shop, as_of: datetime.date) -> Table:
    """Store and publish each order with its first-order flag, province and buyer, re-emitting it if any is revised.

    The purchase state records which order was a buyer's first, not just that there was one, and is written last. A
    replayed batch therefore produces the same flags.
    """
    job = "order_enrichment"
    stream = shop.stream("order_info")
    state = run.tend(
        get_purchase_state_table(run.spark, run.output.path, shop.table("user_state"))
    )
    target = run.tend(
        _get_enriched_table(run, "enriched_orders", schemas.ENRICHED_ORDER)
    )
    deduplicator = StreamDeduplicator(run, job, stream.schema, passed=target)

    def enrich(orders: DataFrame, lookups: Lookups) -> DataFrame:
        provinces, users = lookups.changes_of(ORDER_FOREIGN_KEYS, orders).values()
        return enrichment.enrich_orders_on_arrival(
            orders, provinces, label_users(users, as_of)
        )

    def process_batch(new_orders: DataFrame, lookups: Lookups) -> None:
        with cached(
            first_orders.compute_purchase_state(
                new_orders, state.read(matching=new_orders.select("user_id"))
            )
        ) as buyers:
            orders = first_orders.flag_first_orders(new_orders, buyers)
            demoted = buyers.selectExpr("displaced_id AS id", "'0' AS demoted").filter(
                isnotnull("id")
            )
            stale = lookups.outdated(
                target, also=demoted.select("id"), before=lookups.batch_id
            )
            if stale is not None:
                first_order_flag = coalesce("demoted", "if_first_order")
                to_reprocess = stale.join(demoted, "id", "left").withColumn(
                    "if_first_order", first_order_flag
                )
                orders = orders.union(to_reprocess.select(*orders.columns))
            publish = _make_revision_publisher(run, ORDER_TOPIC, schemas.ENRICHED_ORDER)
            _write_revisions(
                run, target, enrich(orders, lookups), stale, lookups.batch_id, publish
            )
            state.append(buyers.filter("is_new"))

    start_with_lookups(
        run,
        job,
        stream,
        REQUIRED_ORDER_COLUMNS,
        shop,
        ORDER_FOREIGN_KEYS,
        _with_deduplication(deduplicator, process_batch),
    )
    return target


def enrich_lines(run: Run, shop: Shop) -> Table:
    """Store and publish each line with its SKU's SPU, brand and category, re-emitting it if any is revised."""
    target = _get_enriched_table(run, "enriched_lines", schemas.ENRICHED_LINE)

    def enrich(lines: DataFrame, lookups: Lookups) -> DataFrame:
        skus = lookups.changes_for("sku_info", lines)
        return enrichment.enrich_lines_on_arrival(
            lines, skus, lookups.changes_of(SKU_PARENT_KEYS, skus)
        )

    foreign_keys = {"sku_info": "sku_id"} | SKU_PARENT_KEYS
    publish = _make_revision_publisher(run, LINE_TOPIC, schemas.ENRICHED_LINE)
    maintain_enriched_facts(
        run,
        "line_enrichment",
        shop.stream("order_detail"),
        REQUIRED_LINE_COLUMNS,
        shop,
        foreign_keys,
        target,
        enrich,
        publish,
    )
    return target


def maintain_enriched_facts(
    run: Run,
    job: str,
    facts: DataFrame,
    required_columns: Sequence[str],
    shop: Shop,
    foreign_keys: Mapping[str, str],
    target: Table,
    enrich: Callable[[DataFrame, Lookups], DataFrame],
    sink: BatchHandler,
) -> None:
    """Apply ``enrich`` to each fact's first delivery and write the resulting revisions to ``target`` and ``sink``."""

    def process_batch(new_facts: DataFrame, lookups: Lookups) -> None:
        stale = lookups.outdated(target, before=lookups.batch_id)
        to_enrich = (
            new_facts
            if stale is None
            else new_facts.union(stale.select(*new_facts.columns))
        )
        _write_revisions(
            run, target, enrich(to_enrich, lookups), stale, lookups.batch_id, sink
        )

    deduplicator = StreamDeduplicator(run, job, facts.schema, passed=run.tend(target))
    start_with_lookups(
        run,
        job,
        facts,
        required_columns,
        shop,
        foreign_keys,
        _with_deduplication(deduplicator, process_batch),
    )


def build_deduplicated_order_feed(run: Run, shop: Shop) -> BatchFeed:
    """Build a feed of each order's first valid delivery, for jobs that need only its keys and amounts."""
    orders = shop.stream("order_info").select(
        *schemas.POSITION.names,
        *REQUIRED_ORDER_COLUMNS,
        "user_id",
        "final_total_amount",
        "original_total_amount",
    )
    return build_deduplicated_feed(
        run, "distinct_orders", orders, REQUIRED_ORDER_COLUMNS
    )


def build_deduplicated_line_feed(run: Run, shop: Shop) -> BatchFeed:
    """Build a feed with the keys and amounts of each line's first valid delivery."""
    lines = shop.stream("order_detail").select(
        *schemas.POSITION.names, *REQUIRED_LINE_COLUMNS, "order_price", "sku_num"
    )
    return build_deduplicated_feed(run, "distinct_lines", lines, REQUIRED_LINE_COLUMNS)


def store_order_documents(run: Run, orders: DataFrame) -> KeyedTable:
    """Upsert each order as a JSON document, partitioned by order date. A redelivery replaces the document."""
    table = KeyedTable(
        run.spark,
        run.output / "order_documents",
        ORDER_DOCUMENT,
        ["dt", "id"],
        latest_per_key,
        partition="dt",
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        documents = batch.withColumns(
            {
                "dt": utc_day("create_time"),
                "document": serialize_document(schemas.ORDER.names),
            }
        )
        table.upsert(
            documents.withColumn("day_label", date_format("dt", "yyyyMMdd")), batch_id
        )

    run.start(
        "order_documents",
        orders,
        process_batch,
        reject=missing_field_reason(REQUIRED_ORDER_COLUMNS),
    )
    return run.tend(table)


def aggregate_sliding_order_windows(
    run: Run, orders: DataFrame, window_seconds: int = 15, slide_seconds: int = 5
) -> Table:
    """Maintain the order count, distinct buyer count and amount paid per sliding window of deduplicated orders.

    Distinct counts are not additive, so each batch recomputes the affected windows using nearby stored orders.
    """
    job = "sliding_orders"
    stream = orders.select(
        unix_seconds("arrived_at").alias("second"), "user_id", "final_total_amount"
    )
    history = run.tend(
        Table(
            run.spark, run.progress / f"{job}/arrivals", stream.schema, keys=["second"]
        )
    )
    table = run.tend(
        RevisionTable(run.spark, run.output / job, WINDOW_METRICS, ["window_start"])
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        nearby_orders = history.read(
            where=Ranges.of(batch, "second", block_bits=5).hold(
                "second", window_seconds
            ),
            before=batch_id,
        )
        combined = batch.withColumn("is_new", lit(True)).unionByName(
            nearby_orders, allowMissingColumns=True
        )
        windows = combined.groupBy(
            window(
                timestamp_seconds("second"),
                f"{window_seconds} seconds",
                f"{slide_seconds} seconds",
            )
        ).agg(
            count("*").alias("orders"),
            count_distinct("user_id").alias("buyers"),
            sum_or_zero("final_total_amount").alias("amount"),
            F.max("is_new").alias("is_new"),
        )
        updated = (
            windows.filter("is_new")
            .select("window.*", "orders", "buyers", "amount")
            .toDF(*WINDOW_METRICS.names)
        )
        changes = compute_revisions(updated, None, table.keys, batch_id)
        run.together(
            lambda: table.append(changes, batch_id),
            lambda: history.append(batch, batch_id),
        )

    run.start(job, stream, computed_once(process_batch))
    return table


def drop_redelivered_lines(
    run: Run, lines: DataFrame, idle_seconds: int = 600
) -> Table:
    """Store each delivery with a ``passed`` flag, which is false if its order's session already has that line id.

    An order's session consists of its deliveries since it was last idle for longer than ``idle_seconds``.
    An expired session is only reloaded by a batch that contains a late delivery from that period.
    """
    job = "line_deliveries"
    gap_us = idle_seconds * 1_000_000
    schema = build_schema(DELIVERY, at=LONG, visit_start=LONG, passed=BOOL)
    table = run.tend(RevisionTable(run.spark, run.output / job, schema, ["at", "seq"]))
    session_key = struct("order_id", "visit_start").alias("visit")

    def read_session_state(batch: DataFrame, batch_id: int) -> DataFrame:
        order_ids = batch.select("order_id")
        time_ranges = Ranges.of(batch, "at", block_bits=gap_us.bit_length())
        active_sessions = (
            table.read(order_ids, time_ranges.hold("at", gap_us), batch_id)
            .select(session_key)
            .distinct()
        )
        earliest_start = active_sessions.agg(F.min("visit.visit_start")).first()[0]
        recent = table.read(order_ids, col("at") >= earliest_start, batch_id)
        return lookup_join(
            recent.select("*", session_key), active_sessions, "visit", "left_semi"
        ).drop("visit")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if table.is_empty(before=batch_id):
            return table.append(
                compute_revisions(
                    _flag_first_deliveries(batch, gap_us), None, table.keys, batch_id
                ),
                batch_id,
            )
        with cached(read_session_state(batch, batch_id)) as previous:
            flagged = _flag_first_deliveries(
                batch.union(previous.select(*batch.columns)), gap_us
            )
            table.append(
                compute_revisions(flagged, previous, table.keys, batch_id), batch_id
            )

    deliveries = lines.filter(all_not_null(*REQUIRED_LINE_COLUMNS)).select(
        *DELIVERY.names, unix_micros("arrived_at").alias("at")
    )
    run.start(job, deliveries, computed_once(process_batch))
    return table


def build_deduplicated_feed(
    run: Run, job: str, stream: DataFrame, required_columns: Sequence[str]
) -> BatchFeed:
    """Build a feed of the first valid delivery of each id, rejecting rows missing any of ``required_columns``."""
    feed = BatchFeed(run.spark, run.output / job, stream.schema)
    run.start(
        job,
        stream,
        StreamDeduplicator(run, job, stream.schema).before(feed.append),
        reject=missing_field_reason(required_columns),
    )
    return feed


def _get_enriched_table(run: Run, name: str, schema: StructType) -> Table:
    return RevisionTable(
        run.spark, run.output / name, build_schema(schemas.POSITION, schema), ["id"]
    )


def _with_deduplication(
    deduplicator: StreamDeduplicator, handler: Callable[[DataFrame, Lookups], None]
) -> Callable[[Lookups], None]:
    return lambda lookups: deduplicator.admit(
        lookups.facts, lookups.batch_id, lambda df, _: handler(df, lookups)
    )


def _make_revision_publisher(run: Run, topic: str, schema: StructType) -> BatchHandler:
    return lambda changes, batch_id: run.broker.publish(
        to_revision_messages(changes, topic, schema, "id"), batch_id
    )


def _write_revisions(
    run: Run,
    target: Table,
    current: DataFrame,
    previous: DataFrame | None,
    batch_id: int,
    sink: BatchHandler,
) -> None:
    with cached(compute_revisions(current, previous, target.keys, batch_id)) as changes:
        run.together(
            lambda: target.append(changes, batch_id), lambda: sink(changes, batch_id)
        )


def _flag_first_deliveries(deliveries: DataFrame, gap_us: int) -> DataFrame:
    """Add ``visit_start`` to each distinct delivery and flag each line's first delivery per session as ``passed``.

    The input must contain complete sessions.
    """
    bucket = struct("order_id", expr(f"at - pmod(at, {gap_us})").alias("since"))
    bucketed = deliveries.withColumn("period", bucket)
    intervals = bucketed.groupBy("period", "order_id").agg(
        F.min("at").alias("start"), F.max("at").alias("end")
    )
    session_starts = with_session_start(intervals, "order_id", "start", "end", gap_us)
    session_starts = session_starts.selectExpr("period", "session_start AS visit_start")
    sessionized = lookup_join(
        bucketed.distinct(), session_starts, "period", "inner"
    ).drop("period")
    first_deliveries = first_per_key(
        sessionized, ["order_id", "visit_start", "id"], ["at", "seq"]
    ).selectExpr("seq", "true AS passed")
    return sessionized.join(first_deliveries, "seq", "left").fillna({"passed": False})
