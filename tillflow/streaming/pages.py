"""Page traffic metrics, computed from the log collector's event topic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, unix_date

from tillflow.plans.logs import log_defect_reason, extract_page_events
from tillflow.schemas import DATE, LONG, TEXT, build_schema
from tillflow.sources.tables import KeyedTable, Table
from tillflow.streaming.deliveries import StreamDeduplicator
from tillflow.streaming.runs import Run

PAGE_METRICS = build_schema(views=LONG, devices=LONG, stay_seconds=LONG)
PAGE_DAY = build_schema(build_schema(dt=DATE, page_id=TEXT), PAGE_METRICS)
VISITOR = build_schema(day_start=LONG, page_id=TEXT, mid=TEXT, dt=DATE, seq=LONG)


def maintain_page_traffic(run: Run, events: DataFrame) -> Table:
    """Maintain views, distinct devices and dwell seconds per day and page. Each view counts once, however late it is.

    A device is counted only in the first batch that sees it on a page that day, which makes all three metrics additive.
    """
    job = "page_traffic"
    views = extract_page_events(events)
    table = run.tend(
        KeyedTable(
            run.spark,
            run.output / job,
            PAGE_DAY,
            ["dt", "page_id"],
            _sum_metrics,
            partition="dt",
        )
    )
    view_deduplicator = StreamDeduplicator(
        run, job, views.schema, ["ts", "mid", "page_id"]
    )
    visitor_deduplicator = StreamDeduplicator(
        run, "page_visitors", VISITOR, ["day_start", "page_id", "mid"]
    )

    def process_batch(new_views: DataFrame, batch_id: int) -> None:
        def upsert_metrics(new_visitors: DataFrame, _: int) -> None:
            view_metrics = new_views.selectExpr(
                "dt", "page_id", "1 AS views", "0 AS devices", "stay AS stay_seconds"
            )
            table.upsert(
                view_metrics.union(
                    new_visitors.selectExpr("dt", "page_id", "0", "1", "0")
                ),
                batch_id,
            )

        dated_views = new_views.withColumn(
            "day_start", unix_date("dt").cast(LONG) * 86_400
        )
        visitor_deduplicator.admit(
            dated_views.select(*VISITOR.names), batch_id, upsert_metrics
        )

    run.start(
        job, views, view_deduplicator.before(process_batch), reject=log_defect_reason()
    )
    return table


def _sum_metrics(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in PAGE_METRICS.names]
    )
