"""Jobs that maintain the dimension tables. Each key keeps its highest-``seq`` row, regardless of batch order."""

import datetime
import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit
from pyspark.sql.types import StructType

from tillflow import schemas
from tillflow.functions.nulls import missing_field_reason
from tillflow.operators.picking import latest_per_key
from tillflow.plans.dimensions import (
    is_delete,
    label_users,
    add_sku_parent_names,
    correct_stale_skus,
)
from tillflow.schemas import BOOL, INT, LONG, TEXT, TIME, build_schema
from tillflow.shop import Shop
from tillflow.sources.scratch import materialize
from tillflow.sources.tables import KeyedTable
from tillflow.streaming.lookups import SKU_PARENT_KEYS, Lookups, start_with_lookups
from tillflow.streaming.runs import Run

# Columns stored for users and SKUs in addition to those in their change records. A SKU's ``revision`` counts the
# parent name refreshes since it last changed, and ``batch_id`` is the batch that originally resolved those names.
DERIVED_SCHEMAS = {
    "user_info": build_schema(age_group=TEXT, gender_name=TEXT),
    "sku_info": build_schema(category3_name=TEXT, spu_name=TEXT, tm_name=TEXT),
}
SKU_METADATA = build_schema(arrived_at=TIME, revision=INT, batch_id=LONG)


def get_dimension_table(spark: SparkSession, folder: str, table: str) -> KeyedTable:
    """Return the ``dim_<table>`` table, which holds the latest row per primary key. The key is stored as ``id``."""
    attributes = StructType(schemas.DIMENSION_TABLES[table].fields[1:])
    schema = build_schema(
        build_schema(id=LONG),
        attributes,
        DERIVED_SCHEMAS.get(table, build_schema()),
        seq=LONG,
    )
    order_by = ["seq"]
    if table == "sku_info":
        schema = build_schema(schema, SKU_METADATA)
        order_by = ["seq", "revision", "batch_id"]
    return KeyedTable(
        spark,
        f"{folder}/dim_{table}",
        schema,
        ["id"],
        functools.partial(latest_per_key, order=order_by),
    )


def maintain_dimension(
    run: Run,
    shop: Shop,
    table: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    folder: str | None = None,
) -> KeyedTable:
    """Maintain a dimension table in ``folder`` (default: the run's output), with the columns added by ``transform``."""
    changes = transform(
        shop.stream(table).withColumnRenamed(schemas.primary_key(table), "id")
    )
    target = run.tend(get_dimension_table(run.spark, folder or run.output.path, table))
    run.start(
        f"dim_{table}", changes, target.upsert, reject=missing_field_reason(["id"])
    )
    return target


def maintain_user_dimension(
    run: Run, shop: Shop, as_of: datetime.date, folder: str | None = None
) -> KeyedTable:
    """Maintain the user dimension, adding the gender label and the age group on the ``as_of`` date."""
    return maintain_dimension(
        run, shop, "user_info", functools.partial(label_users, as_of=as_of), folder
    )


def maintain_sku_dimension(
    run: Run, shop: Shop, folder: str | None = None
) -> KeyedTable:
    """Maintain the SKU dimension with parent names as of each change's arrival, correcting for late parent changes."""
    target = run.tend(
        get_dimension_table(run.spark, folder or run.output.path, "sku_info")
    )

    def process_batch(lookups: Lookups) -> None:
        changes = lookups.facts.drop("change_type")
        stale = lookups.outdated(target)
        if stale is not None:
            changes = changes.union(stale.select(*changes.columns))
        skus = lookups.hold(latest_per_key(changes, ["id"]))
        enriched = add_sku_parent_names(skus, lookups.changes_of(SKU_PARENT_KEYS, skus))
        target.append(
            enriched.withColumns(
                {"revision": lit(0), "batch_id": lit(lookups.batch_id)}
            )
        )

    start_with_lookups(
        run,
        "dim_sku_info",
        shop.stream("sku_info"),
        ["id"],
        shop,
        SKU_PARENT_KEYS,
        process_batch,
    )
    return target


def maintain_all_dimensions(
    run: Run, shop: Shop, as_of: datetime.date, folder: str | None = None
) -> None:
    """Maintain all six dimension tables."""
    for table in ("base_province", "base_category3", "base_trademark", "spu_info"):
        maintain_dimension(run, shop, table, folder=folder)
    maintain_user_dimension(run, shop, as_of, folder)
    maintain_sku_dimension(run, shop, folder)


def refresh_sku_parents(sku_table: KeyedTable, shop: Shop) -> DataFrame:
    """Refresh stale parent names in the SKU table and return one row per corrected name."""
    corrected = materialize(
        correct_stale_skus(sku_table.read(), shop.parent_changes()), "stale-skus"
    )
    sku_table.upsert(corrected.withColumn("revision", col("revision") + 1))
    return corrected.select(col("id").alias("sku_id"), inline("corrections"))


def get_mirror_table(spark: SparkSession, output_dir: str, table: str) -> KeyedTable:
    """Return the mirror of a CDC source table. Unlike a dimension table, a mirror applies deletes."""
    schema = build_schema(schemas.CAPTURED_TABLES[table], seq=LONG, deleted=BOOL)
    key = schemas.primary_key(table)
    return KeyedTable(
        spark,
        f"{output_dir}/mirror_{table}",
        schema,
        [key],
        latest_per_key,
        tombstone="deleted",
    )


def merge_changes(mirror: KeyedTable, changes: DataFrame) -> None:
    """Atomically apply inserts, updates and deletes to a mirror table."""
    mirror.upsert(changes.dropna(subset=mirror.keys).withColumn("deleted", is_delete()))
