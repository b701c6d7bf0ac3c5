"""Dimension tables derived from CDC streams.

Each change contains the full row and replaces the previous version. Deletes are retained as soft deletes, because
earlier orders still need to look up the names of deleted records.
"""

import datetime
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, isnotnull, lit, size, struct

from tillflow import schemas
from tillflow.functions.people import age_group, gender_name
from tillflow.operators.joins import DimensionHistory, lookup_join, lookup_as_of
from tillflow.operators.picking import latest_per_key
from tillflow.operators.running import OrderedGroups


class ParentDimension(NamedTuple):
    """A dimension referenced by foreign key ``sku_key``, whose ``name`` is denormalized into SKUs as ``stored_as``."""

    label: str
    table: str
    sku_key: str
    name: str
    stored_as: str

    def names(self, changes: DataFrame) -> DimensionHistory:
        """Build the dimension's name history from its ``changes``."""
        return DimensionHistory(
            changes,
            self.sku_key,
            {self.stored_as: self.name},
            key=schemas.primary_key(self.table),
        )


SKU_PARENTS = (
    ParentDimension(
        "category3",
        "base_category3",
        sku_key="category3_id",
        name="name",
        stored_as="category3_name",
    ),
    ParentDimension(
        "spu", "spu_info", sku_key="spu_id", name="spu_name", stored_as="spu_name"
    ),
    ParentDimension(
        "trademark",
        "base_trademark",
        sku_key="tm_id",
        name="tm_name",
        stored_as="tm_name",
    ),
)


def get_latest_changes(changes: DataFrame, key: str = "id") -> DataFrame:
    """Return the change with the highest ``seq`` for each non-null key."""
    return latest_per_key(changes.filter(isnotnull(key)), [key])


def is_delete() -> Column:
    return col("change_type").eqNullSafe("delete")


def label_users(users: DataFrame, as_of: datetime.date) -> DataFrame:
    """Add the ``age_group`` (on the ``as_of`` date) and ``gender_name`` columns."""
    return users.withColumns(
        {
            "age_group": age_group("birthday", as_of),
            "gender_name": gender_name("gender"),
        }
    )


def add_sku_parent_names(
    skus: DataFrame, parent_changes: Mapping[str, DataFrame]
) -> DataFrame:
    """Enrich each SKU change with its parent names as of arrival time. ``parent_changes`` is keyed by table name."""
    return lookup_as_of(
        skus, *[parent.names(parent_changes[parent.table]) for parent in SKU_PARENTS]
    )


def correct_stale_skus(
    stored_skus: DataFrame, parent_changes: Mapping[str, DataFrame]
) -> DataFrame:
    """Return updated rows for stored SKUs with stale parent names, listing the changes in ``corrections``."""
    enriched, comparisons = stored_skus, []
    for parent in SKU_PARENTS:
        key = schemas.primary_key(parent.table)
        current_names = get_latest_changes(parent_changes[parent.table], key).select(
            col(key).alias(parent.sku_key),
            col(parent.name).alias(f"current_{parent.label}"),
        )
        enriched = lookup_join(enriched, current_names, parent.sku_key)
        comparisons.append(
            struct(
                lit(parent.label).alias("parent"),
                col(parent.sku_key).alias("parent_id"),
                col(parent.stored_as).alias("stored_name"),
                col(f"current_{parent.label}").alias("current_name"),
            )
        )
    corrections = F.filter(
        array(*comparisons),
        lambda names: ~names["stored_name"].eqNullSafe(names["current_name"]),
    )
    return (
        enriched.withColumn("corrections", corrections)
        .filter(size("corrections") > 0)
        .withColumns(
            {parent.stored_as: col(f"current_{parent.label}") for parent in SKU_PARENTS}
        )
        .select(*stored_skus.columns, "corrections")
    )


def build_sku_versions(sku_changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per SKU version. No-op changes do not create a new version."""
    state = struct(
        "spu_id",
        "price",
        "sku_name",
        "tm_id",
        "category3_id",
        is_delete().alias("deleted"),
    )
    changes = sku_changes.filter(isnotnull("id")).select(
        "id", "seq", "arrived_at", state.alias("state")
    )
    sku_groups = OrderedGroups.sized_by(changes, "id", ["seq"])
    with_previous = sku_groups.before(
        sku_groups.arrange(changes), previous=(F.max, struct("seq", "state"))
    )
    versions = with_previous.filter(
        ~col("previous.state").eqNullSafe(col("state"))
    ).drop("previous")
    numbered_versions = sku_groups.before(versions, earlier=(F.sum, lit(1)))
    return sku_groups.after(
        numbered_versions, following=(F.min, struct("seq", "arrived_at"))
    ).select(
        "id",
        (coalesce("earlier", lit(0)) + 1).cast("int").alias("version"),
        "state.*",
        col("arrived_at").alias("valid_from"),
        col("following.arrived_at").alias("valid_to"),
    )
