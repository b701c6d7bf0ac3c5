"""Enrich orders and lines with province, user and product attributes. Unmatched fact rows are kept with nulls."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillflow import schemas
from tillflow.functions.times import utc_day, utc_hour
from tillflow.operators.joins import DimensionHistory, lookup_join, lookup_as_of
from tillflow.plans.dimensions import add_sku_parent_names

# Mappings from output column name to source dimension column.
PROVINCE_COLUMNS = {
    "province_name": "name",
    "province_area_code": "area_code",
    "province_3166_2_code": "iso_3166_2",
}
USER_COLUMNS = {"user_age_group": "age_group", "user_gender": "gender_name"}
SKU_COLUMNS = {name: name for name in schemas.SKU_LINEAGE.names}


def with_order_time(orders: DataFrame) -> DataFrame:
    return orders.withColumns(
        {"create_date": utc_day("create_time"), "create_hour": utc_hour("create_time")}
    )


def enrich_orders_on_arrival(
    orders: DataFrame, province_changes: DataFrame, user_changes: DataFrame
) -> DataFrame:
    """Add province attributes and user labels as of each order's arrival time."""
    provinces = DimensionHistory(province_changes, "province_id", PROVINCE_COLUMNS)
    return lookup_as_of(
        with_order_time(orders),
        provinces,
        DimensionHistory(user_changes, "user_id", USER_COLUMNS),
    )


def enrich_lines_on_arrival(
    lines: DataFrame, sku_changes: DataFrame, parent_changes: Mapping[str, DataFrame]
) -> DataFrame:
    """Add the SKU's product family, brand and category as of each line's arrival time."""
    enriched_skus = add_sku_parent_names(sku_changes, parent_changes)
    return lookup_as_of(
        lines, DimensionHistory(enriched_skus, "sku_id", SKU_COLUMNS, sizes=sku_changes)
    )


def join_current_dimension(
    facts: DataFrame, dimension: DataFrame, join_key: str, columns: Mapping[str, str]
) -> DataFrame:
    """Add ``columns`` from a dimension table, joining its ``id`` to the fact table's ``join_key``."""
    dimension_columns = [
        col(source).alias(name) for name, source in {join_key: "id", **columns}.items()
    ]
    return lookup_join(facts, dimension.select(*dimension_columns), join_key)


def with_sku_columns(lines: DataFrame, skus: DataFrame, *columns: str) -> DataFrame:
    """Add the given columns from the current SKU dimension to each line."""
    return join_current_dimension(
        lines, skus, "sku_id", {name: name for name in columns}
    )


def enrich_orders(
    orders: DataFrame, provinces: DataFrame, users: DataFrame
) -> DataFrame:
    """Add the current province attributes and user labels to each order."""
    with_province = join_current_dimension(
        with_order_time(orders), provinces, "province_id", PROVINCE_COLUMNS
    )
    return join_current_dimension(with_province, users, "user_id", USER_COLUMNS)


def wide_lines(allocated_pairs: DataFrame, *extra_columns: str) -> DataFrame:
    """Project enriched, allocated order-line pairs onto the wide table schema."""
    return allocated_pairs.withColumn("dt", col("create_date")).select(
        *schemas.WIDE_LINE.names, *extra_columns
    )
