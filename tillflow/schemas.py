"""Schemas for all inputs and for the records passed between jobs.

A ``mid`` is a device, a SKU a sellable item, a SPU its product family and ``tm`` (trademark) its brand.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOL = BooleanType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampType()
MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(28, 2)


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``fields``, all nullable."""
    base_fields = {
        field.name: field.dataType for schema in base_schemas for field in schema
    }
    return StructType(
        [
            StructField(name, data_type)
            for name, data_type in (base_fields | fields).items()
        ]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return ``schema`` restricted to the fields in ``names``."""
    return StructType([field for field in schema if field.name in names])


# Every message has a position in its topic and an arrival time. Rows with the same seq are duplicates.
POSITION = build_schema(seq=LONG, arrived_at=TIME)
CHANGE = build_schema(POSITION, change_type=TEXT)
RAW_FEED = build_schema(POSITION, body=TEXT)
MESSAGE = build_schema(CHANGE, key=TEXT, body=TEXT)

DEVICE = build_schema(mid=TEXT, uid=TEXT, ar=TEXT, ch=TEXT, vc=TEXT)
DEVICE_DAY = build_schema(DEVICE, dt=DATE, hr=TEXT, mi=TEXT, ts=LONG)

# The source database spells the freight column feight_fee.
ORDER = build_schema(
    id=LONG,
    province_id=LONG,
    order_status=TEXT,
    user_id=LONG,
    final_total_amount=MONEY,
    benefit_reduce_amount=MONEY,
    original_total_amount=MONEY,
    feight_fee=MONEY,
    expire_time=TIME,
    create_time=TIME,
    operate_time=TIME,
)
LINE = build_schema(
    id=LONG,
    order_id=LONG,
    sku_id=LONG,
    order_price=MONEY,
    sku_num=LONG,
    sku_name=TEXT,
    create_time=TIME,
)

PROVINCE = build_schema(
    id=LONG, name=TEXT, area_code=TEXT, iso_code=TEXT, iso_3166_2=TEXT
)
USER = build_schema(id=LONG, user_level=TEXT, birthday=DATE, gender=TEXT)
SKU = build_schema(
    id=LONG,
    spu_id=LONG,
    price=MONEY,
    sku_name=TEXT,
    tm_id=LONG,
    category3_id=LONG,
    create_time=TIME,
)
SPU = build_schema(id=LONG, spu_name=TEXT)
BRAND = build_schema(tm_id=LONG, tm_name=TEXT)
CATEGORY = build_schema(id=LONG, name=TEXT, category2_id=LONG)

USER_STATE = build_schema(user_id=LONG, if_consumed=TEXT)
PURCHASE_STATE = build_schema(
    USER_STATE,
    first_order_id=LONG,
    claim=build_schema(slot=LONG, create_time=TIME, id=LONG),
)

SKU_LINEAGE = build_schema(
    spu_id=LONG,
    tm_id=LONG,
    category3_id=LONG,
    spu_name=TEXT,
    tm_name=TEXT,
    category3_name=TEXT,
)
ENRICHED_LINE = build_schema(LINE, SKU_LINEAGE)
ENRICHED_ORDER = build_schema(
    ORDER,
    create_date=DATE,
    create_hour=TEXT,
    if_first_order=TEXT,
    province_name=TEXT,
    province_area_code=TEXT,
    province_3166_2_code=TEXT,
    user_age_group=TEXT,
    user_gender=TEXT,
)
WIDE_LINE = build_schema(
    build_schema(
        order_detail_id=LONG,
        order_id=LONG,
        order_status=TEXT,
        create_time=TIME,
        user_id=LONG,
        sku_id=LONG,
        sku_price=MONEY,
        sku_num=LONG,
        sku_name=TEXT,
        benefit_reduce_amount=MONEY,
        original_total_amount=MONEY,
        feight_fee=MONEY,
        final_total_amount=MONEY,
        final_detail_amount=MONEY,
        if_first_order=TEXT,
        province_name=TEXT,
        province_area_code=TEXT,
        user_age_group=TEXT,
        user_gender=TEXT,
        dt=DATE,
    ),
    SKU_LINEAGE,
)

# Source tables tracked by change data capture (CDC). The first field of each is its primary key.
FACT_TABLES = {"order_info": ORDER, "order_detail": LINE}
DIMENSION_TABLES = {
    "base_province": PROVINCE,
    "user_info": USER,
    "sku_info": SKU,
    "base_trademark": BRAND,
    "base_category3": CATEGORY,
    "spu_info": SPU,
}
CAPTURED_TABLES = FACT_TABLES | DIMENSION_TABLES

INPUTS = {
    "log_request": RAW_FEED,
    "cdc_event": RAW_FEED,
    "app_log": build_schema(POSITION, common=DEVICE, start_json=TEXT, ts=LONG),
    "user_state": USER_STATE,
    **{table: build_schema(POSITION, schema) for table, schema in FACT_TABLES.items()},
    **{
        table: build_schema(CHANGE, schema)
        for table, schema in DIMENSION_TABLES.items()
    },
}


def primary_key(table: str) -> str:
    """Return the primary key column of a CDC table."""
    return CAPTURED_TABLES[table].names[0]


def change_topic(table: str) -> str:
    """Return the name of a table's CDC topic."""
    return f"ODS_{table.upper()}"
