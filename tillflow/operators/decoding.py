"""Parse potentially malformed JSON bodies into typed columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat,
    explode,
    expr,
    lit,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillflow.functions.documents import try_cast_text, quote_unsafe_numbers, get_field


def with_document(df: DataFrame, exact_numbers: bool = True) -> DataFrame:
    """Parse ``body`` into ``document``, which is null unless the body is exactly one well-formed JSON object.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the body is wrapped in an
    array with its own hash as a sentinel, which parses as the second element only if there is no trailing content.
    Numbers keep their original text. Jobs that read no numbers can disable ``exact_numbers`` to skip that work.
    """
    sentinel = xxhash64("body")
    body = quote_unsafe_numbers(col("body")) if exact_numbers else col("body")
    wrapped = concat(lit("["), body, lit(","), sentinel.cast("string"), lit("]"))
    parsed = try_parse_json(
        when(btrim("body", lit(" \t\r\n")).startswith("{"), wrapped)
    )
    is_valid = try_variant_get("document", "$[1]", "bigint") == sentinel
    unwrapped = when(is_valid, try_variant_get("document", "$[0]", "variant"))
    return df.withColumn("document", _evaluate_once(parsed)).withColumn(
        "document", _evaluate_once(unwrapped)
    )


def decode_record(
    df: DataFrame, schema: StructType, under: str | None = None
) -> DataFrame:
    """Add the columns of ``schema`` from the matching fields of ``document``, or of its nested object ``under``.

    Numbers and numeric strings decode the same way. A value that fails to cast becomes null and is counted in
    ``bad_values``, so one bad field does not invalidate the whole record.
    """
    prefix = f"{under}." if under else ""
    text_cols = {name: f"_text_{name}" for name in schema.names}
    failure_count_sql = " + ".join(
        f"int({text_col} IS NOT NULL AND {name} IS NULL)"
        for name, text_col in text_cols.items()
    )
    return (
        df.withColumns(
            {text_col: get_field(prefix + name) for name, text_col in text_cols.items()}
        )
        .withColumns(
            {
                field.name: try_cast_text(text_cols[field.name], field.dataType)
                for field in schema
            }
        )
        .withColumn("bad_values", expr(failure_count_sql))
        .drop(*text_cols.values())
    )


def _evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator, which blocks predicate pushdown, so that it is evaluated only once per row."""
    return explode(array(value))
