"""JSON helpers: field access for documents parsed by ``with_document``, and lossless serialization of typed records."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    from_json,
    is_variant_null,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    to_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType, StructType

from tillflow import schemas
from tillflow.functions.money import round_cents

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Delimits numbers that are parsed as strings. Uses Unicode noncharacters, which are reserved for internal use.
_NUMBER_MARKER = "\ufdd0\ufdef\ufdd7"
_VALUE_END_PATTERN = r"(?=\s*+[,\]}])"
_INTEGER_PATTERN = r"^-?[0-9]+\z"
_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]{1,3})?\z"
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def quote_unsafe_numbers(json_text: Column) -> Column:
    """Convert all JSON numbers except short integers to marker-delimited strings so a parser cannot alter them.

    A single regex pass skips strings and other safe tokens up to each unsafe number. Malformed JSON stays malformed.
    """
    safe_pattern = rf'[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|(?:0|-?[1-9][0-9]{{0,17}}+){_VALUE_END_PATTERN}'
    number_pattern = (
        rf"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?{_VALUE_END_PATTERN}"
    )
    return regexp_replace(
        json_text,
        rf"\G((?:{safe_pattern})*+)({number_pattern})",
        f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"',
    )


def get_field(path: str) -> Column:
    """Extract a field of ``document``: strings unescaped, other values as JSON text, null if missing or null."""
    return replace(
        _strip_number_markers(_get_variant_field(path, "string")), lit(_NUMBER_MARKER)
    )


def get_field_json(path: str) -> Column:
    """Extract a field as compact JSON text, or null if it is missing or null."""
    value = _get_variant_field(path, "variant")
    return when(~is_variant_null(value), _strip_number_markers(to_json(value)))


def get_string_field(path: str) -> Column:
    """Extract a field if it is a JSON string; otherwise return null."""
    text = _get_variant_field(path, "string")
    return when(
        to_json(_get_variant_field(path, "variant")).startswith('"')
        & ~text.startswith(_NUMBER_MARKER),
        text,
    )


def get_non_negative_int_field(path: str) -> Column:
    """Extract a non-negative whole number (no exponent) or a digit string as a bigint; otherwise return null."""
    integer_pattern = rf"^(?:{_NUMBER_MARKER}(?=[0-9]+(?:\.0+)?{_NUMBER_MARKER})|(?=[0-9]+\z))([0-9]+)"
    return regexp_extract(
        _get_variant_field(path, "string"), integer_pattern, 1
    ).try_cast("bigint")


def has_field(path: str) -> Column:
    """Check that a field exists and is neither null nor an empty string, without serializing it to text."""
    value = _get_variant_field(path, "variant")
    return (
        value.isNotNull()
        & ~is_variant_null(value)
        & ~length(_get_variant_field(path, "binary")).eqNullSafe(0)
    )


def try_cast_text(column: str, data_type: DataType) -> Column:
    """Cast a string column of database values to ``data_type``. Invalid or out-of-range values become null."""
    decimal_expr = f"if({column} RLIKE r'{_NUMBER_PATTERN}', try_cast({column} AS decimal(37,18)), NULL)"
    integer_expr = (
        f"if({decimal_expr} % 1 = 0, try_cast({decimal_expr} AS bigint), NULL)"
    )
    if data_type == schemas.MONEY:
        return round_cents(expr(decimal_expr))
    cast_exprs = {
        schemas.TEXT: column,
        schemas.LONG: f"if({column} RLIKE r'{_INTEGER_PATTERN}', try_cast({column} AS bigint), {integer_expr})",
        schemas.DATE: f"if({column} RLIKE r'{_DATE_PATTERN}', try_cast({column} AS date), NULL)",
        schemas.TIME: f"if({column} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({column} || 'Z' AS timestamp), NULL)",
    }
    return expr(cast_exprs[data_type])


def serialize_document(columns: Sequence[str]) -> Column:
    """Serialize columns to a JSON object, omitting nulls and writing timestamps with microsecond precision."""
    return to_json(struct(*columns), _JSON_OPTIONS)


def deserialize_document(json_text: Column | str, schema: StructType) -> Column:
    """Parse JSON written by ``serialize_document`` into a struct."""
    return from_json(json_text, schema)


def _get_variant_field(path: str, target_type: str) -> Column:
    return try_variant_get("document", f"$.{path}", target_type)


def _strip_number_markers(json_text: Column) -> Column:
    return replace(
        replace(json_text, lit(f'"{_NUMBER_MARKER}')), lit(f'{_NUMBER_MARKER}"')
    )
