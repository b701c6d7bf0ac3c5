"""Exact decimal arithmetic for monetary amounts. Overflow returns null instead of failing the job."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    isnotnull,
    lit,
    sign,
    try_divide,
    try_multiply,
    when,
)

from tillflow.schemas import MONEY, MONEY_SUM

CENT = Decimal("0.01")
HALF_CENT = Decimal("0.005")


def gross_line_amount(
    quantity: Column | str = "sku_num", price: Column | str = "order_price"
) -> Column:
    """Return the order line amount before discount and freight."""
    return try_multiply(quantity, price).try_cast(MONEY_SUM)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return zero_if_null(F.sum(amount)).try_cast(MONEY_SUM)


def zero_if_null(amount: Column | str) -> Column:
    return coalesce(amount, lit(0))


def round_cents(amount: Column) -> Column:
    """Round a decimal to cents, with ties toward positive infinity. Spark's ``round`` rounds ties away from zero."""
    return floor(amount + HALF_CENT, 2).try_cast(MONEY)


def pro_rata(amount: str, part: str, total: str) -> Column:
    """Compute ``amount * part / total`` rounded to cents, with ties toward positive infinity.

    If ``total`` is zero, return 0 when ``part`` is also zero and null otherwise. Decimal division rounds to six
    places, which can push a quotient just below a half cent up to the tie. Multiplying back detects this exactly.
    """
    product = try_multiply(amount, part).try_cast("decimal(38,5)")
    rounded = round_cents(try_divide(product, total))
    needs_correction = sign((rounded - HALF_CENT) * col(total) - product) == sign(total)
    share = rounded - when(needs_correction, CENT).otherwise(0)
    zero_total_share = when((col(total) == 0) & (col(part) == 0) & isnotnull(amount), 0)
    return coalesce(share, zero_total_share).try_cast(MONEY)
