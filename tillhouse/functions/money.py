"""Exact decimal arithmetic. Monetary values are never converted to floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

PRICE_TYPE = DecimalType(18, 2)
AMOUNT_TYPE = DecimalType(29, 2)
TOTAL_TYPE = DecimalType(38, 2)


def compute_line_amount(
    quantity: str = "quantity", price: str = "unit_price"
) -> Column:
    """Multiply quantity by price. The result type fits any int times any price without overflow."""
    return (F.col(quantity) * F.col(price)).cast(AMOUNT_TYPE)


def total_or_zero(total: Column | str) -> Column:
    return F.coalesce(total, F.lit(0).cast(TOTAL_TYPE))


def percent(part: Column, whole: Column) -> Column:
    """Return 100 * part / whole to two decimals, rounding half away from zero; null if `whole` is null or 0.

    Spark rounds a wide decimal quotient to six places, and rounding again to two can push a value just
    below a half upwards. Using the remainder avoids this double rounding and gives an exact last digit.
    """
    scaled_part = F.abs(part.cast(TOTAL_TYPE)) * 10_000
    divisor = F.when(whole != 0, F.abs(whole.cast(TOTAL_TYPE)))
    remainder = scaled_part % divisor
    nearest_multiple = (
        scaled_part - remainder + F.when(remainder * 2 >= divisor, divisor).otherwise(0)
    )
    return (nearest_multiple / (whole * F.when(part < 0, -100).otherwise(100))).cast(
        TOTAL_TYPE
    )
