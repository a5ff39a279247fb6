"""Exact decimal arithmetic. Ties round away from zero (HALF_UP), and values that overflow become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(10,2)"
AMOUNT_TYPE = "decimal(12,2)"
TOTAL_TYPE = "decimal(28,2)"
SHARE_TYPE = "decimal(5,4)"


def stored_price(price: Column) -> Column:
    """Round a raw price to two decimal places using its decimal representation, so 1.005 becomes 1.01."""
    return price.try_cast(PRICE_TYPE)


def catalogue_price(median: Column) -> Column:
    """Round a computed price to two decimal places, via six to remove floating-point error such as 1.00499999."""
    return median.try_cast("decimal(18,6)").try_cast(PRICE_TYPE)


def line_amount() -> Column:
    """Multiply ``quantity`` by the stored ``unit_price``. The result never overflows."""
    return F.col("quantity") * F.col("unit_price")


def line_total() -> Column:
    """Return the line amount cast to the warehouse's ``AMOUNT_TYPE``."""
    return line_amount().try_cast(AMOUNT_TYPE)


def total(amount: Column | str) -> Column:
    """Return the aggregate sum of ``amount``, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).try_cast(TOTAL_TYPE)


def rounded_ratio(amount: Column, count: Column, scale: int) -> Column:
    """Divide ``amount`` by a positive ``count`` and round to ``scale`` decimal places.

    ``amount`` must have at most ``scale`` decimal places. Decimal division already rounds, so to avoid double
    rounding the numerator is first truncated to a multiple of the denominator, making the division exact.
    """
    denominator = count.cast("decimal(20,0)") * 2
    numerator = (F.abs(amount) * (2 * 10**scale)).cast("decimal(31,0)") + count
    quotient = ((numerator - numerator % denominator) / denominator).cast(
        "decimal(31,0)"
    )
    return (F.when(amount < 0, -quotient).otherwise(quotient) / 10**scale).cast(
        f"decimal(32,{scale})"
    )
