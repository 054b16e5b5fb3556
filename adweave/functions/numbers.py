"""Column expressions for prices, ratios and numeric bands."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

# A mean price is 'low' below the first threshold and 'high' at or above the second.
LOW_SPEND_BELOW = 0.4
HIGH_SPEND_FROM = 0.7


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(column) < float("inf"), col(column))


def settled(mean: Column | str) -> Column:
    """Round a mean to nine decimals for comparison; its last digits depend on summation order."""
    return F.round(mean, 9)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide and round half up to three decimals. Return null if ``denominator`` is 0."""
    return F.round(try_divide(numerator, denominator), 3)


def spend_band(
    mean_price: Column | str,
    low_below: float = LOW_SPEND_BELOW,
    high_from: float = HIGH_SPEND_FROM,
) -> Column:
    """Classify a mean price as 'low', 'moderate' or 'high'. A null mean is 'moderate'."""
    price = settled(mean_price)
    return (
        when(price < low_below, "low")
        .when(price >= high_from, "high")
        .otherwise("moderate")
    )


def age_decade(age_col: str) -> Column:
    """Round an age down to a multiple of ten. Return null for implausible ages (outside 1-119)."""
    return when(col(age_col).between(1, 119), col(age_col) - col(age_col) % 10)
