"""Exact decimal arithmetic for returns and percentage changes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def round_half_away(col: Column, scale: int, dtype: T.DecimalType) -> Column:
    """Round a decimal half away from zero (Spark's HALF_UP on BigDecimal) and fix its type."""
    return F.round(col, scale).cast(dtype)


def pct_change(new: Column, base: Column, dtype: T.DecimalType, scale: int = 4) -> Column:
    """100 * (new - base) / base, rounded half away from zero; NULL when base is 0 or NULL.

    The difference is scaled by 100 *before* dividing so that the single rounding
    step of the decimal division happens at the result's own magnitude, which keeps
    the final 4-place rounding exact for realistic operands.  The divisor keeps its
    sign, so a move from -0.50 to -0.25 is -50.
    """
    return round_half_away(F.try_divide((new - base) * F.lit(100), base), scale, dtype)
