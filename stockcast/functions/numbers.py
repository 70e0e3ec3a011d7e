"""Deterministic rounding, including for exact halfway values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, greatest, lit, nanvl, rint, try_divide

UNITS_TYPE = "decimal(18,1)"

# Predictions within this tolerance of a halfway value are rounded as ties.
ROUNDING_TOLERANCE = 1e-9


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Divide using decimal arithmetic, rounding half away from zero; null if the denominator is 0.

    The numerator may have one decimal place; the denominator must be an integer.
    """
    ratio = try_divide(
        numerator.cast("decimal(24,1)"), denominator.cast("decimal(19,0)")
    )
    return ratio.cast(f"decimal(18,{decimals})")


def clip_to_non_negative(prediction: Column) -> Column:
    """Replace a negative, null or NaN prediction with 0."""
    return greatest(nanvl(prediction, lit(0.0)), lit(0.0))


def round_forecast(prediction: Column) -> Column:
    """Round a prediction half up to one decimal place for publishing; never negative or null."""
    units = (clip_to_non_negative(prediction) + ROUNDING_TOLERANCE).try_cast(UNITS_TYPE)
    return coalesce(units, lit(0).cast(UNITS_TYPE))


def round_to_nine_decimals(value: str | Column) -> Column:
    """Round away floating-point noise, without the decimal arithmetic that slows `round` down."""
    value = col(value) if isinstance(value, str) else value
    # Adding zero normalizes -0.0 to 0.0.
    return rint(value * 1e9) / 1e9 + 0.0


def round_to_nine_decimals_sql(value: str) -> str:
    """Return `round_to_nine_decimals` as SQL, for expressions too large to build from Columns."""
    return f"rint(({value}) * 1e9) / 1e9 + 0"
