"""Metric calculations and display formatting shared by the reports and forecasts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "Not Available"
ZERO_TOLERANCE = 1e-6


def units_sold() -> Column:
    """Return the units sold for a change log row, computed as the delta of the cumulative counter."""
    return F.col("itemsoldcntshow") - F.col("previous_sold")


def positive_or_null(value: Column) -> Column:
    """Return the value if it is positive, otherwise null."""
    return F.when(value > 0, value)


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``ZERO_TOLERANCE`` of zero with 0 to remove floating-point error."""
    return F.when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)


def pct_change(prior: Column, recent: Column) -> Column:
    """Return the percentage decrease from ``prior`` to ``recent``, or null if ``prior`` is zero or null."""
    return snap_to_zero(F.try_divide(100.0 * (prior - recent), snap_to_zero(prior)))


def price_change(prior: Column, recent: Column) -> Column:
    """Return the price decrease from ``prior`` to ``recent``, in currency units."""
    return snap_to_zero(prior - recent)


def extrapolate(level: Column, trend: Column, step: Column | int) -> Column:
    """Linearly extrapolate the value ``step`` days ahead."""
    return level + trend * step


def forecast_total(level: Column, trend: Column, horizon: int) -> Column:
    """Return the sum of :func:`extrapolate` over steps 1 to ``horizon``; exact for integers."""
    return level * horizon + trend * (horizon * (horizon + 1) // 2)


def format_amount(value: Column) -> Column:
    """Format a number with thousands separators and two decimal places, like "1,234.50"."""
    return F.coalesce(F.format_number(value, 2), F.lit(NOT_AVAILABLE))


def format_change(value: Column, unit: str = "") -> Column:
    """Format like :func:`format_amount`, adding a sign and a unit: "+12.50%"."""
    sign = F.when(value > 0, "+").otherwise("")
    return F.coalesce(
        F.concat(sign, F.format_number(value, 2), F.lit(unit)), F.lit(NOT_AVAILABLE)
    )
