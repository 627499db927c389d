"""Date arithmetic helpers."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = Column | datetime.date | str | None


def to_date_column(value: DateLike = None) -> Column:
    """Convert a column, Python date or ISO string to a date column, defaulting to the current date."""
    return F.current_date() if value is None else F.to_date(F.lit(value))


def date_spine(start_date: Column, end_date: Column, step_days: int = 1) -> Column:
    """Return an array of dates from ``start_date`` to ``end_date`` inclusive, or null if the range is empty."""
    return F.when(
        start_date <= end_date,
        F.sequence(start_date, end_date, F.make_interval(days=F.lit(step_days))),
    )


def forecast_date(last_date: Column, step: Column) -> Column:
    """Return the target date of a forecast ``step`` days ahead."""
    return F.date_add(last_date, step)


def week_start(date: Column) -> Column:
    """Return the Monday of the week containing ``date``."""
    return F.trunc(date, "week")
