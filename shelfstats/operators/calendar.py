"""The days that a log covers, and filling sparse daily tables out over them.

The functions here take tables with at most one row per key and day. A key's rows are then bounded
by the calendar, however busy the key is, so plain windows are safe.
"""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfstats.functions.dates import date_spine, week_start

# Shorter gaps, and any beyond this many, are not worth a term in every date's expression. No result depends on this.
_MIN_GAP_DAYS = 14
_MAX_GAPS = 32


@dataclass(frozen=True)
class Calendar:
    """An inclusive range of days. Both ends are ``None`` for an empty log."""

    first_day: datetime.date | None
    last_day: datetime.date | None

    @classmethod
    def of(cls, changes: DataFrame) -> "Calendar":
        """The range from the log's first to its last date, found by one job."""
        return cls(*get_date_bounds(changes).first())

    @classmethod
    def parse(cls, text: str | None) -> "Calendar":
        """The inverse of :meth:`as_text`."""
        return (
            cls(*map(datetime.date.fromisoformat, text.split("/")))
            if text
            else cls(None, None)
        )

    def as_text(self) -> str | None:
        """The range as an ISO interval, which a store can keep as a mark."""
        return f"{self.first_day}/{self.last_day}" if self.n_days else None

    @property
    def first(self) -> Column:
        """The first day as a literal, which filters can push down to the scan."""
        return F.lit(self.first_day).cast("date")

    @property
    def last(self) -> Column:
        """The last day as a literal."""
        return F.lit(self.last_day).cast("date")

    @property
    def n_days(self) -> int:
        """The number of days in the range."""
        return (self.last_day - self.first_day).days + 1 if self.first_day else 0

    def union(self, other: "Calendar") -> "Calendar":
        """The shortest range that contains both."""
        if not (self.n_days and other.n_days):
            return self if self.n_days else other
        return Calendar(
            min(self.first_day, other.first_day), max(self.last_day, other.last_day)
        )

    def clip(
        self, first: datetime.date | None, last: datetime.date | None
    ) -> "Calendar":
        """The part of the range from ``first`` to ``last``; ``None`` leaves that end as it is."""
        if not self.n_days:
            return self
        first = max(self.first_day, first or self.first_day)
        last = min(self.last_day, last or self.last_day)
        return Calendar(first, last) if first <= last else Calendar(None, None)

    def months(self) -> list["Calendar"]:
        """The range, cut at the start of each calendar month."""
        days = (
            self.first_day + datetime.timedelta(offset) for offset in range(self.n_days)
        )
        months = (list(month) for _, month in groupby(days, lambda day: day.month))
        return [Calendar(month[0], month[-1]) for month in months]

    def with_eve(self) -> "Calendar":
        """The range that starts one day earlier."""
        return (
            Calendar(self.first_day - datetime.timedelta(1), self.last_day)
            if self.n_days
            else self
        )

    def from_monday(self) -> "Calendar":
        """The range that starts with the week of the first day."""
        if not self.n_days:
            return self
        return Calendar(
            self.first_day - datetime.timedelta(self.first_day.weekday()), self.last_day
        )

    def tail(self, n_days: int) -> "Calendar":
        """The last ``n_days`` days, or all if there are fewer."""
        if self.n_days <= n_days:
            return self
        return Calendar(self.last_day - datetime.timedelta(n_days - 1), self.last_day)


@dataclass(frozen=True)
class Gaps:
    """The long ``stretches`` of a ``calendar`` in which nothing at all was logged, such as those after a stray date.

    All days of a gap are alike. So daily sums can be made with each gap closed up to a single day, and reopened after.
    """

    calendar: Calendar
    stretches: list[Calendar]

    @classmethod
    def of(cls, changes: DataFrame) -> "Gaps":
        """The gaps of a log, found by one job."""
        dates = sorted(changes.agg(F.collect_set("date")).first()[0])
        one_day = datetime.timedelta(1)
        between = (
            Calendar(before + one_day, after - one_day)
            for before, after in pairwise(dates)
        )
        longest = sorted(
            (gap for gap in between if gap.n_days >= _MIN_GAP_DAYS),
            key=lambda gap: -gap.n_days,
        )
        return cls(
            Calendar(min(dates, default=None), max(dates, default=None)),
            longest[:_MAX_GAPS],
        )

    @property
    def closed_calendar(self) -> Calendar:
        """The days that are left when the gaps are closed."""
        first = self.calendar.first_day
        last = self.calendar.last_day
        return Calendar(first, last and self._when_closed(last))

    def close(self, changes: DataFrame) -> DataFrame:
        """The log with its dates moved back over the gaps before them."""
        skipped = self._skipped(
            F.col("date"), [gap.first_day for gap in self.stretches]
        )
        return (
            changes.withColumn("date", F.date_sub("date", skipped))
            if self.stretches
            else changes
        )

    def reopen(self, daily: DataFrame) -> DataFrame:
        """Rows on the :attr:`closed_calendar` under their true dates; that of a gap is repeated on all its days."""

        def true_date(date: Column) -> Column:
            return F.date_add(
                date,
                self._skipped(
                    date, [self._when_closed(gap.first_day) for gap in self.stretches]
                ),
            )

        days = date_spine(
            true_date(F.col("date")), F.date_sub(true_date(F.date_add("date", 1)), 1)
        )
        return daily.withColumn("date", F.explode(days)) if self.stretches else daily

    def _when_closed(self, day: datetime.date) -> datetime.date:
        return day - datetime.timedelta(
            sum(gap.n_days - 1 for gap in self.stretches if day > gap.first_day)
        )

    def _skipped(self, date: Column, starts: list[datetime.date]) -> Column:
        cuts = (
            F.when(date > start, gap.n_days - 1).otherwise(0)
            for start, gap in zip(starts, self.stretches)
        )
        return sum(cuts, F.lit(0))


def get_date_bounds(changes: DataFrame) -> DataFrame:
    """One row with the log's ``first_date`` and ``last_date``."""
    return changes.agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )


def get_logged_dates(changes: DataFrame) -> DataFrame:
    """The distinct dates of the log. They are bounded by the calendar, and so safe to broadcast."""
    return changes.select("date").distinct()


def list_dates(rows: DataFrame) -> list[datetime.date]:
    """The dates that the rows have, for a filter that reaches the scan of another table."""
    return rows.agg(F.collect_set("date")).first()[0]


def list_weeks(rows: DataFrame, date: str = "date") -> list[datetime.date]:
    """The Mondays of the weeks that the rows are dated in, for picking a table's partitions."""
    return rows.agg(F.collect_set(week_start(F.col(date)))).first()[0]


def get_distinct_items(changes: DataFrame) -> DataFrame:
    """The items that have at least one log row."""
    return changes.select("itemid").distinct()


def date_window(*keys: str) -> WindowSpec:
    """A key's days in order."""
    return Window.partitionBy(*keys).orderBy("date")


def preceding_rows_window(key: str) -> WindowSpec:
    """A key's rows before the current one."""
    return date_window(key).rowsBetween(Window.unboundedPreceding, -1)


def full_partition_window(key: str) -> WindowSpec:
    """All of a key's rows, in order."""
    return date_window(key).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def date_range_window(key: str, start: int, end: int) -> WindowSpec:
    """A key's rows dated from ``start`` to ``end`` calendar days after the current row."""
    return Window.partitionBy(key).orderBy(F.unix_date("date")).rangeBetween(start, end)


def cross_join_calendar(items: DataFrame, calendar: Calendar) -> DataFrame:
    """Every row on every day of the calendar."""
    return items.withColumn(
        "date", F.explode(date_spine(calendar.first, calendar.last))
    )


def fill_missing_dates(
    days: DataFrame, keys: Sequence[str], calendar: Calendar, filler: int | None
) -> DataFrame:
    """One row per key and day of the calendar, with ``filler`` in all other columns of the added rows.

    Each row emits the days up to the next one, and a key's first row also those before it.
    """
    ordered = date_window(*keys)
    start = F.when(F.lag("date").over(ordered).isNotNull(), F.col("date"))
    end = F.date_sub(F.lead("date").over(ordered), 1)
    values = [
        F.when(F.col("day") == F.col("date"), F.col(name)).otherwise(filler).alias(name)
        for name in days.columns
        if name not in (*keys, "date")
    ]
    return (
        days.withColumns(
            {
                "start": F.greatest(start, calendar.first),
                "end": F.least(end, calendar.last),
            }
        )
        .withColumn("day", F.explode(date_spine(F.col("start"), F.col("end"))))
        .select(*keys, F.col("day").alias("date"), *values)
    )
