"""Estimate daily sales that the change log reports late, in batches or incorrectly.

Counters of 1,000 or more are displayed in hundreds, so a best seller appears to sell nothing for days
and then a hundred units at once. Sales on a day without a run are attributed to the next run. A counter
that is missing, or misread by a factor of ten, causes a false sales spike when the error starts or ends.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from shelfstats.functions.aggregates import sum_or_zero
from shelfstats.functions.dates import date_spine
from shelfstats.functions.measures import positive_or_null
from shelfstats.operators.calendar import (
    Calendar,
    full_partition_window,
    date_window,
    preceding_rows_window,
    get_logged_dates,
)
from shelfstats.operators.history import compute_counter_deltas
from shelfstats.operators.snapshot import get_first_row_per_item
from shelfstats.sources.sizes import estimate_num_tasks_by_size

# Counters at or above ROUNDED_FROM are displayed in multiples of ROUNDING_STEP.
ROUNDED_FROM = 1000
ROUNDING_STEP = 100

# Number of logged days on either side that a reading is validated against.
_NEARBY_DAYS = 4
# A decrease that persists for this many days is treated as a product return rather than a glitch.
_LASTING_DAYS = 3
# A first increase from zero is accepted up to this multiple of the item's average increase.
_PLAUSIBLE_JUMP = 10
# A task's sorts need about 50x the stored size of its log rows, which Spark cannot infer from the shuffle size.
_LOG_BYTES_PER_TASK = 4 * 2**20


def estimate_hidden_sales(changes: DataFrame, product: DataFrame) -> DataFrame:
    """Return ``estimated_units`` and ``reported_units`` for every item-day that has either.

    Each increase in an item's corrected counter is allocated evenly across the days on which it could
    have occurred. ``basis`` records how those days were determined:

    * ``exact``: the counter was observed on the previous day, so the increase belongs to a single day.
    * ``unobserved``: the counter was not observed on the previous day, because there was no run or it had dipped.
    * ``rounded``: the counter moves in rounded steps, so the increase covers the days since the previous step.
    * ``projected``: the days after a rounded counter's last step. Its daily rate is extrapolated, capped so
      that the total stays below the next step, which was never observed.
    * ``rebound``: the reported units are an artifact of an invalid reading, so no units are estimated.
    """
    n_tasks = estimate_num_tasks_by_size(changes, _LOG_BYTES_PER_TASK)
    return (
        _compute_counter_increases(
            compute_counter_deltas(changes, n_tasks), _get_previous_run_dates(changes)
        )
        .select("itemid", _allocation_ranges(Calendar.of(changes)).alias("stretches"))
        .select("itemid", F.inline_outer("stretches"))
        .withColumn("date", F.explode(date_spine(F.col("start"), F.col("end"))))
        .groupBy("itemid", "date")
        .agg(
            F.coalesce(F.max("basis"), F.lit("rebound")).alias("basis"),
            sum_or_zero("units").alias("reported_units"),
            sum_or_zero("pace").alias("estimated_units"),
        )
        .join(
            get_first_row_per_item(product, "category").repartition(n_tasks, "itemid"),
            "itemid",
            "left",
        )
        .select(
            "itemid", "date", "category", "basis", "reported_units", "estimated_units"
        )
    )


def _get_previous_run_dates(changes: DataFrame) -> DataFrame:
    """Pair each logged ``date`` with the previous one as ``previous_run``; the first date uses the day before."""
    dates = get_logged_dates(changes).agg(
        F.sort_array(F.collect_list("date")).alias("dates")
    )
    previous_date = F.coalesce(
        F.get("dates", F.col("index") - 1), F.date_sub("date", 1)
    )
    indexed_dates = dates.select("dates", F.posexplode("dates").alias("index", "date"))
    return indexed_dates.select("date", previous_date.alias("previous_run"))


def _item_rows_window(first: int, last: int) -> WindowSpec:
    return date_window("itemid").rowsBetween(first, last)


def _scale_corrected_counter() -> Column:
    """Return the daily counter, rescaled by a factor of ten if that makes it consistent with nearby days.

    For example, "5K" is misread as 500, and "1.25K" as 12,500.
    """
    counter = F.col("top")
    nearby_values = F.sort_array(
        F.collect_list(positive_or_null(counter)).over(
            _item_rows_window(-_NEARBY_DAYS, _NEARBY_DAYS)
        )
    )
    median = F.get(nearby_values, (F.size(nearby_values) / 2).cast("int"))
    next_higher = F.get(
        F.filter(
            F.collect_list(counter).over(_item_rows_window(1, _NEARBY_DAYS)),
            lambda x: x > counter,
        ),
        0,
    )

    def is_plausible(value: Column) -> Column:
        return (
            (counter % ROUNDING_STEP == 0)
            & (value >= ROUNDED_FROM)
            & value.between(median / 2, median * 2.0)
        )

    scaled_up = F.try_multiply(counter, F.lit(10))
    scaled_down = F.floor(counter / 10)
    is_monotonic = F.coalesce(scaled_up <= next_higher, F.lit(True))
    return (
        F.when(is_plausible(scaled_up) & is_monotonic, scaled_up)
        .when(is_plausible(scaled_down), scaled_down)
        .otherwise(counter)
    )


def _is_invalid_reading() -> Column:
    """Flag a ``reading`` that is a spike, a transient dip or a missing counter. A sustained decrease is a real product return."""
    reading = F.col("reading")
    positive_reading = positive_or_null(F.col("reading"))
    lookback = _item_rows_window(-_NEARBY_DAYS, -1)
    lookahead = _item_rows_window(1, _NEARBY_DAYS)
    prev_reading = F.last(positive_reading, True).over(preceding_rows_window("itemid"))
    next_reading = F.first(positive_reading, True).over(lookahead)
    duration_days = F.datediff(
        F.first(F.when(positive_reading > 0, F.col("date")), True).over(lookahead),
        "date",
    )
    avg_increase = F.try_divide(
        F.max(positive_reading).over(lookahead) - next_reading,
        F.count(positive_reading).over(lookahead) - 1,
    )

    is_spike = (prev_reading <= next_reading) & (
        reading > 2.0 * next_reading + ROUNDING_STEP
    )
    is_transient_dip = (
        (reading < prev_reading)
        & (prev_reading <= next_reading)
        & (duration_days < _LASTING_DAYS)
    )
    is_deep_dip = 2.0 * reading < F.least(
        F.max(reading).over(lookback), F.max(reading).over(lookahead)
    )
    is_missing = (reading == 0) & (
        prev_reading.isNotNull()
        | (next_reading > _PLAUSIBLE_JUMP * F.greatest(avg_increase, F.lit(1)))
    )
    return (
        is_spike
        | is_transient_dip
        | (is_deep_dip & prev_reading.isNotNull() & next_reading.isNotNull())
        | is_missing
    )


def _compute_counter_increases(
    deltas: DataFrame, previous_runs: DataFrame
) -> DataFrame:
    """Compute each logged day's increase (``rise``) over the last valid reading (``mark``), observed on ``last_seen``."""
    item_window = date_window("itemid")
    reading = F.col("reading")
    # The stored counter that the log starts from can also be invalid, so validate it as a separate day.
    logged_row = F.struct("date", "top", "units")
    day_before = F.date_sub("date", 1).alias("date")
    initial_row = F.struct(
        day_before, F.col("previous_sold").alias("top"), F.lit(None).alias("units")
    )
    days = F.when(
        F.row_number().over(item_window) == 1, F.array(initial_row, logged_row)
    ).otherwise(F.array(logged_row))
    # A counter value is treated as observed on every run before the one that changed it.
    last_seen = F.last(
        F.when(F.col("was_seen"), F.col("previous_run")), ignorenulls=True
    ).over(item_window)
    return (
        deltas.join(F.broadcast(previous_runs), "date")
        .withColumn("days", days)
        .select("itemid", "previous_run", F.inline("days"))
        .withColumn("reading", _scale_corrected_counter())
        .withColumn("reading", F.when(_is_invalid_reading(), None).otherwise(reading))
        .withColumn(
            "mark",
            F.last(reading, ignorenulls=True).over(preceding_rows_window("itemid")),
        )
        .withColumn("was_seen", F.lag(reading).over(item_window).isNotNull())
        .withColumn("last_seen", last_seen)
        .filter(F.col("units").isNotNull())
        .select(
            "itemid",
            "date",
            "units",
            "mark",
            (reading - F.col("mark")).alias("rise"),
            "last_seen",
        )
    )


def _allocation_ranges(calendar: Calendar) -> Column:
    """Build a logged day's date ranges: the day itself, the days its increase is allocated to, and the projected days after it."""
    day = F.col("date")
    increase = F.col("rise")
    units = F.col("units")
    increase_date = F.when(increase > 0, day)
    was_rounded = F.col("mark") >= ROUNDED_FROM
    prev_increase_date = F.coalesce(
        F.max(increase_date).over(preceding_rows_window("itemid")),
        F.date_sub(calendar.first, 1),
    )
    baseline_date = F.when(was_rounded, prev_increase_date).otherwise(
        F.col("last_seen")
    )
    daily_rate = increase / F.datediff(day, baseline_date)
    basis = (
        F.when(was_rounded, "rounded")
        .when(F.datediff(day, baseline_date) > 1, "unobserved")
        .otherwise("exact")
    )
    needs_projection = (
        day == F.max(increase_date).over(full_partition_window("itemid"))
    ) & (F.col("mark") + increase >= ROUNDED_FROM)
    projected_rate = F.least(
        daily_rate,
        F.try_divide(F.lit(ROUNDING_STEP - 1), F.datediff(calendar.last, day)),
    )

    def build_range(start: Column, end: Column, **values: Column) -> Column:
        fields = (
            values.get(name, F.lit(None)).alias(name)
            for name in ("units", "pace", "basis")
        )
        return F.struct(start.alias("start"), end.alias("end"), *fields)

    return F.array(
        F.when(units > 0, build_range(day, day, units=units)),
        F.when(
            increase > 0,
            build_range(
                F.date_add(baseline_date, 1), day, pace=daily_rate, basis=basis
            ),
        ),
        F.when(
            needs_projection,
            build_range(
                F.date_add(day, 1),
                calendar.last,
                pace=projected_rate,
                basis=F.lit("projected"),
            ),
        ),
    )
