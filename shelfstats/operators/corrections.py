"""Propagate retractions of already delivered log rows to downstream consumers.

A *feed* holds log rows with two extra columns. ``withdrawn`` is true on a row that is redelivered as a retraction.
Only the tail of the log can be retracted and a ``seq`` is never reused, so all rows before that tail remain valid.

``opens_day`` is normally null, since consumers treat the first row they see for an item-day as its first change. That
no longer holds once an item-day has had a retraction, so from then on the feed flags whether each of its rows is, or
was, the first.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstats.operators.calendar import get_distinct_items, list_dates
from shelfstats.operators.skew import RangeSlicer, skew_join
from shelfstats.sources.scratch import materialize

_ITEM_DAY_KEY = ["itemid", "date"]


def is_retraction() -> Column:
    """Return whether a feed row retracts a previously delivered row."""
    return F.col("withdrawn").eqNullSafe(True)


def build_feed_rows(
    added: DataFrame, retracted: DataFrame, log: DataFrame, all_retracted: DataFrame
) -> DataFrame:
    """Build the feed batch that brings consumers up to ``log``, from rows ``added`` and ``retracted`` since the last one.

    ``all_retracted`` must hold every row the feed has retracted, including in this batch. The log is read only for dates
    on which the batch shares an item-day with those rows.
    """
    batch = added.withColumn("withdrawn", F.lit(False)).unionByName(
        retracted.withColumn("withdrawn", F.lit(True))
    )
    seq = F.col("seq")
    item_days = batch.groupBy(*_ITEM_DAY_KEY).agg(
        F.min(F.when(is_retraction(), seq)).alias("first_withdrawn")
    )
    affected_days = materialize(
        item_days.join(
            all_retracted.select(*_ITEM_DAY_KEY).distinct(), _ITEM_DAY_KEY, "left_semi"
        )
    )
    if not (dates := list_dates(affected_days)):
        return added
    first_valid = (
        log.filter(F.col("date").isin(dates))
        .groupBy(*_ITEM_DAY_KEY)
        .agg(F.min(seq).alias("first_standing"))
    )
    joined = RangeSlicer(batch, _ITEM_DAY_KEY, ["seq"]).join(
        batch, affected_days.join(first_valid, _ITEM_DAY_KEY, "left")
    )
    first_seq = F.least(
        "first_standing", F.when(is_retraction(), F.col("first_withdrawn"))
    )
    return joined.select(*batch.columns, (seq == first_seq).alias("opens_day"))


@dataclass(frozen=True)
class Correction:
    """The net effect of feed batches with retractions: ``added`` replaces a consumer's rows from ``first_seq`` onward.

    ``earlier`` is the log before ``first_seq``, and ``items`` holds the items with an added or retracted row.
    """

    first_seq: int
    earlier: DataFrame
    added: DataFrame
    items: DataFrame

    @classmethod
    def of(cls, feed_rows: DataFrame, log: DataFrame) -> "Correction":
        """Compute the net effect of consecutive feed batches from ``log``, in which a row may be added and retracted."""
        first_seq = feed_rows.agg(F.min("seq")).first()[0]
        added = feed_rows.join(
            feed_rows.filter(is_retraction()).select("seq"), "seq", "left_anti"
        )
        earlier = log.filter(F.col("seq") < first_seq)
        return cls(
            first_seq,
            earlier,
            materialize(added),
            materialize(get_distinct_items(feed_rows)),
        )

    def earlier_of_items(self) -> DataFrame:
        """Return the log rows before ``first_seq`` for the affected ``items``."""
        return skew_join(
            self.earlier, self.items, "itemid", spread_by="seq", how="left_semi"
        )

    def continued(self, earlier: DataFrame) -> DataFrame:
        """Union rows from before the correction with the rows it adds."""
        return earlier.unionByName(self.added.select(*earlier.columns))


def has_retractions(feed_rows: DataFrame) -> bool:
    """Return whether any of the feed rows is a retraction."""
    return not feed_rows.filter(is_retraction()).isEmpty()
