"""Forecast each item's units sold in the week after a cutoff date.

A single linear model is shared by all items. It predicts next week's units from recent weekly sales
and prices, on a log scale so that counter glitches and best sellers do not dominate the fit.
Fitting takes one distributed pass: with so few features, the normal equations are tiny.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfstats.functions.aggregates import sum_or_zero
from shelfstats.operators.hidden_sales import ROUNDED_FROM

LOOKBACK_WEEKS = 4

# The non-feature columns of the weekly history.
_OUTCOME_COLUMNS = ("itemid", "weeks_ago", "units", "next_units")


def build_weekly_history(facts: DataFrame, cutoff: Column) -> DataFrame:
    """Build point-in-time features and the ``next_units`` target per item and week, from its first fact to the cutoff.

    The only data from after the cutoff is ``next_units`` in the last week (``weeks_ago`` is 0),
    which no model reads.
    """
    units = F.col("diff_sales")
    weeks_ago = F.col("weeks_ago")
    measures = {
        "units": F.sum(units),
        "damped_units": F.sum(F.log1p(units)),
        "selling_days": F.count_if(units > 0),
        "counter": F.max("itemsoldcntshow"),
        "price_move": sum_or_zero(F.log("price") - F.log("previous_price")),
    }
    weekly_sales = (
        facts.repartition("itemid")
        .groupBy("itemid", F.floor(F.datediff(cutoff, "date") / 7).alias("logged"))
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    # Fill gaps by exploding each week with facts into itself and the empty weeks that follow it.
    next_logged_week = F.lead("logged", 1, -1).over(_chronological_window("logged"))
    weeks = (
        weekly_sales.withColumn("until", F.least("logged", next_logged_week + 1))
        .withColumn("weeks_ago", F.explode(F.sequence("logged", "until")))
        .withColumns(
            {
                name: F.when(weeks_ago == F.col("logged"), F.col(name)).otherwise(0)
                for name in measures
            }
        )
        .withColumn(
            "next_units", F.lead("units", 1, 0).over(_chronological_window("weeks_ago"))
        )
    )
    return weeks.select(
        *_OUTCOME_COLUMNS,
        *(value.alias(name) for name, value in _build_features().items()),
    ).filter(weeks_ago >= 0)


def _chronological_window(weeks_ago_col: str) -> WindowSpec:
    return Window.partitionBy("itemid").orderBy(F.desc(weeks_ago_col))


def _build_features() -> dict[str, Column]:
    """Build the feature expressions, using only data available at the end of each week."""

    def build_lags(measure: str) -> list[Column]:
        return [
            F.lag(measure, lag, 0).over(_chronological_window("weeks_ago"))
            for lag in range(LOOKBACK_WEEKS)
        ]

    max_counter = F.greatest(F.lit(0), *build_lags("counter"))
    return {
        **{
            f"log_units_{lag}": F.log1p(units)
            for lag, units in enumerate(build_lags("units"))
        },
        **{
            f"damped_units_{lag}": F.log1p(units)
            for lag, units in enumerate(build_lags("damped_units"))
        },
        **{
            f"selling_days_{lag}": days
            for lag, days in enumerate(build_lags("selling_days"))
        },
        "log_total": F.log1p(sum(build_lags("units"))),
        "log_counter": F.log1p(max_counter),
        "is_rounded": (max_counter >= ROUNDED_FROM).cast("double"),
        "price_move": F.col("price_move"),
    }


def fit(history: DataFrame) -> PipelineModel:
    """Fit a model that predicts each week up to the cutoff from the preceding weeks.

    If no item has more than one week of history, there is no training data and the model repeats the last week's units.
    """
    training = history.filter(F.col("weeks_ago") > 0).withColumn(
        "label", F.log1p("next_units")
    )
    if training.isEmpty():
        stages = [
            SQLTransformer(
                statement="SELECT *, log_units_0 AS prediction FROM __THIS__"
            )
        ]
    else:
        stages = [
            VectorAssembler(
                inputCols=history.drop(*_OUTCOME_COLUMNS).columns, outputCol="features"
            ),
            LinearRegression(solver="normal", regParam=0.001),
        ]
    return Pipeline(stages=stages).fit(training)


def predict(model: PipelineModel, history: DataFrame) -> DataFrame:
    """Return each item's ``predicted_units``, its actual units and the naive baseline (last week's units)."""
    return model.transform(history.filter(F.col("weeks_ago") == 0)).select(
        "itemid",
        F.col("next_units").alias("actual_units"),
        F.col("units").alias("naive_units"),
        F.greatest(F.round(F.expm1("prediction"), 6), F.lit(0.0)).alias(
            "predicted_units"
        ),
    )


def compute_rmsle(predictions: DataFrame) -> DataFrame:
    """Return one row with the root mean squared log error of the model and of the naive baseline."""

    def rmsle(prediction_col: str) -> Column:
        return F.sqrt(F.avg((F.log1p(prediction_col) - F.log1p("actual_units")) ** 2))

    return predictions.agg(
        F.count("*").alias("n_items"),
        rmsle("predicted_units").alias("model_error"),
        rmsle("naive_units").alias("naive_error"),
    )
