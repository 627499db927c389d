"""Jobs that train the ML models and publish their predictions and evaluation metrics."""

import logging
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from shelfstats.models import categories, demand
from shelfstats.operators.calendar import Calendar
from shelfstats.operators.sales import build_item_facts
from shelfstats.sources import tables
from shelfstats.sources.scratch import materialize
from shelfstats.sources.store import Store

# Metadata key: the path of the saved model that produced the published demand predictions.
DEMAND_MODEL = "demand_model"

_log = logging.getLogger(__name__)


def train_demand_model(store: Store, output: Store, hold_out: bool = True) -> None:
    """Train and save a demand model, and publish its ``demand_predictions``.

    With ``hold_out``, the log's last week is excluded from training and predicted, and ``demand_errors``
    compares the model with the naive baseline. Otherwise it forecasts the week after the log ends.
    """
    changes = tables.scan_changes(store)
    cutoff = F.date_sub(Calendar.of(changes).last, 7 if hold_out else 0)
    history = materialize(
        demand.build_weekly_history(build_item_facts(changes), cutoff)
    )
    model_path = f"{output.root}/models/demand-{uuid.uuid4().hex}"
    demand.fit(history).save(model_path)
    predictions = demand.predict(PipelineModel.load(model_path), history)
    with output.commit() as commit:
        commit.mark(DEMAND_MODEL, model_path)
        commit.replace(
            "demand_predictions",
            predictions if hold_out else predictions.drop("actual_units"),
        )
        if hold_out:
            commit.replace(
                "demand_errors", demand.compute_rmsle(commit.read("demand_predictions"))
            )
            _log.info(
                "On the held-out week: %s",
                commit.read("demand_errors").first().asDict(),
            )


def train_category_model(store: Store, output: Store) -> None:
    """Train and publish the ``category_model``, its ``category_suggestions`` and its holdout ``category_accuracy``."""
    items = materialize(categories.assign_splits(tables.scan_products(store)))
    is_training = F.col("item_role") == "training"
    fallback = categories.get_majority_category(items.filter(is_training))
    with output.commit() as commit:
        commit.replace("category_model", categories.fit(items.filter(is_training)))
        suggestions = categories.predict(
            commit.read("category_model"), items.filter(~is_training), fallback
        )
        commit.replace("category_suggestions", suggestions)
        commit.replace(
            "category_accuracy",
            categories.compute_accuracy(commit.read("category_suggestions"), fallback),
        )
        _log.info(
            "On the held-out items: %s",
            commit.read("category_accuracy").first().asDict(),
        )
