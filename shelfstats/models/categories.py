"""Predict an item's category from its name.

There are as many categories as search terms, so a classifier with a weight per word and category
would not fit on a single machine. The model is a lookup table instead: each n-gram in the training
names votes for its most frequent category, weighted by how reliably it predicts that category.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstats.functions.listing_text import tokenize_name
from shelfstats.operators.skew import skew_join
from shelfstats.operators.snapshot import get_first_row_per_item

MAX_PHRASE_WORDS = 4
HOLDOUT_MODULUS = 5


def assign_splits(product: DataFrame) -> DataFrame:
    """Assign each named item an ``item_role``: "training", "holdout", or "unlabelled" if it has no category."""
    split = (
        F.when(F.col("category").isNull(), "unlabelled")
        .when(F.col("itemid") % HOLDOUT_MODULUS == 0, "holdout")
        .otherwise("training")
    )
    return (
        get_first_row_per_item(product, "category", "name")
        .filter(F.col("name") != "")
        .withColumn("item_role", split)
    )


def _extract_ngrams(items: DataFrame, *columns: str) -> DataFrame:
    """Return one row per item and distinct n-gram of up to ``MAX_PHRASE_WORDS`` words in its name."""

    def build_ngrams(length: int) -> Column:
        return F.transform(
            "words",
            lambda _, index: F.array_join(F.slice("words", index + 1, length), " "),
        )

    ngrams = F.array_distinct(
        F.concat(*(build_ngrams(length) for length in range(1, MAX_PHRASE_WORDS + 1)))
    )
    return items.withColumn("words", tokenize_name(F.col("name"))).select(
        *columns, F.explode(ngrams).alias("phrase")
    )


def _top_weighted_category(weight_col: str) -> Column:
    return F.min_by("category", F.struct(-F.col(weight_col), "category"))


def fit(training: DataFrame) -> DataFrame:
    """Fit the model: one row per ``phrase``, with the ``category`` it votes for and its ``weight``."""
    counts = _extract_ngrams(training, "category").groupBy("phrase", "category").count()
    # Adding 1 discounts rare phrases, and the exponent lets one discriminative phrase outweigh many ambiguous ones.
    # Integer weights make the sum order-independent, so identical names get identical predictions.
    weight = F.ceil(10**9 * (F.max("count") / (F.sum("count") + 1)) ** 4)
    return counts.groupBy("phrase").agg(
        _top_weighted_category("count").alias("category"), weight.alias("weight")
    )


def get_majority_category(training: DataFrame) -> str | None:
    """Return the most frequent training category, used as both the baseline and the fallback prediction."""
    return (
        training.groupBy("category")
        .count()
        .agg(_top_weighted_category("count"))
        .first()[0]
    )


def predict(model: DataFrame, items: DataFrame, fallback: str | None) -> DataFrame:
    """Add ``predicted_category``; a name without any known phrase gets the ``fallback``."""
    top_categories = (
        skew_join(
            _extract_ngrams(items, "itemid"),
            model,
            "phrase",
            spread_by="itemid",
            how="inner",
        )
        .groupBy("itemid", "category")
        .agg(F.sum("weight").alias("votes"))
        .groupBy("itemid")
        .agg(_top_weighted_category("votes").alias("winner"))
    )
    predicted = F.coalesce("winner", F.lit(fallback)).alias("predicted_category")
    return items.join(top_categories, "itemid", "left").select(
        *items.columns, predicted
    )


def compute_accuracy(predictions: DataFrame, fallback: str | None) -> DataFrame:
    """Return one row with the holdout accuracy of the model and of always predicting ``fallback``."""

    def accuracy(prediction: Column) -> Column:
        return F.avg(prediction.eqNullSafe(F.col("category")).cast("int"))

    return predictions.filter(F.col("item_role") == "holdout").agg(
        F.count("*").alias("n_holdout"),
        accuracy(F.col("predicted_category")).alias("model_accuracy"),
        accuracy(F.lit(fallback)).alias("commonest_accuracy"),
    )
