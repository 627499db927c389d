"""Cluster items by sales volume, sales frequency and price."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstats.functions.measures import positive_or_null
from shelfstats.sources.scratch import materialize


def build_demand_profiles(facts: DataFrame) -> DataFrame:
    """Aggregate units, selling days and mean positive price per item, dropping items with no positive price."""
    profiles = facts.groupBy("itemid").agg(
        F.sum("diff_sales").alias("sales"),
        F.count_if(F.col("diff_sales") > 0).alias("selling_days"),
        F.avg(positive_or_null(F.col("price"))).alias("avg_price"),
    )
    return profiles.filter(F.col("avg_price").isNotNull())


def assign_demand_segments(
    facts: DataFrame, n_segments: int = 5, n_starts: int = 2
) -> DataFrame:
    """Add a k-means ``segment`` to the demand profiles, using the best of ``n_starts`` seeded runs.

    Units and prices are log-transformed, and all three features are standardized.
    """
    profiles = materialize(build_demand_profiles(facts))
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    # Round so that standardization does not amplify floating-point noise from averaging equal prices.
    features = F.array(
        F.log1p("sales"),
        F.col("selling_days").cast("double"),
        F.round(F.log("avg_price"), 12),
    )
    items = profiles.withColumn("measures", array_to_vector(features))
    scaled = (
        StandardScaler(inputCol="measures", outputCol="features", withMean=True)
        .fit(items)
        .transform(items)
    )
    models = (
        KMeans(
            k=n_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
        ).fit(scaled)
        for seed in range(n_starts)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled).select(*profiles.columns, "segment")
