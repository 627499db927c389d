"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size rather than with its diameter, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstats.operators.skew import skew_join
from shelfstats.sources.scratch import materialize


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component."""
    parent_edges = edges.select(
        F.greatest(left, right).alias("node"), F.least(left, right).alias("parent")
    )
    parent_edges = materialize(
        parent_edges.filter(F.col("node") != F.col("parent")).distinct()
    )
    while not _is_star_forest(parent_edges):
        parent_edges = materialize(_small_star(materialize(_large_star(parent_edges))))
    return parent_edges.withColumnRenamed("parent", "root")


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    min_grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = skew_join(edges, min_grandparents, "parent", spread_by="node")
    return joined.select(
        "node", F.coalesce("least", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's smallest parent."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = skew_join(edges, _get_min_parents(edges), "node", spread_by="parent")
    return joined.select(child.alias("node"), F.col("least").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    is_unconverged = (F.max("is_child") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
