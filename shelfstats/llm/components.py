"""Group near-duplicates into connected components, given the edges between them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstats.llm.tasks import get_rows_per_task, ship_library
from shelfstats.operators.graph import connected_components
from shelfstats.operators.skew import RangeSlicer
from shelfstats.sources.scratch import materialize

EDGE_SCHEMA = "node long, other long"
EDGES_PER_TASK = 500_000


def find_component_roots(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the smallest node reachable from each node in ``0:n_nodes``, given edges between ``left`` and ``right``."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def build_star_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Return one edge from each non-root node to its root, preserving the connectivity of the original edges."""
    is_non_root = roots != np.arange(len(roots))
    return pa.record_batch(
        {"node": nodes[is_non_root], "other": nodes[roots[is_non_root]]}
    )


def with_connected_components(
    members: DataFrame,
    edges: DataFrame,
    id_column: str,
    links_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Add ``root`` and ``component_id``: the minimum ``node`` and minimum member id in each member's component.

    Each task first contracts about ``links_per_task`` edges into stars, so the distributed search needs fewer iterations.
    ``members`` should be materialized. Components that exceed the per-task row limit are joined across several tasks.
    """
    ship_library(members.sparkSession)
    edges = materialize(edges)
    star_edges = edges.repartition(edges.count() // links_per_task + 1).mapInArrow(
        _contract_edges, EDGE_SCHEMA
    )
    rows_per_task = get_rows_per_task(members)
    labeled_df = RangeSlicer(members, ["node"], [id_column], rows_per_task).join(
        members, connected_components(star_edges, "node", "other")
    )
    labeled_df = materialize(labeled_df.withColumn("root", F.coalesce("root", "node")))
    component_ids = labeled_df.groupBy("root").agg(
        F.min(id_column).alias("component_id")
    )
    return RangeSlicer(labeled_df, ["root"], [id_column], rows_per_task).join(
        labeled_df, component_ids
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if endpoints := [
        np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]:
        nodes, (left, right) = np.unique(np.hstack(endpoints), return_inverse=True)
        yield build_star_edges(nodes, find_component_roots(left, right, len(nodes)))
