"""Compute totals for every subtree of a forest using parallel tree contraction.

See Miller and Reif, "Parallel Tree Contraction and Its Application" (1985). Each pass *rakes* all leaves into their
parents and then *compresses* single-child chains by splicing out roughly every other node. The number of passes is
therefore logarithmic in the depth, and each pass processes only a fraction of the previous pass's rows. The passes are
then expanded in reverse order, deriving each spliced node's total from that of the child that replaced it.

Rake and compress share a single join per pass. Every node sends a message to its parent, and a node selected for
splicing also sends one to its successor (``heir``), which is its only child. If that child is raked, the splice is
cancelled and the node becomes a leaf. Its parent is left with a stale ``heir``, which is never used because the leaf is
raked in the next pass.

For each measure, a node stores ``own``, the sum over itself and all nodes raked into it, and ``above``, the sum over
all nodes spliced out between it and its current parent. Every pass is materialized, so it survives executor loss.
Messages are aggregated before the join, so every join has one row per key regardless of a node's fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstats.functions.aggregates import sum_or_zero
from shelfstats.llm.tasks import materialize_sized

_NODE_KEYS = ["node", "depth"]
_PARENT_KEYS = ["parent", "parent_depth"]
_SUCCESSOR_KEYS = ["heir", "heir_depth"]


def compute_subtree_totals(forest: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return ``node``, ``depth`` and the sum of each integer measure over the node and all its descendants.

    ``forest`` has one row per node: ``node``, an id that is unique within its ``depth``; ``parent``, the id of a node
    at ``depth - 1``, or null for a root; ``n_children``; ``child``, the id of any one child; and the measures, where
    null is treated as 0.
    """
    measure_ids = range(len(measures))
    depth = F.col("depth").cast("long")
    nodes = forest.select(
        "node",
        depth,
        "parent",
        (depth - 1).alias("parent_depth"),
        "n_children",
        F.col("child").alias("heir"),
        (depth + 1).alias("heir_depth"),
        *(
            F.coalesce(name, F.lit(0)).cast("long").alias(f"own_{i}")
            for i, name in enumerate(measures)
        ),
        *(F.lit(0).cast("long").alias(f"above_{i}") for i in measure_ids),
        F.lit(False).alias("spliced"),
    )
    is_spliced = F.col("spliced")
    is_internal = (F.col("n_children") > 0) & ~is_spliced
    count_exprs = [
        F.count_if(condition)
        for condition in (
            is_spliced,
            is_internal,
            is_internal & F.col("parent").isNotNull(),
        )
    ]
    passes, (_, n_internal, n_non_root_internal) = [], nodes.agg(*count_exprs).first()
    while n_non_root_internal:
        contracted = materialize_sized(_contract(nodes, measure_ids), n_internal)
        n_spliced, n_internal, n_non_root_internal = contracted.agg(
            *count_exprs
        ).first()
        passes.append(
            (
                _filter_leaves(nodes, measure_ids),
                contracted.filter(is_spliced),
                n_spliced,
            )
        )
        nodes = contracted.filter(~is_spliced)

    totals = _filter_leaves(nodes, measure_ids)
    for leaves, spliced, n_spliced in reversed(passes):
        if n_spliced:
            totals = totals.union(
                materialize_sized(_expand(spliced, totals, measure_ids), n_spliced)
            )
        totals = totals.union(leaves)
    totals = totals.union(_compute_star_root_totals(nodes, measure_ids))
    return totals.withColumnsRenamed(
        {f"own_{i}": name for i, name in enumerate(measures)}
    )


def _filter_leaves(nodes: DataFrame, measure_ids: range) -> DataFrame:
    """Return the leaf nodes, whose ``own`` sums are already their subtree totals."""
    return nodes.filter("n_children = 0").select(
        *_NODE_KEYS, *(f"own_{i}" for i in measure_ids)
    )


def _compute_star_root_totals(nodes: DataFrame, measure_ids: range) -> DataFrame:
    """Compute the totals of roots whose children are all leaves. This final rake needs no join."""
    star_nodes = nodes.filter("parent IS NOT NULL OR n_children > 0")
    is_root = F.col("parent").isNull()
    root_keys = (
        F.when(is_root, F.col(key)).otherwise(F.col(parent_key)).alias(key)
        for key, parent_key in zip(_NODE_KEYS, _PARENT_KEYS)
    )
    return star_nodes.groupBy(*root_keys).agg(
        *(F.sum(_contribution_to_parent(i)) for i in measure_ids)
    )


def _contract(nodes: DataFrame, measure_ids: range) -> DataFrame:
    """Run one pass and return the internal nodes. For ``spliced`` nodes, ``below`` sums all between node and successor."""
    messages = _rake(nodes, measure_ids).unionByName(
        _compress(nodes, measure_ids), allowMissingColumns=True
    )
    aggregated_messages = messages.groupBy(*_NODE_KEYS).agg(
        F.count("heir").alias("n_children"),
        *(
            F.max(name).alias(name)
            for name in (*_SUCCESSOR_KEYS, *(f"new_{name}" for name in _PARENT_KEYS))
        ),
        *(
            sum_or_zero(f"{prefix}_{i}").alias(f"{prefix}_{i}")
            for prefix in ("raked", "below", "passed")
            for i in measure_ids
        ),
    )
    sum_columns = (f"{prefix}_{i}" for prefix in ("own", "above") for i in measure_ids)
    internal_nodes = nodes.filter("n_children > 0").select(
        *_NODE_KEYS, *_PARENT_KEYS, *sum_columns, _should_splice().alias("due")
    )
    return internal_nodes.join(aggregated_messages, _NODE_KEYS).select(
        *_NODE_KEYS,
        *(F.coalesce(f"new_{name}", name).alias(name) for name in _PARENT_KEYS),
        "n_children",
        *_SUCCESSOR_KEYS,
        *(
            (F.col(f"own_{i}") + F.col(f"raked_{i}")).alias(f"own_{i}")
            for i in measure_ids
        ),
        *(
            (F.col(f"above_{i}") + F.col(f"passed_{i}")).alias(f"above_{i}")
            for i in measure_ids
        ),
        *(f"below_{i}" for i in measure_ids),
        (F.col("due") & (F.col("n_children") == 1)).alias("spliced"),
    )


def _rake(nodes: DataFrame, measure_ids: range) -> DataFrame:
    """Build child-to-parent messages: a leaf sends its sums, any other node the key of the parent's child after this pass."""
    is_leaf = F.col("n_children") == 0
    should_splice = _should_splice()
    successor = (
        F.when(should_splice, F.col(successor_key))
        .when(~is_leaf, F.col(key))
        .alias(successor_key)
        for key, successor_key in zip(_NODE_KEYS, _SUCCESSOR_KEYS)
    )
    return nodes.select(
        *_alias_as_node_keys(_PARENT_KEYS),
        *successor,
        *(
            F.when(is_leaf, _contribution_to_parent(i)).alias(f"raked_{i}")
            for i in measure_ids
        ),
        *(
            F.when(~is_leaf, F.col(f"above_{i}")).alias(f"below_{i}")
            for i in measure_ids
        ),
    )


def _compress(nodes: DataFrame, measure_ids: range) -> DataFrame:
    """Build messages that give the successor of each node selected for splicing its new parent and the bypassed sums."""
    return nodes.filter(_should_splice()).select(
        *_alias_as_node_keys(_SUCCESSOR_KEYS),
        *(F.col(name).alias(f"new_{name}") for name in _PARENT_KEYS),
        *(_contribution_to_parent(i).alias(f"passed_{i}") for i in measure_ids),
    )


def _alias_as_node_keys(key_columns: Sequence[str]) -> list[Column]:
    return [F.col(column).alias(name) for column, name in zip(key_columns, _NODE_KEYS)]


def _should_splice() -> Column:
    """True for a node with a parent, one child and lower priority than both, so adjacent nodes never splice together."""
    is_local_min = (_splice_priority(*_NODE_KEYS) < _splice_priority(*_PARENT_KEYS)) & (
        _splice_priority(*_NODE_KEYS) < _splice_priority(*_SUCCESSOR_KEYS)
    )
    return (F.col("n_children") == 1) & F.col("parent").isNotNull() & is_local_min


def _expand(spliced: DataFrame, totals: DataFrame, measure_ids: range) -> DataFrame:
    """Compute each spliced node's totals from its own sums, its successor's totals and the sums between the two."""
    successor_totals = totals.toDF(
        *_SUCCESSOR_KEYS, *(f"heir_{i}" for i in measure_ids)
    )
    sum_exprs = (
        (F.col(f"own_{i}") + F.col(f"below_{i}") + F.col(f"heir_{i}")).alias(f"own_{i}")
        for i in measure_ids
    )
    return spliced.join(successor_totals, _SUCCESSOR_KEYS).select(
        *_NODE_KEYS, *sum_exprs
    )


def _contribution_to_parent(measure_id: int) -> Column:
    """Return the amount that a node contributes to its parent when it is removed."""
    return F.col(f"own_{measure_id}") + F.col(f"above_{measure_id}")


def _splice_priority(node_column: str, depth_column: str) -> Column:
    """Order by the depth's lowest set bit, which halves an unbroken chain in each pass, and break ties by hash."""
    nonzero_depth = F.col(depth_column).bitwiseOR(2**62)
    return F.struct(
        nonzero_depth.bitwiseAND(-nonzero_depth).alias("bit"),
        F.xxhash64(node_column, depth_column).alias("draw"),
    )
