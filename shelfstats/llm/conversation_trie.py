"""Build a prefix trie over a table of conversations to measure how much text their shared prefixes duplicate.

Each node is a distinct sequence of leading turns, and its *members* are the conversations that start with it. A node is
identified by its smallest member ``conv_id`` and its ``depth``. The root has depth 0 and no turn.

Texts are read once and never shuffled. Each turn is reduced to a digest of its role and text, and a ``prefix`` is the
XOR of 128-bit hashes of its turns' digests and depths. This is a running aggregate, so a conversation of any length can
be scanned in slices. Subtree totals are computed by tree contraction (see ``contraction``).
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstats.llm.contraction import compute_subtree_totals
from shelfstats.llm.tasks import get_rows_per_task, ship_library, materialize_sized
from shelfstats.operators.skew import Fold, RangeSlicer, total
from shelfstats.sources.scratch import materialize

_HASH_HALVES = ("high", "low")
_PREFIX_HASH_SCHEMA = "struct<high: long, low: long>"
# Member ids in a block differ only in this many low bits, which bounds the block size.
_BLOCK_BITS = 10
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class Trie:
    """A prefix trie: ``nodes`` has one row per node, and ``endings`` maps each ``conv_id`` to its final ``prefix``.

    Node columns are ``prefix``, ``conv_id``, ``depth``, ``parent_conv_id``, ``n_chars`` (code points in the last turn),
    ``n_convs`` (member count), ``n_children``, and two subtree totals that include the node itself: ``n_leaves`` and
    ``saved_tokens`` (code points saved by storing each node's text once rather than once per member).
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    conversations: DataFrame, conv_ids: DataFrame | None = None
) -> Trie:
    """Build the trie from the columns ``conv_id`` (integer), ``turn``, ``role`` and ``text``; others are ignored.

    Turns are ordered by ``turn``, nulls first, with ties broken by digest. Duplicate rows count as repeated turns. A
    null role or text is treated as empty, and rows with a null ``conv_id`` are dropped. ``conv_ids`` may list extra
    conversations; those without turns end at the root. With no conversations, the trie has no nodes, not even a root.
    """
    n_chars = F.length("text").cast("long").alias("n_chars")
    turns = materialize(
        _hash_turns(conversations).select("conv_id", "turn", "digest", n_chars)
    )
    steps, n_rows = _steps(turns), turns.count()
    if conv_ids is not None:
        extra_ids = conv_ids.select(F.col("conv_id").cast("long")).dropna()
        steps = steps.unionByName(extra_ids, allowMissingColumns=True).fillna(
            0, _HASH_HALVES
        )
        n_rows += extra_ids.count()
    endings = materialize_sized(
        steps.groupBy("conv_id").agg(
            _to_prefix_hash(*map(F.bit_xor, _HASH_HALVES)).alias("prefix")
        ),
        n_rows,
    )

    prefix_rows = steps.filter(F.col("depth").isNotNull()).withColumns(
        {
            "prefix": _to_prefix_hash(
                *(
                    F.col(half).bitwiseXOR(F.col(f"earlier_{half}"))
                    for half in _HASH_HALVES
                )
            ),
            "parent": _to_prefix_hash(
                *(F.col(f"earlier_{half}") for half in _HASH_HALVES)
            ),
        }
    )
    zero = F.lit(0).cast("long")
    root_rows = endings.withColumns(
        {"prefix": _to_prefix_hash(zero, zero), "depth": zero, "n_chars": zero}
    )
    nodes = prefix_rows.unionByName(root_rows, allowMissingColumns=True).groupBy(
        "prefix", "parent", "depth", "n_chars"
    )
    nodes = materialize_sized(
        nodes.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")),
        n_rows,
    )
    nodes = materialize_sized(_with_parent_and_children(nodes), n_rows)

    measures = {
        "n_leaves": (F.col("n_children") == 0).cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("n_chars"),
    }
    forest = nodes.withColumns(measures).withColumnsRenamed(
        {"conv_id": "node", "parent_conv_id": "parent"}
    )
    totals = compute_subtree_totals(forest, list(measures)).withColumnRenamed(
        "node", "conv_id"
    )
    return Trie(nodes.drop("child").join(totals, ["conv_id", "depth"]), endings)


def with_last_turns(nodes: DataFrame, conversations: DataFrame) -> DataFrame:
    """Add the ``role`` and ``text`` of each node's last turn (null at the root), storing each shared prefix once."""
    turns = _hash_turns(conversations)
    numbered_turns = _with_depth(
        RangeSlicer(turns, ["conv_id"], ["turn", "digest"]), turns
    )
    return nodes.join(
        numbered_turns.select("conv_id", "depth", "role", "text"),
        ["conv_id", "depth"],
        "left",
    )


def with_ending_digests(trie: Trie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a hash of the sorted, comma-joined ids of the conversations ending there.

    Any number of conversations may be identical, so their ids are sorted and serialized in blocks, in parallel. SHA-256
    needs sequential input, so each node's blocks are then streamed through it in order and never collected.
    """
    ship_library(trie.nodes.sparkSession)
    joined_ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    ).alias("ids")
    blocks = trie.endings.groupBy(
        "prefix", F.shiftright("conv_id", _BLOCK_BITS).alias("block")
    ).agg(joined_ids)
    sorted_blocks = blocks.repartition("prefix").sortWithinPartitions("prefix", "block")
    digests = sorted_blocks.mapInArrow(
        _digest_blocks, f"prefix {_PREFIX_HASH_SCHEMA}, ends_sha256 string"
    )
    return trie.nodes.join(digests, "prefix", "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )


def _hash_turns(conversations: DataFrame) -> DataFrame:
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    turns = conversations.select(
        F.col("conv_id").cast("long"), "turn", role, text
    ).dropna(subset="conv_id")
    hash_input = F.concat_ws(":", F.length("role"), "role", "text")
    return turns.withColumn(
        "digest", F.unhex(F.substring(F.sha2(hash_input, 256), 1, 32))
    )


def _with_depth(slicer: RangeSlicer, turns: DataFrame) -> DataFrame:
    return slicer.scan(turns, depth=total(F.lit(1))).withColumn(
        "depth", F.col("depth") + 1
    )


def _steps(turns: DataFrame) -> DataFrame:
    """Add each turn's ``depth``, its two hash halves, and the XOR of the preceding turns' hashes (``earlier_*``)."""
    # Depth is part of the sort key because the second scan must visit duplicate rows in their assigned depth order.
    turns = turns.withColumn("depth", F.lit(0).cast("long"))
    slicer = RangeSlicer(
        turns, ["conv_id"], ["turn", "digest", "depth"], get_rows_per_task(turns)
    )
    hash_cols = {
        half: F.xxhash64(F.lit(half), "depth", "digest") for half in _HASH_HALVES
    }
    hashed_turns = _with_depth(slicer, turns).withColumns(hash_cols)
    return slicer.scan(
        hashed_turns,
        **{f"earlier_{half}": _xor_fold(F.col(half)) for half in _HASH_HALVES},
    )


def _xor_fold(value: Column) -> Fold:
    return Fold(
        value,
        running=F.bit_xor,
        of_slice=lambda column, _: F.bit_xor(column),
        merge=lambda acc, current: F.coalesce(acc, F.lit(0)).bitwiseXOR(
            F.coalesce(current, F.lit(0))
        ),
    )


def _to_prefix_hash(*halves: Column) -> Column:
    return F.struct(*halves).cast(_PREFIX_HASH_SCHEMA)


def _with_parent_and_children(nodes: DataFrame) -> DataFrame:
    """Replace ``parent`` with ``parent_conv_id``, and add ``n_children`` and the first ``child``.

    To handle skew, the join for a parent with many children is split across several tasks.
    """
    parents = nodes.select(
        F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id")
    )
    by_parent = nodes.groupBy(F.col("parent").alias("prefix"))
    child_stats = by_parent.agg(
        F.count("*").alias("n_children"), F.min("conv_id").alias("child")
    )
    joined = (
        RangeSlicer(nodes, ["parent"], ["conv_id"], get_rows_per_task(nodes))
        .join(nodes, parents)
        .drop("parent")
    )
    return joined.join(child_stats, "prefix", "left").fillna({"n_children": 0})


def _digest_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict]:
        for prefix, blocks in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("prefix"),
        ):
            digest = hashlib.sha256(next(blocks)["ids"].encode())
            for block in blocks:
                digest.update(f",{block['ids']}".encode())
            yield {"prefix": prefix, "ends_sha256": digest.hexdigest()}

    return map(pa.RecordBatch.from_pylist, batched(iter_digests(), _DIGESTS_PER_BATCH))
