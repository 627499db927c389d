"""Near-duplicate detection using 64-bit SimHash fingerprints and the pigeonring filter.

Each fingerprint is split into m segments arranged in a ring. If two fingerprints differ in at most d bits, there is a
start segment from which every chain of l consecutive segments differs in at most l * d / m bits. See Qin and Xiao,
"Pigeonring: A Principle for Faster Thresholded Similarity Search" (2018). Chains with a bit budget of zero form the
blocking key, longer chains prune the candidate pairs, and only the remaining pairs get the full Hamming distance check.
The filter has no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstats.llm.components import (
    EDGE_SCHEMA,
    find_component_roots,
    build_star_edges,
    with_connected_components,
)
from shelfstats.llm.payload import unpack_payload, pack_payload
from shelfstats.llm.tasks import (
    sizes_to_offsets,
    chunks,
    get_bytes_and_offsets,
    concat_ranges,
    make_text_udf,
)
from shelfstats.operators.skew import skew_join
from shelfstats.sources.scratch import materialize
from shelfstats.sources.sizes import repartition_if_small

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BLOCK_ROWS = 1_024

_HASH_SEED = 42
_FINGERPRINTS_PER_PASS = 16_384
_BYTE_NORMALIZATION_TABLE = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\v\f\r", b"     "))
)
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


@dataclass(frozen=True)
class Ring:
    """Bit masks and thresholds for the pigeonring filter.

    ``masks[start, l - 1]`` selects the chain of ``l`` segments beginning at ``start``, and ``budgets[l - 1]`` is the
    maximum number of bits that may differ in that chain.
    """

    masks: np.ndarray
    budgets: np.ndarray

    @classmethod
    def for_distance(cls, max_distance: int) -> "Ring":
        """Build a ring of ``2d + 1`` segments for a maximum Hamming distance of ``d``.

        A chain of two segments must then match exactly, giving a longer key than ``d + 1`` pigeonhole segments would.
        """
        if not 0 <= max_distance < 32:
            raise ValueError("The distance must be between 0 and 31 bits")
        n_segments = 2 * max_distance + 1
        bit_offsets = [64 * index // n_segments for index in range(n_segments + 1)]
        segments = np.array(
            [2**high - 2**low for low, high in zip(bit_offsets, bit_offsets[1:])],
            np.uint64,
        )
        masks = np.stack(
            [
                np.bitwise_or.accumulate(np.roll(segments, -start))
                for start in range(n_segments)
            ]
        )
        return cls(masks, np.arange(1, n_segments + 1) * max_distance // n_segments)

    @property
    def key_masks(self) -> list[int]:
        """The mask of the longest chain that must match exactly from each start, as a signed integer."""
        return (
            self.masks[:, np.count_nonzero(self.budgets == 0) - 1]
            .astype(np.int64)
            .tolist()
        )

    def survivors(self, xor_bits: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of pairs within budget at every chain length. The last chain is the full Hamming check."""
        candidates = np.arange(len(xor_bits))
        for chain in np.flatnonzero(self.budgets):
            in_budget = (
                np.bitwise_count(xor_bits & self.masks[:, chain].take(starts))
                <= self.budgets[chain]
            )
            candidates = candidates[in_budget]
            xor_bits = xor_bits[in_budget]
            starts = starts[in_budget]
        return candidates


def find_simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id`` (the minimum id in its component).

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than one shingle counts as a single shingle.
    Null and blank texts have a fingerprint of zero, which is matched like any other. Duplicate rows are preserved. Rows
    with a null id are matched too, but never supply the ``component_id``. Other columns are ignored.
    Each text is loaded whole, so task memory grows with the longest text.
    """
    groups = _assign_groups(docs, shingle_words, max_distance, block_rows)
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Keep the row with the minimum id in each group from :func:`find_simhash_groups`, with its columns unchanged.

    Exactly one row per group is kept, even with duplicate or null ids. A null id is kept only if its group has no
    non-null id.
    """
    groups = _assign_groups(docs, shingle_words, max_distance, block_rows)
    first_row = F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_hash")).alias(
        "first"
    )
    keys_to_keep = (
        groups.groupBy("root")
        .agg(first_row)
        .select(_row_key("first.doc_id", "first.text_hash"))
    )
    keyed_docs = docs.select(pack_payload(), _row_key("doc_id", F.xxhash64("text")))
    return unpack_payload(
        keyed_docs.dropDuplicates(["identity"]).join(
            keys_to_keep, "identity", "left_semi"
        )
    )


def _row_key(doc_id: str, text_hash: Column | str) -> Column:
    """Build a single key for both deduplication and the join, so the texts are shuffled only once."""
    return F.concat_ws("/", doc_id, text_hash).alias("identity")


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, block_rows: int
) -> DataFrame:
    ring = Ring.for_distance(max_distance)
    simhash_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: _compute_fingerprints(texts, shingle_words),
        "long",
    )
    columns = (
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        simhash_udf("text").alias("node"),
    )
    members = materialize(repartition_if_small(docs).select(*columns))
    return with_connected_components(
        members,
        _find_edges(members.select("node").distinct(), ring, block_rows),
        "doc_id",
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    data, offsets = get_bytes_and_offsets(texts)
    padded = np.frombuffer(
        np.insert(data, offsets, ord(" "))
        .tobytes()
        .translate(_BYTE_NORMALIZATION_TABLE),
        np.uint8,
    )
    in_word = padded != ord(" ")
    text_offsets = np.searchsorted(
        np.flatnonzero(in_word[1:] & ~in_word[:-1]), offsets + np.arange(len(offsets))
    )
    # Collapse whitespace to one space after each word, so that every shingle is a contiguous slice.
    collapsed = padded[1:][in_word[1:] | in_word[:-1]]
    word_starts = np.concatenate([[0], np.flatnonzero(collapsed == ord(" ")) + 1])

    n_words = np.diff(text_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    first_words = concat_ranges(text_offsets[:-1], n_shingles)
    ends = (
        word_starts[
            first_words + np.repeat(np.minimum(n_words, shingle_words), n_shingles)
        ]
        - 1
    )
    shingles = map(
        collapsed.tobytes().__getitem__,
        map(slice, memoryview(word_starts[first_words]), memoryview(ends)),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)),
        "<u8",
        len(first_words),
    )

    bin_offsets = np.repeat(256 * np.arange(len(texts)), n_shingles)
    bit_counts = [
        np.bincount(bin_offsets + hash_bytes, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for hash_bytes in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def _find_edges(fingerprints: DataFrame, ring: Ring, block_rows: int) -> DataFrame:
    """Return edges between distinct fingerprints that give the same components as all pairs within the distance.

    A hot key with more than ``block_rows`` fingerprints is hash-partitioned into blocks, and each pair of blocks is
    compared as a separate tile.
    """
    blocking_keys = (
        F.struct(
            F.lit(start).alias("start"),
            F.col("node").bitwiseAND(F.lit(mask).cast("long")).alias("bits"),
        )
        for start, mask in enumerate(ring.key_masks)
    )
    keyed_nodes = fingerprints.select(
        "node", F.explode(F.array(*blocking_keys)).alias("key")
    )
    hot_keys = (
        keyed_nodes.groupBy("key")
        .agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
        .filter("blocks > 1")
    )
    n_blocks = F.coalesce("blocks", F.lit(1))
    replicated = skew_join(
        keyed_nodes, materialize(hot_keys), "key", spread_by="node"
    ).select(
        "key",
        "node",
        F.pmod(F.hash("node"), n_blocks).alias("own"),
        F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("partner"),
    )
    tiles = replicated.groupBy(
        "key", F.least("own", "partner"), F.greatest("own", "partner")
    )
    tiles = (
        tiles.agg(F.collect_list("node").alias("nodes"))
        .filter(F.size("nodes") > 1)
        .select("key.start", "nodes")
    )

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(
                batch["nodes"].value_lengths().to_numpy(), _FINGERPRINTS_PER_PASS
            ):
                yield _find_edges_within_tiles(batch[chunk], ring)

    return tiles.mapInArrow(find_partition_edges, EDGE_SCHEMA)


def _find_edges_within_tiles(tiles: pa.RecordBatch, ring: Ring) -> pa.RecordBatch:
    """Compare all pairs of fingerprints within each tile, one index gap at a time and vectorized across tiles."""
    nodes = tiles["nodes"].flatten().to_numpy()
    sizes = tiles["nodes"].value_lengths().to_numpy()
    bits = nodes.view(np.uint64)
    starts = np.repeat(tiles["start"].to_numpy(), sizes)
    tile_end = np.repeat(sizes_to_offsets(sizes)[1:], sizes)
    active = np.arange(len(nodes))
    left = []
    right = []
    for gap in range(1, sizes.max()):
        active = active[active + gap < tile_end[active]]
        matched = active[
            ring.survivors(bits[active] ^ bits[active + gap], starts[active])
        ]
        left.append(matched)
        right.append(matched + gap)
    return build_star_edges(
        nodes,
        find_component_roots(np.concatenate(left), np.concatenate(right), len(nodes)),
    )
