"""Find near-duplicate embeddings with product quantization and verify them with exact cosine similarity.

Exact duplicates are first merged into one weighted vector. Each vector is then assigned to one inverted list in one
region, and is sent as a query to nearby regions: once per region, however many lists it probes there. Table lookups on
the members' codes select candidate pairs, which are verified by cosine similarity in double precision.

Two unit vectors that meet the threshold are at most a radius r apart, so if they lie in different regions, one is
within r/2 of the boundary between them. Across that boundary, a vector probes every list within r. Each member's
quantization error is known, so anything within r plus that error is a candidate. These filters never drop a true link.

In high dimensions, the number of nearby boundaries grows with the number of regions. Each vector is therefore sent only
to its few nearest regions, and a link is missed if neither vector probes the other's region.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstats.llm.components import find_component_roots, with_connected_components
from shelfstats.llm.quantization import VectorIndex
from shelfstats.llm.sampling import sample_by_hash
from shelfstats.llm.tasks import (
    to_binary_array,
    sizes_to_offsets,
    get_bytes_and_offsets,
    ship_library,
)
from shelfstats.operators.skew import skew_join
from shelfstats.sources.scratch import materialize

SIMILARITY_THRESHOLD = 0.98
MAX_PROBES = 4

_CELL_KEYS = ["label", "dimension", "region"]
_ENCODING_SCHEMA = "home int, list int, codes binary, error double, probes array<int>"
_VECTORS_PER_BATCH = 1_024
_SAMPLES_PER_CENTROID = 8
# Allows for rounding error in the single-precision distance lookups.
_TOLERANCE = 1e-4


def find_duplicate_embeddings(
    embeddings: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    *,
    sample_rows: int = 16_384,
    region_rows: int = 4_096,
    list_rows: int = 256,
    subspace_width: int = 4,
    n_codes: int = 64,
    reach: float = 1.0,
    max_probes: int | None = MAX_PROBES,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each input row of ``vec_id``, ``embedding`` and ``label``.

    Two rows are linked if they have the same label and dimension and a cosine similarity of at least ``threshold``.
    ``component_id`` is the smallest id in a row's connected component, and ``kept`` flags the row with that id. A row
    has no links if its label is null, or if its vector is null, empty, zero, or has a null or non-finite element.
    Duplicate rows are linked to each other. A row with a null id can be linked, but never supplies the component id
    and is not kept. Other columns are ignored.

    The index is trained on at most ``sample_rows`` vectors but covers every vector. It targets ``region_rows`` vectors
    of the largest label per region and ``list_rows`` per list, as far as the sample allows. A ``reach`` below 1 reduces
    probing and may miss links. Each region is compared in tiles of about ``block_rows`` members by as many queries.
    Each vector is shuffled to at most ``max_probes`` regions, giving a recall above 0.9 for pairs right at the
    threshold and higher for closer ones. With ``None`` the search is exact, but the shuffle grows with region count.
    """
    ship_library(embeddings.sparkSession)
    is_valid = _is_valid_vector(F.col("embedding")) & F.col("label").isNotNull()
    # Use two hashes, since a single 64-bit hash would collide across billions of vectors.
    hashes = (
        F.xxhash64(F.lit(half), "label", "embedding").alias(half)
        for half in ("high", "low")
    )
    content_hash = F.when(is_valid, F.struct(*hashes)).alias("content")
    hashed_df = materialize(
        embeddings.select("vec_id", "label", "embedding", content_hash)
    )
    valid_df = hashed_df.filter(F.col("content").isNotNull())
    deduplicated = valid_df.groupBy("content", "label", "embedding").agg(
        F.count("*").alias("copies")
    )
    # Node ids are stable because they are materialized before use.
    with_node_ids = deduplicated.withColumn("node", F.monotonically_increasing_id())
    vectors = materialize(with_node_ids.withColumn("dimension", F.size("embedding")))

    result = hashed_df.filter(F.col("content").isNull()).select(
        "vec_id", F.lit(0).cast("long").alias("n_links")
    )
    result = result.withColumn("component_id", F.col("vec_id"))
    if index := _fit_index(
        vectors, sample_rows, region_rows, list_rows, subspace_width, n_codes
    ):
        edges = materialize(
            _search(vectors, index, threshold, reach, max_probes, block_rows)
        )
        degrees = vectors.join(
            edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
        degrees = degrees.select("content", "node", n_links.alias("n_links"))
        members = materialize(
            skew_join(
                valid_df.select("vec_id", "content"), degrees, "content", "vec_id"
            ).drop("content")
        )
        components = with_connected_components(
            members, edges.filter("node != other").drop("links"), "vec_id"
        )
        result = components.select(*result.columns).unionByName(result)
    return result.withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))
    )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return is_finite & F.exists(vector, lambda value: value != 0)


def _fit_index(
    vectors: DataFrame,
    sample_rows: int,
    region_rows: int,
    list_rows: int,
    subspace_width: int,
    n_codes: int,
) -> VectorIndex | None:
    n_vectors, max_label_count = (
        vectors.groupBy("label").count().agg(F.sum("count"), F.max("count")).first()
    )
    if not n_vectors:
        return None
    sample = sample_by_hash(
        vectors.select("content", "embedding"), n_vectors, sample_rows, "content"
    ).toArrow()
    sample = sample["embedding"].combine_chunks()
    dimension = subspace_width * math.ceil(
        np.median(sample.value_lengths()) / subspace_width
    )
    max_centroids = max(1, len(sample) // _SAMPLES_PER_CENTROID)
    n_regions = min(math.ceil(max_label_count / region_rows), max_centroids)
    n_lists = min(math.ceil(max_label_count / n_regions / list_rows), max_centroids)
    return VectorIndex.fit(
        _normalize_vectors(sample, dimension),
        n_regions,
        n_lists,
        subspace_width,
        n_codes,
    )


def _normalize_vectors(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    """L2-normalize, then pad or truncate to ``dimension``. Truncation only reduces distances, so no link is lost."""
    lengths = vectors.value_lengths().to_numpy()
    result = np.zeros((len(vectors), dimension))
    for length in np.unique(lengths):
        values = (
            vectors.filter(lengths == length)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, length)
        )
        values /= np.abs(values).max(axis=1, keepdims=True)
        result[lengths == length, :length] = (
            values / np.linalg.norm(values, axis=1, keepdims=True)
        )[:, :dimension]
    return result


def _iter_batches(values: np.ndarray | pa.Array) -> Iterator[np.ndarray | pa.Array]:
    return (
        values[start : start + _VECTORS_PER_BATCH]
        for start in range(0, len(values), _VECTORS_PER_BATCH)
    )


def _search(
    vectors: DataFrame,
    index: VectorIndex,
    threshold: float,
    reach: float,
    max_probes: int | None,
    block_rows: int,
) -> DataFrame:
    """Return one row per tile and linked ``node``, with its ``links`` count and an ``other`` node in its component."""
    radius = math.sqrt(max(2 - 2 * threshold, 0))

    def encode(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _encode(chunk, index, reach * radius / 2, max_probes)
                for chunk in _iter_batches(batch)
            ]
        )

    indexed = vectors.withColumn(
        "encoding", F.arrow_udf(encode, _ENCODING_SCHEMA)("embedding")
    )
    indexed = materialize(
        indexed.select(
            "label", "dimension", "node", "copies", "embedding", "encoding.*"
        )
    )
    entries = indexed.withColumn("region", F.explode("probes")).withColumn(
        "cell", F.struct(*_CELL_KEYS)
    )
    is_home_region = F.col("region") == F.col("home")
    cells = entries.groupBy("cell").agg(
        F.count_if(is_home_region).alias("members"), F.count("*").alias("queries")
    )
    entries = skew_join(
        entries,
        materialize(cells.filter("members > 0 AND queries > 1")),
        "cell",
        "node",
        how="inner",
    )

    # Partition each cell into a grid of tiles, with one row per block of members and one column per block of queries.
    n_rows, n_columns = (
        F.ceil(F.col(name) / block_rows) for name in ("members", "queries")
    )
    row, column = (F.pmod(F.xxhash64("node"), count) for count in (n_rows, n_columns))
    query_tiles = F.sequence(column, n_rows * n_columns - 1, n_columns)
    member_tiles = F.sequence(row * n_columns, (row + 1) * n_columns - 1)
    tile_ids = F.when(
        is_home_region, F.array_union(query_tiles, member_tiles)
    ).otherwise(query_tiles)
    tiles = entries.withColumn("tile", F.explode(tile_ids)).select(
        *(
            "cell",
            "tile",
            "region",
            "node",
            "copies",
            "embedding",
            "home",
            "list",
            "codes",
            "error",
            "probes",
        ),
        (is_home_region & (F.floor(F.col("tile") / n_columns) == row)).alias(
            "is_member"
        ),
        (F.col("tile") % n_columns == column).alias("is_query"),
    )
    return tiles.groupBy("cell", "tile").applyInArrow(
        lambda tile: _find_tile_edges(tile, index, threshold, radius, reach),
        "node long, other long, links long",
    )


def _encode(
    vectors: pa.ListArray,
    index: VectorIndex,
    probe_radius: float,
    max_probes: int | None,
) -> pa.Array:
    unit_vectors = _normalize_vectors(vectors, index.regions.dimension)
    home_regions, residuals = index.regions.assign(unit_vectors)
    list_ids, codes, errors = index.lists.encode(residuals)
    is_probed = index.regions.probes(
        unit_vectors, home_regions, probe_radius, max_probes
    )
    probes = pa.ListArray.from_arrays(
        sizes_to_offsets(is_probed.sum(axis=1)),
        np.nonzero(is_probed)[1].astype(np.int32),
    )
    codes = to_binary_array(
        codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
    ).cast(pa.binary())
    columns = [
        home_regions.astype(np.int32),
        list_ids.astype(np.int32),
        codes,
        errors,
        probes,
    ]
    return pa.StructArray.from_arrays(
        columns, ["home", "list", "codes", "error", "probes"]
    )


def _find_tile_edges(
    tile: pa.Table, index: VectorIndex, threshold: float, radius: float, reach: float
) -> pa.Table:
    """Find the links between a tile's members and queries, returning one row per linked vector rather than per pair."""
    (tile,) = tile.combine_chunks().to_batches()
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    vectors = tile["embedding"]
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for members, queries, is_candidate in _iter_candidate_pairs(
        tile, index, radius, reach
    ):
        left, right = (
            _normalize_vectors(vectors.take(indices), len(vectors[0]))
            for indices in (members, queries)
        )
        is_link = (
            is_candidate
            & _owned_pair_mask(tile, members, queries)
            & (left @ right.T >= threshold)
        )
        link_counts[members] += is_link @ copies[queries]
        link_counts[queries] += copies[members] @ is_link
        member_idx, query_idx = np.nonzero(
            is_link & (roots[members, None] != roots[queries])
        )
        roots = find_component_roots(
            roots[members[member_idx]], roots[queries[query_idx]], len(nodes)
        )[roots]
    return pa.table(
        {"node": nodes, "other": nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)


def _iter_candidate_pairs(
    tile: pa.RecordBatch, index: VectorIndex, radius: float, reach: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of one list's members, the queries probing it, and a mask of candidates by quantized distance."""
    all_members, all_queries = (
        np.flatnonzero(tile[name]) for name in ("is_member", "is_query")
    )
    list_ids = tile["list"].to_numpy()[all_members]
    errors = tile["error"].to_numpy()
    codes = get_bytes_and_offsets(tile["codes"])[0].reshape(len(tile), -1)
    blocks = [
        (list_id, members)
        for list_id in np.unique(list_ids)
        for members in _iter_batches(all_members[list_ids == list_id])
    ]
    centroid = index.regions.centroids[tile["region"][0].as_py()]
    for queries in _iter_batches(all_queries):
        residuals = (
            _normalize_vectors(tile["embedding"].take(queries), len(centroid))
            - centroid
        )
        is_probed = index.lists.probes(
            residuals, index.lists.assign(residuals)[0], reach * radius
        )
        for list_id, members in blocks:
            if not (probe_mask := is_probed[:, list_id]).any():
                continue
            distances = index.lists.squared_distances(
                residuals[probe_mask], list_id, codes[members]
            )
            is_candidate = (
                distances <= (radius + errors[members, None]) ** 2 + _TOLERANCE
            )
            row_mask = is_candidate.any(axis=1)
            column_mask = is_candidate.any(axis=0)
            if row_mask.any():
                yield members[row_mask], queries[probe_mask][column_mask], is_candidate[
                    np.ix_(row_mask, column_mask)
                ]


def _owned_pair_mask(
    tile: pa.RecordBatch, members: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Return a mask that counts each pair only once.

    Vectors that probe each other's regions are compared twice, so keep the pair whose query has the smaller node id.
    """
    nodes = tile["node"].to_numpy()
    probes = tile["probes"].take(members)
    home_regions = tile["home"].to_numpy()[queries]
    probed_regions = probes.flatten().to_numpy()
    is_probed = np.zeros(
        (len(members), max(home_regions.max(), probed_regions.max()) + 1), bool
    )
    is_probed[probes.value_parent_indices().to_numpy(), probed_regions] = True
    return ~is_probed[:, home_regions] | (nodes[queries] < nodes[members, None])
