"""Near-duplicate vector detection using sorted random-projection LSH (Charikar, 2002).

Each pass builds a key per vector from random hyperplane sign bits, sorts the vectors by label and
key, and compares each with a bounded sliding window of its successors. The passes shuffle only a
short *sketch* of additional sign bits. Candidate pairs with similar sketches are deduplicated across
passes and verified once, so a vector with no candidates is never shuffled in full for a pass.

A window can't cover a *hot bucket* (the ``crowd`` column): a run of vectors with the same key prefix
that exceeds the window size. Hot buckets are therefore compared all-pairs, in bounded-size tiles
that emit edge counts and a spanning forest instead of pairs. This guarantees that no edge is missed
between two vectors that share a prefix in any pass.

A cluster of near duplicates forms roughly the same hot bucket in every pass, so each vector's largest
hot bucket is its *home bucket*. Each edge is counted by the first of these to contain both endpoints:

1. The *core* of a home bucket: the vectors within half the threshold angle of its centroid. By the
   triangle inequality they all match, so the cost of a tight cluster is linear in its size.
2. The tiles of a shared home bucket. In other hot buckets, most vectors share a home bucket and need
   not be compared again.
3. The tiles of the first shared hot bucket.
4. The sliding windows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    expr,
    forall,
    lit,
    map_from_entries,
    max_by,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from gridcast.checkpoints import materialize
from gridcast.llm.components import connected_components, with_component
from gridcast.llm.ranks import with_global_rank
from gridcast.llm.texts import binary_array, flat_bytes
from gridcast.llm.tiles import assign_tiles
from gridcast.operators.balance import NARROW_ROW_BYTES, attach, lookup

KEY_BITS = 48
SKETCH_BITS = 256
# Probability that the sketch filter rejects a pair exactly at the threshold before verification.
SKETCH_MISS_RATE = 1e-6
ROWS_PER_STRETCH = 2048
ROWS_PER_TILE_SIDE = 512

_VECTORS_PER_PRODUCT = 1024
_ROUNDING_TOLERANCE = 1e-9
_ENTRY_BYTES = 16
_EDGE_SCHEMA = "node long, links long, other long"


@dataclass(frozen=True)
class Settings:
    """LSH settings. By default, prefix matches alone give 99.9% recall at the threshold, at any data size.

    Unrelated vectors form hot buckets once a label has more than ``window * 2 ** prefix_bits`` of
    them. In that case, increase ``prefix_bits`` for speed and ``passes`` to maintain recall.
    """

    threshold: float = 0.98
    passes: int = 20
    window: int = 32
    prefix_bits: int = 18
    seed: int = 0


def find_near_duplicate_vectors(
    embeddings: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Match rows with the same ``label`` whose ``embedding`` cosine similarity (float64) is at least the threshold.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of directly matching rows),
    ``component_id`` (the smallest id in the connected component) and ``kept`` (the row has that id).

    A row matches nothing if its label is null, or its vector is null, empty, zero, or contains a null
    or non-finite value. Vectors of different dimensions never match. Identical vectors, including
    duplicate rows, always do. ``component_id`` is null only if the component has no non-null id.
    Other columns are ignored, and empty input gives empty output.
    """
    vector = embeddings["embedding"]
    is_valid = forall(vector, lambda x: F.abs(x) < float("inf")) & exists(
        vector, lambda x: x != 0
    )
    group = when(
        is_valid,
        concat(
            size(vector).cast("string"), lit(":"), embeddings["label"].cast("string")
        ),
    )
    digest = array(xxhash64(lit(1), vector), xxhash64(lit(2), vector))
    rows = embeddings.select(
        "vec_id", group.alias("group"), digest.alias("digest"), "embedding"
    )

    by_vector = rows.filter("group IS NOT NULL").groupBy("group", "digest", "embedding")
    points = by_vector.agg(
        F.min("vec_id").alias("first_id"), count("*").alias("copies")
    )
    points = materialize(points.withColumn("node", monotonically_increasing_id()))
    edges = _find_edges(points, settings)

    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    with_degrees = points.drop("embedding").join(degrees, "node", "left")
    labelled = with_component(
        with_degrees, connected_components(edges.select("node", "other"))
    )
    component_ids = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    component_id = coalesce("component_id", "vec_id")
    return rows.join(
        attach(labelled, component_ids, ["component"]), ["group", "digest"], "left"
    ).select(
        "vec_id",
        expr("coalesce(links, 0) + coalesce(copies, 1) - 1 AS n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _find_edges(points: DataFrame, settings: Settings) -> DataFrame:
    """Return edges from ``node`` to ``other``, where ``links`` is a partial match count for ``node``."""
    keyed = points.select(
        "node", "group", F.hash("digest").alias("tie"), "embedding"
    ).mapInArrow(
        lambda batches: _compute_keys_and_sketches(batches, settings),
        "node long, group string, tie int, keys array<long>, sketch binary",
    )
    keyed = materialize(keyed)
    entries = keyed.select(
        "node", "group", "tie", posexplode("keys").alias("pass", "key")
    )
    entries = with_global_rank(entries, "pass", "group", "key", "tie", "node")
    hot_members = materialize(_hot_bucket_members(entries, settings))
    home_buckets = materialize(_assign_home_buckets(hot_members, points, settings))

    sketches = keyed.select("node", "sketch").join(
        home_buckets.select("node", "crowds"), "node", "left"
    )
    window_edges = _verify_candidates(
        _window_candidates(entries, sketches, settings), points, settings
    )
    return materialize(
        window_edges.union(
            _edges_from_tiles(
                _assign_tiles(hot_members, home_buckets), home_buckets, settings
            )
        ).union(_edges_from_cores(home_buckets))
    )


def _hot_bucket_members(entries: DataFrame, settings: Settings) -> DataFrame:
    bucket_keys = ["pass", "group", "prefix"]
    bucketed = entries.withColumn(
        "prefix", shiftright("key", KEY_BITS - settings.prefix_bits)
    )
    hot_buckets = (
        bucketed.groupBy(*bucket_keys)
        .count()
        .filter(col("count") > settings.window + 1)
    )
    hot_buckets = lookup(hot_buckets.withColumn("crowd", monotonically_increasing_id()))
    return bucketed.join(hot_buckets, bucket_keys).select(
        "node", "pass", "crowd", "count"
    )


def _assign_home_buckets(
    hot_members: DataFrame, points: DataFrame, settings: Settings
) -> DataFrame:
    """Return each hot-bucket member with its buckets by pass (``crowds``), ``home`` bucket and ``in_core`` flag."""
    by_node = hot_members.groupBy("node").agg(
        map_from_entries(collect_list(struct("pass", "crowd"))).alias("crowds"),
        max_by("crowd", struct("count", "crowd")).alias("home"),
    )
    by_node = lookup(by_node, NARROW_ROW_BYTES + _ENTRY_BYTES * settings.passes)
    members = points.join(by_node, "node").withColumn("norm", _norm("embedding"))
    values = members.select(
        "home", "norm", posexplode("embedding").alias("axis", "value")
    )
    sums = values.groupBy("home", "axis").agg(
        F.sum(col("value") / col("norm")).alias("sum")
    )
    centroids = sums.groupBy("home").agg(
        sort_array(collect_list(struct("axis", "sum")))["sum"].alias("centre")
    )
    half_angle_cosine = ((1 + settings.threshold) / 2) ** 0.5 + _ROUNDING_TOLERANCE
    centroids = centroids.withColumn("border", _norm("centre") * half_angle_cosine)

    dot_product = aggregate(
        zip_with("embedding", "centre", lambda x, y: x * y),
        lit(0.0),
        lambda acc, x: acc + x,
    )
    in_core = coalesce(dot_product / col("norm") > col("border"), lit(False))
    with_centroids = attach(members, centroids, ["home"])
    return with_centroids.select(
        "node", "copies", "embedding", "crowds", "home", in_core.alias("in_core")
    )


def _norm(vector_col: str) -> Column:
    """Return the L2 norm, or null if the sum of squares risks underflow or overflow in double precision."""
    sum_squares = aggregate(
        col(vector_col).cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )
    return when(sum_squares.between(1e-200, 1e200), sqrt(sum_squares))


def _edges_from_cores(home_buckets: DataFrame) -> DataFrame:
    core_members = home_buckets.filter("in_core")
    cores = core_members.groupBy("home").agg(
        F.sum("copies").alias("rows"), F.min("node").alias("other")
    )
    return attach(core_members, cores, ["home"]).selectExpr(
        "node", "rows - copies AS links", "other"
    )


def _window_candidates(
    entries: DataFrame, sketches: DataFrame, settings: Settings
) -> DataFrame:
    """Find candidate pairs in sorted chunks that overlap by one window, keeping each pair's first chunk (``stretch``)."""
    chunk_ids = (
        expr(f"(rank - {offset}) DIV {ROWS_PER_STRETCH}")
        for offset in (0, settings.window)
    )
    chunked = entries.withColumn(
        "stretch", explode(array_distinct(array(*chunk_ids)))
    ).drop("key", "tie")
    return (
        chunked.join(sketches, "node")
        .repartition("stretch")
        .withColumn("crowds", _hot_bucket_per_pass(settings))
        .groupBy("stretch")
        .applyInArrow(
            lambda rows: _window_pairs(rows, settings),
            "stretch long, node long, other long",
        )
        .groupBy("node", "other")
        .agg(F.min("stretch").alias("stretch"))
    )


def _verify_candidates(
    candidates: DataFrame, points: DataFrame, settings: Settings
) -> DataFrame:
    """Verify candidate pairs by exact cosine similarity.

    A vector is shuffled once to each chunk where it has candidates, at most two windows' worth per chunk.
    """
    endpoints = candidates.selectExpr(
        "stretch", "stack(2, node, other, other, NULL) AS (node, partner)"
    )
    adjacency = endpoints.groupBy("stretch", "node").agg(
        collect_list("partner").alias("partners")
    )
    adjacency = lookup(adjacency, NARROW_ROW_BYTES + _ENTRY_BYTES * settings.window)
    return (
        points.select("node", "copies", "embedding", size("embedding").alias("length"))
        .join(adjacency, "node")
        .groupBy("stretch", "length")
        .applyInArrow(
            lambda rows: _verify_candidate_edges(rows, settings), _EDGE_SCHEMA
        )
    )


def _assign_tiles(hot_members: DataFrame, home_buckets: DataFrame) -> DataFrame:
    """Split each hot bucket into tiles, skipping pairs within the largest cluster whose edges are counted elsewhere."""
    members = hot_members.join(home_buckets, "node").selectExpr(
        "node", "pass", "crowd", "IF(in_core OR home != crowd, home, NULL) AS family"
    )
    clusters = members.groupBy("crowd", "family").agg(
        count("*").alias("rows"), count("family").alias("settled")
    )
    block_counts = clusters.groupBy("crowd").agg(
        max_by("family", "settled").alias("main"),
        ceil(F.max("settled") / ROWS_PER_TILE_SIDE).alias("main_blocks"),
        ceil((F.sum("rows") - F.max("settled")) / ROWS_PER_TILE_SIDE).alias(
            "other_blocks"
        ),
    )
    to_compare = members.join(lookup(block_counts.filter("other_blocks > 0")), "crowd")
    return assign_tiles(to_compare, col("family") == col("main")).drop("family", "main")


def _edges_from_tiles(
    tiles: DataFrame, vectors: DataFrame, settings: Settings
) -> DataFrame:
    return (
        tiles.join(vectors, "node")
        .withColumn("crowds", _hot_bucket_per_pass(settings))
        .groupBy("crowd", "low", "high")
        .applyInArrow(lambda tile: _tile_links(tile, settings), _EDGE_SCHEMA)
    )


def _hot_bucket_per_pass(settings: Settings) -> Column:
    """Return a vector's hot bucket id for each pass, or a sentinel unique to the vector where it has none."""
    passes = sequence(lit(0), lit(settings.passes - 1))
    return transform(
        passes,
        lambda pass_idx: coalesce(
            try_element_at("crowds", pass_idx), bitwise_not("node")
        ),
    )


def _compute_keys_and_sketches(
    batches: Iterable[pa.RecordBatch], settings: Settings
) -> Iterator[pa.RecordBatch]:
    """Compute each vector's sketch and its LSH key for every pass."""
    n_bits = SKETCH_BITS + settings.passes * KEY_BITS
    bit_weights = 1 << np.arange(KEY_BITS)[::-1]
    for batch in batches:
        dims = pc.list_value_length(batch["embedding"]).to_numpy()
        for dim in np.unique(dims):
            hyperplanes = np.random.default_rng([settings.seed, dim]).standard_normal(
                (dim, n_bits)
            )
            for rows in pa.table(batch.filter(dims == dim)).to_batches(
                _VECTORS_PER_PRODUCT
            ):
                signs = _l2_normalize(rows["embedding"]) @ hyperplanes > 0
                offsets = np.arange(len(rows) + 1)
                keys = signs[:, SKETCH_BITS:].reshape(-1, KEY_BITS) @ bit_weights
                sketches = binary_array(
                    np.packbits(signs[:, :SKETCH_BITS]), offsets * (SKETCH_BITS // 8)
                )
                rows = rows.append_column(
                    "keys", pa.ListArray.from_arrays(offsets * settings.passes, keys)
                )
                yield rows.drop_columns("embedding").append_column("sketch", sketches)


def max_hamming_distance(threshold: float) -> int:
    """Return the maximum Hamming distance allowed between the sketches of a candidate pair.

    A random hyperplane separates two vectors with probability proportional to their angle.
    """
    p_flip = math.acos(threshold) / math.pi
    n_bits = SKETCH_BITS
    pmf = [
        math.comb(n_bits, k) * p_flip**k * (1 - p_flip) ** (n_bits - k)
        for k in range(n_bits + 1)
    ]
    return int(np.searchsorted(np.cumsum(pmf), 1 - SKETCH_MISS_RATE))


def _window_pairs(stretch: pa.Table, settings: Settings) -> pa.Table:
    """Return the pairs in a sorted chunk that are within one window, have similar sketches and share no hot bucket."""
    stretch = stretch.sort_by("rank")
    max_distance = max_hamming_distance(settings.threshold)
    groups = stretch["group"].combine_chunks().dictionary_encode().indices.to_numpy()
    group_pass_ids = groups * settings.passes + stretch["pass"].to_numpy()
    sketches = (
        flat_bytes(stretch["sketch"].combine_chunks())[0]
        .view(np.uint64)
        .reshape(len(stretch), -1)
    )
    candidates = []
    for offset in range(1, settings.window + 1):
        distances = np.bitwise_count(sketches[:-offset] ^ sketches[offset:]).sum(axis=1)
        matches = np.flatnonzero(
            (distances <= max_distance)
            & (group_pass_ids[:-offset] == group_pass_ids[offset:])
        )
        candidates.append(np.stack([matches, matches + offset]))
    pairs = np.concatenate(candidates, axis=1)
    hot_buckets = _to_matrix(stretch["crowds"])
    pairs = pairs[:, (hot_buckets[pairs[0]] != hot_buckets[pairs[1]]).all(axis=1)]
    low, high = np.sort(stretch["node"].to_numpy()[pairs], axis=0)
    return pa.table(
        {"stretch": stretch["stretch"].take(pairs[0]), "node": low, "other": high}
    )


def _verify_candidate_edges(rows: pa.Table, settings: Settings) -> pa.Table:
    """Return edges in both directions between each row and its matching ``partners``. All partners must be in ``rows``."""
    rows = rows.sort_by("node").combine_chunks()
    nodes = rows["node"].to_numpy()
    unit_vectors = _l2_normalize(rows["embedding"])
    row_indices = pc.list_parent_indices(rows["partners"]).to_numpy()
    pairs = np.stack(
        [
            row_indices,
            np.searchsorted(nodes, pc.list_flatten(rows["partners"]).to_numpy()),
        ]
    )
    batches = np.array_split(
        pairs, len(row_indices) // _VECTORS_PER_PRODUCT + 1, axis=1
    )
    cosines = np.concatenate(
        [np.einsum("ij,ij->i", *unit_vectors[batch]) for batch in batches]
    )
    matches = pairs[:, cosines >= settings.threshold]
    src, dst = matches.ravel(), matches[::-1].ravel()
    return pa.table(
        {
            "node": nodes[src],
            "links": rows["copies"].to_numpy()[dst],
            "other": nodes[dst],
        }
    )


def _tile_links(tile: pa.Table, settings: Settings) -> pa.Table:
    """Return each vector's match count over the pairs this tile owns, and the root of its component in the tile."""
    block, nodes, copies = (
        tile[name].to_numpy() for name in ("block", "node", "copies")
    )
    left, right = (
        np.flatnonzero(block == tile[side][0].as_py()) for side in ("low", "high")
    )
    unit_vectors = _l2_normalize(tile["embedding"])
    is_match = (
        unit_vectors[left] @ unit_vectors[right].T >= settings.threshold
    ) & _pair_ownership_mask(tile, left, right)
    adjacency = np.zeros((len(tile), len(tile)), bool)
    adjacency[np.ix_(left, right)] = is_match
    adjacency |= adjacency.T

    root = np.full(len(tile), -1)
    for start in np.flatnonzero(adjacency.any(axis=1)):
        frontier = [start] if root[start] < 0 else []
        while len(frontier):
            root[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (root < 0))
    return pa.table(
        {"node": nodes, "links": adjacency @ copies, "other": nodes[root]}
    ).filter(root >= 0)


def _pair_ownership_mask(
    tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the (left, right) pairs that this tile's hot bucket is responsible for counting."""
    home_buckets = tile["home"].to_numpy()
    in_core = tile["in_core"].to_numpy()
    owned_by_home = (home_buckets[left, None] == tile["crowd"][0].as_py()) & ~(
        in_core[left, None] & in_core[right]
    )
    is_first_collision = np.ones_like(owned_by_home)
    for prior_buckets in _to_matrix(tile["crowds"]).T[: tile["pass"][0].as_py()]:
        is_first_collision &= prior_buckets[left, None] != prior_buckets[right]
    return np.where(
        home_buckets[left, None] == home_buckets[right],
        owned_by_home,
        is_first_collision,
    ) & (left[:, None] != right)


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _l2_normalize(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return unit vectors in double precision. Scaling by the max absolute value first prevents overflow."""
    matrix = _to_matrix(vectors).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
