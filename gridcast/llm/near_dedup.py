"""Near-duplicate clustering with ProbMinHash, LSH banding and exact verification.

Texts that share a signature band are candidates. The clusters are exactly the connected components
of all candidate pairs that meet the threshold, but are computed without enumerating those pairs:

1. Exact duplicates are collapsed to one representative.
2. Each member of a bucket is verified against its first member (the pivot), which resolves most buckets.
3. A bucket that still contains several clusters is split into tiles of bounded size. Each tile verifies
   its cross-cluster pairs and emits only the edges that merge two clusters. The bucket's largest cluster
   is never compared with itself, so the cost of a very large cluster is linear in its size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from gridcast.checkpoints import materialize
from gridcast.llm.components import connected_components, with_component
from gridcast.llm.documents import (
    DOCUMENT_KEYS,
    text_bytes_col,
    document_key_cols,
    join_results,
    filter_kept_documents,
)
from gridcast.llm.memory import with_memory_release
from gridcast.llm.prob_minhash import (
    band_keys,
    shingle_bags,
    signatures,
    similarity,
    similarity_upper_bounds,
)
from gridcast.llm.texts import slices
from gridcast.llm.tiles import assign_tiles
from gridcast.operators.balance import lookup

# Approximate bytes of text on each side of a tile. Every text counts as at least 1/1000 of this.
TILE_BYTES = 1 << 19
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Settings:
    """Similarity and LSH settings. With the defaults, a pair at the threshold shares a band 99.995% of the time."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    rows_per_band: int = 5


def find_near_duplicate_clusters(
    documents: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Cluster texts whose probability Jaccard similarity over count-weighted word shingles meets the threshold.

    Returns one row per input row: ``doc_id``, ``class_id`` (the smallest ID in the cluster),
    ``class_size`` (in rows), ``kept`` (true for the document that provides that ID) and ``text_hash``.

    Texts are not truncated, and a text shorter than a shingle is a single shingle. Null, empty and
    blank texts form one cluster. Null IDs sort last, and ties on ID are broken by the lowest text
    hash. Duplicate rows each count toward the cluster size and get the same result. Other columns
    are ignored. Empty input gives empty output.
    """
    hashed = documents.select(
        *document_key_cols(documents), text_bytes_col(documents)
    ).mapInArrow(
        with_memory_release(lambda batches: _compute_band_keys(batches, settings)),
        "doc_id long, text_hash long, size int, buckets array<long>",
    )
    rows = materialize(
        hashed.withColumns(
            {"sample": col("buckets")[0], "row": monotonically_increasing_id()}
        )
    )
    text_counts = rows.groupBy("text_hash", "sample").agg(
        F.min("row").alias("node"), count("*").alias("copies")
    )
    rows = rows.join(
        lookup(text_counts.filter("copies > 1")), ["text_hash", "sample"], "left"
    )
    rows = rows.withColumn("node", coalesce("node", "row"))

    components = _find_components(documents, rows.filter("node = row"), settings)
    sort_key = struct(isnull("doc_id").alias("unnamed"), *DOCUMENT_KEYS)
    members = materialize(
        with_component(rows.select("node", *DOCUMENT_KEYS), components)
    )
    clusters = members.groupBy("component").agg(
        F.min(sort_key).alias("winner"), count("*").alias("class_size")
    )
    representative = coalesce("winner", sort_key)
    return members.join(
        lookup(clusters.filter("class_size > 1")), "component", "left"
    ).select(
        "doc_id",
        representative.doc_id.alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        representative.eqNullSafe(sort_key).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    documents: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Keep exactly one row per cluster from ``find_near_duplicate_clusters``, with all columns unchanged."""
    return filter_kept_documents(
        documents, find_near_duplicate_clusters(documents, settings)
    )


def _find_components(
    documents: DataFrame, nodes: DataFrame, settings: Settings
) -> DataFrame:
    """Return the connected components of the verified edges between distinct texts."""
    entries = nodes.select(
        "node", *DOCUMENT_KEYS, "size", explode("buckets").alias("bucket")
    )
    pivots = entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("members")
    )
    candidates = materialize(
        entries.join(lookup(pivots.filter("members > 1")), "bucket")
    )

    joined, result = join_results(
        documents, lookup(candidates.select("node", *DOCUMENT_KEYS).distinct()), "inner"
    )
    texts = materialize(
        joined.select(
            result.node.alias("node"), text_bytes_col(documents)
        ).dropDuplicates(["node"])
    )

    non_pivots = candidates.filter("node != pivot")
    pairs = (
        non_pivots.select("node", "pivot")
        .distinct()
        .join(texts, "node")
        .join(texts.toDF("pivot", "other"), "pivot")
    )
    edges = pairs.mapInArrow(
        with_memory_release(lambda batches: _verify_pairs(batches, settings)),
        "node long, pivot long",
    )
    components = connected_components(edges)

    tiles = _assign_tiles(
        materialize(
            with_component(
                non_pivots.filter("members > 2").select("bucket", "node", "size"),
                components,
            )
        )
    )
    spanning_edges = (
        tiles.join(texts, "node")
        .groupBy("bucket", "low", "high")
        .applyInArrow(
            lambda tile: _find_spanning_edges(tile, settings),
            "node long, component long",
        )
    )
    return connected_components(components.union(spanning_edges))


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Partition unresolved buckets into blocks and replicate each member to its block's (``low``, ``high``) tiles."""
    weight = greatest("size", lit(TILE_BYTES // 1000)) / TILE_BYTES
    clusters = members.groupBy("bucket", "component").agg(
        F.sum(weight).alias("load"), bit_xor(xxhash64("node")).alias("roster")
    )
    buckets = clusters.groupBy("bucket").agg(
        count("*").alias("classes"),
        max_by("component", "load").alias("main"),
        F.max("load").alias("main_load"),
        F.sum("load").alias("load"),
        bit_xor("roster").alias("roster"),
    )
    # Bands often produce identical buckets. If a bucket fits in one block, its largest cluster needn't be split out.
    unresolved = (
        buckets.filter("classes > 1")
        .dropDuplicates(["roster"])
        .selectExpr(
            "bucket",
            "IF(load > 1, main, NULL) AS main",
            "IF(load > 1, ceil(main_load), 0) AS main_blocks",
            "ceil(load - main_load) AS other_blocks",
        )
    )
    return assign_tiles(
        members.join(lookup(unresolved), "bucket"), col("component") == col("main")
    ).drop("size", "main")


def _compute_band_keys(
    batches: Iterable[pa.RecordBatch], settings: Settings
) -> Iterator[pa.RecordBatch]:
    for chunk in slices(batches, "text"):
        bags = shingle_bags(chunk["text"], settings.shingle_words)
        keys = band_keys(
            signatures(bags, settings.bands * settings.rows_per_band), settings.bands
        )
        buckets = pa.ListArray.from_arrays(
            np.arange(len(chunk) + 1) * settings.bands, keys.ravel()
        )
        with_size = chunk.drop_columns("text").append_column(
            "size", pc.binary_length(chunk["text"])
        )
        yield with_size.append_column("buckets", buckets)


def _verify_pairs(
    batches: Iterable[pa.RecordBatch], settings: Settings
) -> Iterator[pa.RecordBatch]:
    for pairs in slices(batches, "text", "other"):
        pivot_texts = pairs["other"].dictionary_encode()
        left, right = (
            shingle_bags(texts, settings.shingle_words)
            for texts in (pairs["text"], pivot_texts.dictionary)
        )
        scores = [
            similarity(left.bag(i), right.bag(j))
            for i, j in enumerate(pivot_texts.indices.to_numpy())
        ]
        yield pairs.select(["node", "pivot"]).filter(
            np.array(scores) >= settings.threshold - _ROUNDING_TOLERANCE
        )


def _find_spanning_edges(tile: pa.Table, settings: Settings) -> pa.Table:
    """Return the edges of a spanning forest over the components connected by verified pairs in this tile."""
    sides = [
        tile.filter(pc.field("block") == pc.field(side)) for side in ("low", "high")
    ]
    left, right = (
        shingle_bags(side["text"].combine_chunks(), settings.shingle_words)
        for side in sides
    )
    labels = np.concatenate([side["component"].to_numpy() for side in sides])
    left_labels = labels[: left.texts]
    right_labels = labels[left.texts :]
    min_similarity = settings.threshold - _ROUNDING_TOLERANCE
    edges = []
    for i, is_candidate in enumerate(
        similarity_upper_bounds(left, right) >= min_similarity
    ):
        for j in np.flatnonzero(is_candidate & (right_labels != left_labels[i])):
            if (
                left_labels[i] != right_labels[j]
                and similarity(left.bag(i), right.bag(j)) >= min_similarity
            ):
                edges.append((left_labels[i], right_labels[j]))
                labels[labels == left_labels[i]] = right_labels[j]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "component"]
    )
