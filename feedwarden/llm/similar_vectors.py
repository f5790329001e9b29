"""Near-duplicate embedding detection using a random-projection forest and connected components.

1. Deduplicate identical vectors, keeping the lowest id, and route each vector to its leaves in every tree.
2. Compare quantized vectors within each leaf. The threshold is lowered by the quantization error bound, so this step
   loses no edges.
3. Shuffle each full-precision vector only to the first leaf it shares with each candidate, and verify the cosine there.
4. Count the edges and compute connected components.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    offsets_to_segment_ids,
    find_run_offsets,
    find_spanning_edges,
)
from feedwarden.llm.forest import RandomProjectionForest
from feedwarden.llm.tasks import find_group_offsets, map_groups
from feedwarden.llm.tiles import TILE_KEY_COLUMNS, replicate_to_tiles
from feedwarden.llm.vector_codes import byte_codes, decode_unit_vectors
from feedwarden.operators.components import contract_to_stars
from feedwarden.operators.skew import broadcast_if_small, join_lookup, with_group_facts
from feedwarden.sources.workspace import StagingArea, stage

ROWS_AT_ONCE = 256


@dataclass(frozen=True)
class VectorSearchConfig:
    """Search settings: `cosine` is the inclusive threshold, `recall` the minimum probability of finding a pair at it."""

    cosine: float = 0.9
    recall: float = 0.999
    leaf_rows: int = 2048
    spill: float = 0.05
    seed: int = 0


def find_similar_vectors(
    vectors: DataFrame, search: VectorSearchConfig = VectorSearchConfig()
) -> DataFrame:
    """Return `n_links` (direct neighbours), `component_id` (lowest id in the component) and `kept` for each `vec_id`.

    Cosine similarity is computed in double precision. An `embedding` that is null, empty or all zeros, or contains a
    null or non-finite value, matches nothing. Vectors of different lengths never match. Rows with a null id are dropped,
    and duplicate ids are reduced to their maximum embedding. Other columns are not read.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding").filter(
        "vec_id IS NOT NULL"
    )
    with StagingArea(vectors.sparkSession, "similar-vectors") as scratch:
        vectors = vectors.groupBy("vec_id").agg(F.max("embedding").alias("vector"))
        vectors = scratch.stage(
            vectors.withColumn("fingerprint", _fingerprint(F.col("vector")))
        )
        by_vector = vectors.filter("fingerprint IS NOT NULL").groupBy(
            "fingerprint", "vector"
        )
        distinct_vectors = scratch.stage(
            by_vector.agg(F.min("vec_id").alias("member"), F.count("*").alias("copies"))
        )

        edges = _find_similarity_edges(distinct_vectors, search, scratch)
        roots = contract_to_stars(edges.select("member", "linked"), scratch).toDF(
            "member", "root"
        )
        edge_counts = edges.groupBy("member").agg(F.sum("links").alias("links"))
        stats = distinct_vectors.join(edge_counts, "member", "left").join(
            roots, "member", "left"
        )
        n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
        stats = stats.select(
            "fingerprint",
            n_links.alias("n_links"),
            F.coalesce("root", "member").alias("root"),
        )
        stats = scratch.stage(stats.filter("n_links > 0"))

        component_id = F.coalesce("root", "vec_id")
        result = join_lookup(
            vectors, stats, ["fingerprint"], "left", ["vec_id"]
        ).select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            (component_id == F.col("vec_id")).alias("kept"),
        )
        return stage(result, "similar-vectors")


def _fingerprint(vector: Column) -> Column:
    """Return a 128-bit hash of the vector, or null if it cannot be normalized. Spark orders NaN above infinity."""
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    is_valid = (
        (max_abs > 0) & (max_abs < math.inf) & F.forall(vector, lambda x: x.isNotNull())
    )
    return F.when(
        is_valid,
        F.struct(
            F.xxhash64(vector).alias("high"), F.xxhash64(F.lit(1), vector).alias("low")
        ),
    )


def _find_similarity_edges(
    distinct_vectors: DataFrame, search: VectorSearchConfig, scratch: StagingArea
) -> DataFrame:
    """Return `(member, links, linked)`: partial edge counts per distinct vector, and a vector in the same component."""
    row_count, max_dimensions = distinct_vectors.select(
        F.count("*"), F.max(F.size("vector"))
    ).first()
    forest = RandomProjectionForest.sized_for(
        row_count,
        search.leaf_rows,
        search.cosine,
        search.recall,
        search.spill,
        search.seed,
    )
    code = F.arrow_udf(byte_codes, "binary")("vector").alias("code")
    routed = scratch.stage(
        distinct_vectors.select(
            "member", "copies", "vector", code, _leaves(forest).alias("leaves")
        )
    )
    clusters = scratch.stage(
        _find_dense_clusters(routed, search, 8 * (max_dimensions or 0), scratch)
    )
    candidates = scratch.stage(_suspects(routed, clusters, search, scratch))

    row_count, max_leaves = candidates.select(
        F.count("*"), F.max(F.size("earlier_leaves"))
    ).first()
    candidates = broadcast_if_small(
        candidates, row_count, row_bytes=128 + 8 * (max_leaves or 0)
    )
    candidate_vectors = routed.select("member", "copies", "vector").join(
        candidates, "member"
    )
    leaf_edges = _map_tiles(
        candidate_vectors,
        partial(_find_edges_in_tile, cosine=search.cosine),
        "member long, links long, linked long",
    )
    cluster_members = with_group_facts(
        clusters,
        ["label"],
        [F.sum("copies").alias("size")],
        how="inner",
        identity=["member"],
    )
    return scratch.stage(
        leaf_edges.union(
            cluster_members.select("member", F.col("size") - F.col("copies"), "label")
        )
    )


def _suspects(
    routed: DataFrame,
    balls: DataFrame,
    search: VectorSearchConfig,
    scratch: StagingArea,
) -> DataFrame:
    """Return the members of each tile that pass the quantized prefilter, with their `label` and `earlier_leaves`."""
    labelled = join_lookup(
        routed, balls.select("member", "label"), ["member"], "left", ["member"]
    )
    members = labelled.select(
        "*", F.posexplode("leaves").alias("place", "group")
    ).select(
        "group",
        "member",
        F.coalesce("label", "member").alias("label"),
        "code",
        F.slice("leaves", 1, F.col("place")).alias("earlier_leaves"),
    )
    tiles = replicate_to_tiles(members, search.leaf_rows, scratch)
    return _map_tiles(
        tiles,
        partial(_find_candidates_in_tile, cosine=search.cosine),
        tiles.drop("code").schema.simpleString(),
    )


def _map_tiles(
    tiles: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` to each tile, with rows sorted by slice (lower first) and then by ascending `member`."""

    def process_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for start, end in pairwise(find_group_offsets(batch, TILE_KEY_COLUMNS)):
            yield func(
                batch[start:end].sort_by(
                    [("upper", "ascending"), ("member", "ascending")]
                )
            )

    return map_groups(tiles, TILE_KEY_COLUMNS, process_batch, schema)


def _find_dense_clusters(
    routed: DataFrame,
    search: VectorSearchConfig,
    vector_bytes: int,
    scratch: StagingArea,
) -> DataFrame:
    """Return `(member, copies, label)` for vectors within half the threshold angle of an oversized leaf's centre.

    Every pair in such a cluster meets the threshold, so its edges are counted without pairwise comparison. This avoids
    quadratic cost for large groups of near-duplicates. The centre is one of the leaf's vectors, chosen by hash.
    """
    members = routed.select(
        "member", "copies", "vector", F.explode("leaves").alias("group")
    )
    centre_id = F.min_by("member", F.xxhash64("group", "member")).alias("label")
    oversized_leaves = (
        members.groupBy("group")
        .agg(F.count("*").alias("rows"), centre_id)
        .filter(f"rows > {2 * search.leaf_rows}")
    )
    centres = scratch.stage(
        oversized_leaves.join(
            routed.select("member", "vector").toDF("label", "centre"), "label"
        )
    )
    with_centres = join_lookup(
        members, centres, ["group"], identity=["member"], row_bytes=vector_bytes + 128
    )
    clustered = with_centres.filter(
        F.arrow_udf(_cosine_similarities, "double")("vector", "centre")
        > math.sqrt((1 + search.cosine) / 2) + 1e-9
    )
    return clustered.groupBy("member", "copies").agg(
        F.max(F.struct("rows", "label"))["label"].alias("label")
    )


def _leaves(forest: RandomProjectionForest) -> Column:
    """Return the ids of the leaves that `vector` is routed to, in ascending order."""

    def route_to_leaves(vectors: pa.Array) -> pa.Array:
        assignments = [
            (rows, *forest.leaves(_units(vectors.take(rows))))
            for rows in _group_rows_by_length(vectors)
        ]
        row_indices = np.concatenate(
            [rows[local_indices] for rows, local_indices, _ in assignments]
        )
        leaves = np.concatenate([leaves for _, _, leaves in assignments])
        return to_list_array(
            leaves[np.lexsort((leaves, row_indices))],
            lengths_to_offsets(np.bincount(row_indices)),
        )

    return F.arrow_udf(route_to_leaves, "array<long>")("vector")


def _cosine_similarities(vectors: pa.Array, others: pa.Array) -> pa.Array:
    cosines = np.zeros(len(vectors))
    for rows in _group_rows_by_length(vectors):
        cosines[rows] = (_units(vectors.take(rows)) * _units(others.take(rows))).sum(
            axis=1
        )
    return pa.array(cosines)


def _group_rows_by_length(vectors: pa.Array) -> list[np.ndarray]:
    lengths = vectors.value_lengths().to_numpy()
    return [np.flatnonzero(lengths == length) for length in np.unique(lengths)]


def _units(vectors: pa.Array) -> np.ndarray:
    """Return equal-length vectors as L2-normalized matrix rows, scaling in two steps to avoid overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_candidates_in_tile(tile: pa.RecordBatch, cosine: float) -> pa.RecordBatch:
    unit_vectors, error_bounds = decode_unit_vectors(tile["code"])
    candidate_pairs = _mark_new_pairs(
        tile, unit_vectors, cosine - error_bounds - error_bounds.max()
    )
    return tile.drop_columns("code").take(_get_paired_row_indices(candidate_pairs))


def _find_edges_in_tile(tile: pa.RecordBatch, cosine: float) -> pa.RecordBatch:
    members = tile["member"].to_numpy()
    copies = tile["copies"].to_numpy()
    adjacency = _mark_new_pairs(
        tile, _units(tile["vector"]), np.full(len(tile), cosine)
    )
    edge_counts = np.zeros(len(tile), np.int64)
    components = np.arange(len(tile))
    for rows in _iter_row_slices(len(tile)):
        left, right = np.divmod(
            np.flatnonzero(adjacency[rows]) + rows.start * len(tile), len(tile)
        )
        np.add.at(
            edge_counts,
            np.concatenate((left, right)),
            copies[np.concatenate((right, left))],
        )
        old_roots, new_roots = find_spanning_edges(components[left], components[right])
        components[old_roots] = new_roots
        components = components[components]
    return pa.record_batch(
        {"member": members, "links": edge_counts, "linked": members[components]}
    ).filter(pa.array(edge_counts > 0))


def _mark_new_pairs(
    tile: pa.RecordBatch, unit_vectors: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs whose cosine meets their first row's threshold, excluding pairs counted elsewhere.

    A pair within one dense cluster is counted with that cluster. Any other pair is counted only in its first shared leaf.
    """
    labels = tile["label"].to_numpy()
    n_lower_rows = np.count_nonzero(tile["upper"].to_numpy() == 0)
    is_diagonal = tile["low_slice"][0] == tile["high_slice"][0]
    pairs = np.zeros((len(tile), len(tile)), bool)
    for rows in _iter_row_slices(n_lower_rows):
        start = rows.start if is_diagonal else n_lower_rows
        matches = (
            unit_vectors[rows] @ unit_vectors[start:].T >= thresholds[rows, None]
        ) & (labels[rows, None] != labels[start:])
        pairs[rows, start:] = np.triu(matches, 1) if is_diagonal else matches
    paired_indices = _get_paired_row_indices(pairs)
    for rows in _group_rows_by_shared_value(
        tile["earlier_leaves"].take(paired_indices)
    ):
        pairs[np.ix_(paired_indices[rows], paired_indices[rows])] = False
    return pairs


def _get_paired_row_indices(pairs: np.ndarray) -> np.ndarray:
    return np.flatnonzero(pairs.any(axis=0) | pairs.any(axis=1))


def _iter_row_slices(rows: int) -> Iterator[slice]:
    return (
        slice(start, min(start + ROWS_AT_ONCE, rows))
        for start in range(0, rows, ROWS_AT_ONCE)
    )


def _group_rows_by_shared_value(lists: pa.Array) -> Iterator[np.ndarray]:
    """For each value that appears in multiple lists, yield the row indices of those lists."""
    values = lists.flatten().to_numpy()
    order = np.argsort(values, kind="stable")
    rows = offsets_to_segment_ids(lengths_to_offsets(lists.value_lengths().to_numpy()))[
        order
    ]
    return (
        rows[start:end]
        for start, end in pairwise(find_run_offsets(values[order]))
        if end - start > 1
    )
