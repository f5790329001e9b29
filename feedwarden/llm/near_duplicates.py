"""Near-duplicate text detection using a Hamming join on b-bit MinHash signatures and exact Jaccard verification.

1. Compute a signature for each text and deduplicate identical shingle sets, keeping the lowest document id.
2. Bucket signatures by their multi-index keys. Only documents that share a key become candidates and have their
   texts loaded.
3. Compare each candidate with its pivot, the most central document in its buckets. This connects most of a large
   duplicate cluster with one comparison per document.
4. Prune documents from large buckets if they have too many exclusive shingles to reach the threshold. This removes
   candidates that only share boilerplate, as well as outliers of a duplicate cluster.
5. Find the remaining candidate pairs with the Hamming join, skipping those already linked to the same pivot. Verify
   them in blocks, so each text is shuffled once per block regardless of how many pairs it appears in.
6. Compute connected components from the verified edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_run_offsets,
)
from feedwarden.llm.hamming_join import close_pairs, find_shared_buckets
from feedwarden.llm.signatures import (
    HammingIndex,
    set_fingerprints,
    compute_shingle_sets,
)
from feedwarden.llm.tasks import map_groups, iter_text_slices
from feedwarden.operators.components import contract_to_stars
from feedwarden.operators.skew import broadcast_if_small, join_lookup, with_group_facts
from feedwarden.sources.workspace import StagingArea, stage

# Approximate size limits for a cell, a partition of the documents that share a pivot. A block is a pair of cells.
CELL_BYTES = 2 * 1024 * 1024
DOCUMENTS_PER_CELL = 256

LARGE_BUCKET_CONDITION = "slices > 1 OR crowd > 32"

SKETCH_SCHEMA = "doc_id long, text_hash long, n_bytes int, n_shingles long, fingerprint binary, signature binary"


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`.

    `miss_rate` bounds the probability that a pair exactly at the threshold falls outside the Hamming radius. More
    similar pairs are missed far less often. Above a few billion documents, set `bits` to 16 to limit random collisions.
    """

    percent: int = 80
    shingle_words: int = 5
    symbols: int = 144
    bits: int = 8
    miss_rate: float = 2e-4

    @property
    def index(self) -> HammingIndex:
        return HammingIndex.for_similarity(
            self.percent / 100, self.symbols, self.bits, self.miss_rate
        )


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components and return one row per `doc_id`.

    The result includes `n_shingles`, `component_id` (the lowest id in the component) and `kept` (true for that id).
    Rows that share an id are treated as one document: `n_rows` is their count, and the text with the highest hash is
    used, with that hash returned as `text_hash`.

    A `text` that is null or has no words has no shingles and never matches. Rows with a null id are dropped. Other
    columns are not read.
    """
    docs = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).filter("doc_id IS NOT NULL")
    with StagingArea(docs.sparkSession, "near-duplicates") as staging:
        sketches = staging.stage(_compute_sketches(docs, config))
        distinct_sets = staging.stage(_deduplicate_shingle_sets(sketches))
        edges = _find_similarity_edges(docs, distinct_sets, config, staging)
        roots = distinct_sets.join(
            contract_to_stars(edges, staging).toDF("member", "root"), "member", "left"
        )
        duplicate_roots = roots.filter("documents > 1 OR root IS NOT NULL")
        duplicate_roots = staging.stage(
            duplicate_roots.select(
                "fingerprint", F.coalesce("root", "member").alias("root")
            )
        )
        component_id = F.coalesce("root", "doc_id")
        components = join_lookup(
            sketches, duplicate_roots, ["fingerprint"], "left", ["doc_id"]
        ).select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            (component_id == F.col("doc_id")).alias("kept"),
            "n_rows",
            "text_hash",
        )
        return stage(components, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row, with all input columns, for each document that `find_near_duplicates` keeps."""
    components = find_near_duplicates(docs, config)
    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.struct("*").alias("row"),
    )
    retained_rows = _filter_by_doc_id(
        rows.filter("doc_id IS NOT NULL"),
        components.filter("NOT kept OR n_rows > 1"),
        "anti",
    )
    return _append_deduplicated_rows(
        retained_rows, rows, components.filter("kept")
    ).select("row.*")


def _text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def _filter_by_doc_id(docs: DataFrame, staged_ids: DataFrame, how: str) -> DataFrame:
    return docs.join(
        broadcast_if_small(
            staged_ids.select("doc_id"), staged_ids.count(), row_bytes=32
        ),
        "doc_id",
        how,
    )


def _select_one_row_per_doc(docs: DataFrame, selected_docs: DataFrame) -> DataFrame:
    return _append_deduplicated_rows(
        _filter_by_doc_id(docs, selected_docs.filter("n_rows = 1"), "semi"),
        docs,
        selected_docs,
    )


def _append_deduplicated_rows(
    rows: DataFrame, docs: DataFrame, selected_docs: DataFrame
) -> DataFrame:
    """Append one row for each selected document with a duplicate id. Only those rows go through deduplication."""
    duplicate_ids = selected_docs.filter("n_rows > 1")
    if not (count := duplicate_ids.count()):
        return rows
    selected_keys = broadcast_if_small(
        duplicate_ids.select("doc_id", "text_hash"), count, row_bytes=64
    )
    matched_rows = docs.select("*", _text_hash()).join(
        selected_keys, ["doc_id", "text_hash"], "semi"
    )
    return rows.unionByName(matched_rows.drop("text_hash").dropDuplicates(["doc_id"]))


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    index = config.index

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"]):
                shingles, offsets = compute_shingle_sets(texts, config.shingle_words)
                rows = (
                    batch[row_slice]
                    .drop_columns("text")
                    .append_column("n_shingles", pa.array(np.diff(offsets)))
                )
                for name, hash_fn in (
                    ("fingerprint", set_fingerprints),
                    ("signature", index.sign),
                ):
                    matrix = hash_fn(shingles, offsets)
                    rows = rows.append_column(
                        name,
                        to_binary_array(
                            matrix, np.arange(len(offsets)) * matrix.shape[1]
                        ),
                    )
                yield rows

    rows = docs.select(
        "doc_id", _text_hash(), F.octet_length("text").alias("n_bytes"), "text"
    )
    rows = rows.mapInArrow(sketch_batches, SKETCH_SCHEMA)
    deduplicated = rows.groupBy("doc_id").agg(
        F.max(F.struct(*rows.columns[1:])).alias("row"), F.count("*").alias("n_rows")
    )
    return deduplicated.select("doc_id", "n_rows", "row.*")


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return each distinct non-empty shingle set with its lowest id (`member`) and document count (`documents`)."""
    member_aggs = (
        F.min_by(name, "doc_id").alias(name)
        for name in ("text_hash", "n_bytes", "n_rows")
    )
    grouped = sketches.filter("n_shingles > 0").groupBy(
        "fingerprint", "signature", "n_shingles"
    )
    return grouped.agg(
        F.min("doc_id").alias("member"), F.count("*").alias("documents"), *member_aggs
    )


def _find_similarity_edges(
    docs: DataFrame,
    distinct_sets: DataFrame,
    config: SimilarityConfig,
    staging: StagingArea,
) -> DataFrame:
    """Return enough verified `(member, linked)` edges to preserve the similarity graph's connected components."""
    buckets = find_shared_buckets(distinct_sets, config.index, staging)
    bucket_aggs = F.sum("crowd").alias("neighbours"), F.bool_or(
        F.expr(LARGE_BUCKET_CONDITION)
    ).alias("in_crowd")
    candidates = staging.stage(
        buckets.groupBy("member")
        .agg(*bucket_aggs)
        .join(distinct_sets.drop("fingerprint"), "member")
    )
    texts = staging.stage(
        _select_one_row_per_doc(
            docs, candidates.withColumnRenamed("member", "doc_id")
        ).toDF("member", "text")
    )
    exclusive_counts = staging.stage(
        _count_exclusive_shingles(candidates.filter("in_crowd"), texts, config)
    )
    candidates = candidates.join(exclusive_counts, "member", "left").fillna({"own": 0})
    candidates = _assign_cells(
        staging.stage(candidates.join(_select_pivots(buckets, candidates), "member")),
        staging,
    )

    non_pivots = candidates.filter("member != pivot")
    pivot_pairs = non_pivots.select("cell", F.array("pivot"), F.array("member")).toDF(
        "block", "lefts", "rights"
    )
    pivot_edges = staging.stage(
        _verify_candidate_pairs(pivot_pairs, texts, config, staging)
    )
    pivot_labels = pivot_edges.select("member", F.col("linked").alias("label"))
    labelled = candidates.join(pivot_labels, "member", "left").withColumn(
        "label", F.coalesce("label", "member")
    )

    labelled = staging.stage(labelled.select("member", "signature", "label", "cell"))
    bucket_members = buckets.filter(~F.expr(LARGE_BUCKET_CONDITION)).select(
        "group", "member"
    )
    bucket_members = bucket_members.union(
        _prune_large_buckets(buckets, candidates, config.percent, staging)
    )
    remaining_pairs = close_pairs(bucket_members, labelled, config.index, staging)
    return pivot_edges.union(
        staging.stage(_verify_candidate_pairs(remaining_pairs, texts, config, staging))
    )


def _count_exclusive_shingles(
    candidates: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return `(member, own)`, where `own` counts the document's shingles that appear in no other candidate."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, text_slice in iter_text_slices(batch["text"]):
                shingles, offsets = compute_shingle_sets(
                    text_slice, config.shingle_words
                )
                distinct, first_indices, doc_counts = np.unique(
                    shingles.view(np.int64), return_index=True, return_counts=True
                )
                first_members = batch["member"][row_slice].take(
                    offsets_to_segment_ids(offsets)[first_indices]
                )
                yield pa.record_batch(
                    {
                        "shingle": distinct,
                        "member": first_members,
                        "holders": doc_counts,
                    }
                )

    texts = texts.join(
        broadcast_if_small(
            candidates.select("member"), candidates.count(), row_bytes=32
        ),
        "member",
        "semi",
    )
    shingles = texts.mapInArrow(
        count_doc_frequencies, "shingle long, member long, holders long"
    ).groupBy("shingle")
    exclusive_shingles = shingles.agg(
        F.sum("holders").alias("holders"), F.min("member").alias("member")
    ).filter("holders = 1")
    return exclusive_shingles.groupBy("member").agg(F.count("*").alias("own"))


def _select_pivots(buckets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return `(member, pivot)`, where the pivot is the document that ranks first most often in the member's buckets.

    Documents in a bucket are ranked by most neighbours, then fewest exclusive shingles.
    """
    rank_keys = candidates.select(
        "member", F.struct("neighbours", -F.col("own"), "member").alias("claim")
    )
    leaders = (
        buckets.join(rank_keys, "member")
        .groupBy("group", "slices")
        .agg(F.max("claim").alias("leader"))
        .select(
            "group",
            "leader",
            F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"),
        )
    )
    votes = (
        buckets.join(leaders, ["group", "slice"])
        .repartition("member")
        .groupBy("member", "leader")
        .count()
    )
    return votes.groupBy("member").agg(
        F.max(F.struct("count", "leader"))["leader"]["member"].alias("pivot")
    )


def _prune_large_buckets(
    buckets: DataFrame, candidates: DataFrame, percent: int, staging: StagingArea
) -> DataFrame:
    """Return `(group, member)` for large buckets, excluding members that cannot reach the threshold in that bucket.

    Exclusive shingles never contribute to an intersection. The Jaccard upper bound assumes that a member shares all
    of its other shingles with the smallest set in the bucket.
    """
    size = F.col("n_shingles")
    max_overlap = F.col("n_shingles") - F.col("own")
    sizes = candidates.filter(
        F.col("in_crowd") & (100 * max_overlap >= percent * size)
    ).select("member", "n_shingles", "own")
    members = (
        buckets.filter(LARGE_BUCKET_CONDITION)
        .select("group", "member")
        .join(sizes, "member")
    )
    members = with_group_facts(
        members,
        ["group"],
        [F.min(size).alias("smallest")],
        how="inner",
        identity=["member"],
    )
    min_union = size + F.col("smallest") - max_overlap
    return staging.stage(
        members.filter(100 * max_overlap >= percent * min_union).select(
            "group", "member"
        )
    )


def _assign_cells(candidates: DataFrame, staging: StagingArea) -> DataFrame:
    """Add a `cell` key that groups documents by pivot, salting oversized groups to bound the cell size."""
    load = F.sum(
        F.greatest(F.col("n_bytes") / CELL_BYTES, F.lit(1 / DOCUMENTS_PER_CELL))
    )
    skewed_pivots = staging.stage(
        candidates.groupBy("pivot").agg(F.ceil(load).alias("cells")).filter("cells > 1")
    )
    cell = F.xxhash64(
        "pivot", F.pmod(F.xxhash64("member"), F.coalesce("cells", F.lit(1)))
    )
    return join_lookup(
        candidates, skewed_pivots, ["pivot"], "left", ["member"]
    ).withColumn("cell", cell)


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig, staging: StagingArea
) -> DataFrame:
    """Co-locate each block's pairs and texts, and return verified edges as `member` (right) and `linked` (left).

    Each block's pair lists are first merged into one row, whose size is bounded by the block's two cells.
    """
    pair_lists = F.collect_list(F.struct("lefts", "rights"))
    side_aggs = (
        F.flatten(pair_lists[side]).alias(side) for side in ("lefts", "rights")
    )
    pairs = staging.stage(pairs.groupBy("block").agg(*side_aggs))
    block_members = pairs.select(
        "block", F.explode(F.array_union("lefts", "rights")).alias("member")
    )
    block_texts = texts.join(
        broadcast_if_small(block_members, block_members.count(), row_bytes=64), "member"
    )
    blocks = block_texts.unionByName(pairs, allowMissingColumns=True)
    return map_groups(
        blocks,
        ["block"],
        lambda batch: _verify_blocks(batch, config),
        "member long, linked long",
    )


def _verify_blocks(
    batch: pa.RecordBatch, config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Verify pairs in chunks of about `CELL_BYTES` of text, without splitting a block."""
    block_offsets = find_run_offsets(batch["block"].to_numpy())
    byte_offsets = lengths_to_offsets(
        pc.binary_length(batch["text"]).fill_null(0).to_numpy()
    )
    for start, end in pairwise(
        block_offsets[find_run_offsets(byte_offsets[block_offsets[1:]] // CELL_BYTES)]
    ):
        chunk = batch[start:end]
        documents = chunk.filter(chunk["member"].is_valid())
        members, first_indices = np.unique(
            documents["member"].to_numpy(), return_index=True
        )
        lefts, rights = (
            np.searchsorted(members, chunk[side].flatten().to_numpy())
            for side in ("lefts", "rights")
        )
        edge_mask = _mark_spanning_pairs(
            documents["text"].take(first_indices), lefts, rights, config
        )
        yield pa.record_batch(
            {"member": members[rights[edge_mask]], "linked": members[lefts[edge_mask]]}
        )


def _mark_spanning_pairs(
    texts: pa.Array, lefts: np.ndarray, rights: np.ndarray, config: SimilarityConfig
) -> np.ndarray:
    """Return a mask selecting a spanning forest of the similar pairs. Already connected pairs are not compared."""
    shingles, offsets = compute_shingle_sets(texts, config.shingle_words)
    distinct, codes = np.unique(shingles, return_inverse=True)
    shingle_sets = np.split(codes, offsets[1:-1])
    sizes = np.diff(offsets)
    in_left = np.zeros(len(distinct), np.int32)
    component_ids = np.arange(len(texts))
    edge_mask = np.zeros(len(lefts), bool)
    order = np.argsort(lefts, kind="stable")
    for pairs in np.split(order, find_run_offsets(lefts[order])[1:-1]):
        left = lefts[pairs[0]]
        pairs = pairs[component_ids[rights[pairs]] != component_ids[left]]
        if not len(pairs):
            continue
        candidates = rights[pairs]
        in_left[shingle_sets[left]] = 1
        matches = in_left[
            np.concatenate([shingle_sets[right] for right in candidates.tolist()])
        ]
        in_left[shingle_sets[left]] = 0
        overlap = np.add.reduceat(
            matches, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        pairs = pairs[
            100 * overlap
            >= config.percent * (sizes[left] + sizes[candidates] - overlap)
        ]
        if len(pairs):
            merged_ids, first_indices = np.unique(
                component_ids[rights[pairs]], return_index=True
            )
            edge_mask[pairs[first_indices]] = True
            component_ids[np.isin(component_ids, merged_ids)] = component_ids[left]
    return edge_mask
