"""Spark self-join of signatures by Hamming distance, using multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    offsets_to_segment_ids,
    ranges,
    get_bytes_and_offsets,
    find_run_offsets,
    sum_segments,
)
from feedwarden.llm.signatures import HammingIndex
from feedwarden.llm.tasks import find_group_offsets, map_groups
from feedwarden.llm.tiles import TILE_KEY_COLUMNS, replicate_to_tiles
from feedwarden.operators.skew import join_lookup
from feedwarden.sources.workspace import StagingArea

SLICE_ROWS = 256
PAIR_BATCH_SIZE = 32_768
SIGNATURE_BATCH_SIZE = 1024

# Sample 1 in N signatures to detect hot keys that need salting. This only affects load balancing, not the result.
LOAD_SAMPLING = 64

PAIR_LISTS_SCHEMA = "block long, lefts array<long>, rights array<long>"


def find_shared_buckets(
    signatures: DataFrame, index: HammingIndex, staging: StagingArea
) -> DataFrame:
    """Return `(group, member, slice, slices, crowd)` for index keys shared by multiple `(member, signature)` rows.

    `group` is the bucket key and `crowd` is the approximate bucket size. Hot keys are salted across multiple `slices`
    and are always kept, without checking their actual size.
    """
    sampled = signatures.filter(
        F.pmod(F.xxhash64(F.lit("load"), "member"), F.lit(LOAD_SAMPLING)) == 0
    )
    num_slices = (
        F.floor(F.count("*") * LOAD_SAMPLING / SLICE_ROWS).cast("int").alias("slices")
    )
    hot_keys = staging.stage(
        _build_postings(sampled, index)
        .groupBy("group")
        .agg(num_slices)
        .filter("slices > 1")
    )
    postings = join_lookup(
        _build_postings(signatures, index), hot_keys, ["group"], "left", ["member"]
    ).fillna({"slices": 1})
    postings = postings.withColumn(
        "slice", F.pmod(F.xxhash64("member"), "slices").cast("int")
    )

    def drop_singleton_buckets(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes = np.diff(find_group_offsets(batch, ["group", "slice"]))
        num_slices = batch["slices"].to_numpy().astype(np.int64)
        bucket_sizes = np.where(
            num_slices > 1, num_slices * SLICE_ROWS, np.repeat(sizes, sizes)
        )
        yield batch.append_column("crowd", pa.array(bucket_sizes)).filter(
            pa.array(bucket_sizes > 1)
        )

    schema = "group long, member long, slices int, slice int, crowd long"
    return staging.stage(
        map_groups(postings, ["group", "slice"], drop_singleton_buckets, schema)
    )


def close_pairs(
    buckets: DataFrame, members: DataFrame, index: HammingIndex, staging: StagingArea
) -> DataFrame:
    """Return every pair with different labels within the index's Hamming radius, exactly once.

    `members` has columns `(member, signature, label, cell)` and the output follows `PAIR_LISTS_SCHEMA`. Pairs between
    the same two cells share a `block` and are packed into arrays instead of being emitted as one row per pair.
    """
    tiles = replicate_to_tiles(
        buckets.join(members, "member").select("group", "member", "label"),
        SLICE_ROWS,
        staging,
    )
    tiles_with_signatures = tiles.join(
        members.select("member", "signature", "cell"), "member"
    )
    return map_groups(
        tiles_with_signatures,
        TILE_KEY_COLUMNS,
        lambda batch: _find_close_pairs_in_tiles(batch, index),
        PAIR_LISTS_SCHEMA,
    )


def _build_postings(signatures: DataFrame, index: HammingIndex) -> DataFrame:
    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SIGNATURE_BATCH_SIZE):
                sub_batch = batch[start : start + SIGNATURE_BATCH_SIZE]
                keys = index.keys(_decode_signatures(sub_batch, index)).ravel()
                yield pa.record_batch(
                    {
                        "group": keys,
                        "member": np.repeat(
                            sub_batch["member"].to_numpy(), index.symbols
                        ),
                    }
                )

    return signatures.select("member", "signature").mapInArrow(
        emit_postings, "group long, member long"
    )


def _decode_signatures(batch: pa.RecordBatch, index: HammingIndex) -> np.ndarray:
    return (
        get_bytes_and_offsets(batch["signature"])[0]
        .view(index.symbol_type)
        .reshape(-1, index.symbols)
    )


def _find_close_pairs_in_tiles(
    batch: pa.RecordBatch, index: HammingIndex
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs in each tile that have different labels and are within the Hamming radius.

    A pair can share many keys. To avoid duplicates it is emitted only for the first, which is the key of its first
    chunk with at most one mismatch.
    """
    batch = batch.sort_by(
        [(name, "ascending") for name in (*TILE_KEY_COLUMNS, "upper")]
    )
    members, labels, cells = (
        batch[name].to_numpy() for name in ("member", "label", "cell")
    )
    signatures = _decode_signatures(batch, index)
    position = index.positions(batch["group"].to_numpy())
    masked_symbol = signatures[np.arange(len(batch)), position]
    chunked = index.by_chunk(signatures)
    chunk = index.chunk_of[position]
    is_chunk_start = np.isin(position, index.chunk_starts)
    for left, right in _iter_candidate_pairs(batch):
        is_first_in_chunk = is_chunk_start[left] | (
            masked_symbol[left] != masked_symbol[right]
        )
        is_candidate = is_first_in_chunk & (labels[left] != labels[right])
        left = left[is_candidate]
        right = right[is_candidate]
        mismatches = index.chunk_errors(chunked[left], chunked[right])
        is_match = (mismatches.sum(axis=1) <= index.radius) & (
            (mismatches <= 1).argmax(axis=1) == chunk[left]
        )
        left, right = left[is_match], right[is_match]
        if len(left):
            yield _build_pair_lists(
                cells[left] + cells[right], members[left], members[right]
            )


def _iter_candidate_pairs(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the left and right row indices of each tile's candidate pairs, in batches of bounded size."""
    offsets = find_group_offsets(batch, TILE_KEY_COLUMNS)
    is_upper = batch["upper"].to_numpy()
    tile_ids = offsets_to_segment_ids(offsets)
    tile_ends = offsets[1:][tile_ids]
    is_diagonal = batch["low_slice"].to_numpy() == batch["high_slice"].to_numpy()
    pair_counts = np.where(
        is_diagonal,
        tile_ends - np.arange(len(batch)) - 1,
        sum_segments(is_upper, offsets)[tile_ids] * (1 - is_upper),
    )
    for start, stop in pairwise(
        find_run_offsets(lengths_to_offsets(pair_counts)[1:] // PAIR_BATCH_SIZE)
    ):
        counts = pair_counts[start:stop]
        yield np.repeat(np.arange(start, stop), counts), ranges(
            tile_ends[start:stop] - counts, counts
        )


def _build_pair_lists(
    blocks: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray
) -> pa.RecordBatch:
    order = np.argsort(blocks, kind="stable")
    offsets = find_run_offsets(blocks[order])
    list_columns = {
        "lefts": to_list_array(left_ids[order], offsets),
        "rights": to_list_array(right_ids[order], offsets),
    }
    return pa.record_batch({"block": blocks[order][offsets[:-1]], **list_columns})
