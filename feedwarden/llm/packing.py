"""Pack documents into training sequences using best-fit decreasing, splitting only those longer than a sequence.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedwarden.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    ranges,
    sum_segments,
)
from feedwarden.llm.encoders import Encoder
from feedwarden.llm.tasks import (
    WorkerCachedObject,
    iter_text_slices,
    unpack_with_results,
)
from feedwarden.operators.skew import join_lookup
from feedwarden.sources.workspace import stage

CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def chunk_documents(
    docs: DataFrame, encoder: Encoder, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each full `text`, append `eos_id`, and split it into `(doc_id, piece, start, length, ids)` chunks.

    Only documents longer than `capacity` tokens are split, and only their first chunk can be shorter than `capacity`.
    `ids` holds little-endian uint32 token ids. Null or empty text produces only `eos_id`. Every row is treated as a
    document, even if its id is null or duplicated. Other columns are not read.
    """
    cached_encoder = WorkerCachedObject(docs.sparkSession, encoder)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"]):
                token_ids, token_counts = _encode(texts, cached_encoder.value, eos_id)
                yield _build_chunk_batch(
                    batch["doc_id"][row_slice], token_ids, token_counts, capacity
                )

    return docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).mapInArrow(chunk_batches, CHUNK_SCHEMA)


def pack_chunks(
    chunks: DataFrame, capacity: int, shard_pieces: int = 32_768
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset`, packing contiguously from 0. Other columns are preserved.

    Chunks are hash-partitioned into shards of about `shard_pieces` rows, each packed by one task. Shards therefore have
    the same length distribution, and each adds about one partially filled sequence. Length ties are broken by `doc_id`
    and `piece`, so reruns are deterministic. The exception is a shard skewed by a null or duplicate id. Such rows can
    only be distinguished by their storage location, so the shard is redistributed by file name and row index.
    """
    chunks = stage(chunks.drop("sequence_id", "offset"), "pieces")
    num_shards = max(1, math.ceil(chunks.count() / shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        bins, offsets = pack_best_fit(shard["length"].to_pylist(), capacity)
        sequence_ids = bins * num_shards + shard["sequence_id"].to_numpy()
        return (
            shard.drop("sequence_id")
            .append_column("sequence_id", [sequence_ids])
            .append_column("offset", [offsets])
        )

    # Sequence ids start at the shard id and increase in steps of the shard count.
    sharded = _assign_shards(chunks, num_shards, shard_pieces)
    return sharded.groupBy("sequence_id").applyInArrow(
        pack_shard, StructType(list(sharded.schema)).add("offset", "long")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token `ids`, plus chunk `doc_ids` and `offsets` for the attention mask."""
    chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    token_ids = F.aggregate(chunks["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x))
    columns = {
        "ids": token_ids,
        "doc_ids": chunks["doc_id"],
        "offsets": chunks["offset"],
    }
    return packed.groupBy("sequence_id").agg(
        *(column.alias(name) for name, column in columns.items())
    )


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset using best-fit packing in input order, opening a new bin when none fits."""
    if not all(0 < length <= capacity for length in lengths):
        raise ValueError(f"pieces must hold between 1 and {capacity} tokens")
    open_bins, num_bins = OpenBins(capacity), 0
    bins, offsets = [], []
    for length in lengths:
        if free_space := open_bins.tightest_room(length):
            bin_id = open_bins.take(free_space)
        else:
            bin_id = num_bins
            free_space = capacity
            num_bins = num_bins + 1
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        if free_space > length:
            open_bins.put(bin_id, free_space - length)
    return np.array(bins, np.int64), np.array(offsets, np.int64)


class OpenBins:
    """Bins indexed by free space, using a segment tree whose nodes store the maximum free space in their subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def tightest_room(self, length: int) -> int:
        """Return the smallest free space among bins that can fit `length`, or 0 if none can."""
        if self._greatest[1] < length:
            return 0
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < length)
        return self._greatest[node]

    def take(self, free_space: int) -> int:
        if len(self._bins[free_space]) == 1:
            self._set_leaf(free_space, 0)
        return self._bins[free_space].pop()

    def put(self, bin_id: int, free_space: int) -> None:
        if not self._bins[free_space]:
            self._set_leaf(free_space, free_space)
        self._bins[free_space].append(bin_id)

    def _set_leaf(self, free_space: int, value: int) -> None:
        node = self._leaves + free_space
        while node and self._greatest[node] != value:
            self._greatest[node] = value
            value = max(value, self._greatest[node ^ 1])
            node //= 2


def _assign_shards(
    staged_chunks: DataFrame, num_shards: int, shard_pieces: int
) -> DataFrame:
    """Add each staged chunk's shard id as `sequence_id`. Assignments are deterministic across task retries."""
    shard_by_id = F.pmod(
        F.xxhash64("doc_id", "piece", "length"), F.lit(num_shards)
    ).alias("shard")
    metadata = staged_chunks.metadataColumn("_metadata")
    shard_by_location = F.pmod(
        F.xxhash64(metadata["file_name"], metadata["row_index"]), F.lit(num_shards)
    )
    skewed_shards = stage(
        staged_chunks.groupBy(shard_by_id)
        .count()
        .filter(F.col("count") > 2 * shard_pieces),
        "overfull-shards",
    )
    rows = staged_chunks.select(
        F.struct("*").alias("row"), shard_by_id, shard_by_location.alias("other_shard")
    )
    shard = F.when(F.isnull("count"), F.col("shard")).otherwise(F.col("other_shard"))
    return unpack_with_results(
        join_lookup(rows, skewed_shards, ["shard"], "left", ["other_shard"]),
        {"sequence_id": shard},
    )


def _encode(
    texts: pa.Array, encoder: Encoder, eos_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids, with `eos_id` after each text, and the token count per text."""
    pretokens = encoder.cut(texts)
    cached_ids, id_offsets = encoder.cached_ids(pretokens.distinct)
    lengths = np.diff(id_offsets)[pretokens.codes]
    token_ids = cached_ids[ranges(id_offsets[pretokens.codes], lengths)]
    token_counts = sum_segments(lengths, pretokens.bounds)
    return np.insert(token_ids, np.cumsum(token_counts), eos_id), token_counts + 1


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    chunk_counts = -(-token_counts // capacity)
    doc_index = np.repeat(np.arange(len(token_counts)), chunk_counts)
    chunk_index = ranges(np.zeros_like(chunk_counts), chunk_counts)
    end = (
        token_counts[doc_index] - (chunk_counts[doc_index] - 1 - chunk_index) * capacity
    )
    start = np.maximum(end - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": chunk_index.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": to_binary_array(
                token_ids.astype("<u4", copy=False), lengths_to_offsets(end - start)
            ),
        }
    )
