"""NumPy helpers for executor-side processing: hashing, ragged arrays and word tokenization."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection on 64-bit integers that maps similar inputs to uncorrelated outputs."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), SPLITMIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    return ((hashes * GOLDEN_RATIO_64) >> (64 - bits)).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_segments(counts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Empty segments sum to zero."""
    return np.diff(lengths_to_offsets(counts)[offsets])


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive elements over which every key is constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def find_spanning_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same connected components, linking each node to its component's smallest."""
    nodes, endpoints = np.unique(np.concatenate((src, dst)), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        src, dst = parent[src], parent[dst]
    is_non_root = nodes != nodes[parent]
    return nodes[is_non_root], nodes[parent][is_non_root]


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of an Arrow string or binary array, which must not contain nulls."""
    if len(strings) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, strings.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per segment of `values`."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string that is deterministic across processes."""
    data, offsets = get_bytes_and_offsets(strings)
    positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mix64(positions << 8 | data), out=prefix_sums[1:])
    return mix64(np.diff(prefix_sums[offsets]))


def character_ngrams(
    words: pa.Array, lengths: Sequence[int], bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word indices and hash buckets of all character n-grams per length. Words are padded with spaces."""
    padded_bytes, _ = get_bytes_and_offsets(
        pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
    )
    code_points = np.frombuffer(
        padded_bytes.tobytes().decode(errors="replace").encode("utf-32-le"), np.uint32
    )
    word_indices = offsets_to_segment_ids(
        np.append(np.flatnonzero(code_points == ord(" "))[::2], len(code_points))
    )
    char_hashes = ngram_hashes = mix64(code_points)
    for length in range(1, max(lengths) + 1):
        if length in lengths:
            valid_starts = np.flatnonzero(
                word_indices[: len(ngram_hashes)] == word_indices[length - 1 :]
            )
            yield word_indices[valid_starts], to_buckets(
                ngram_hashes[valid_starts], bits
            )
        ngram_hashes = ngram_hashes[:-1] * GOLDEN_RATIO_64 + char_hashes[length:]


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words on ASCII whitespace.

    Words are dictionary-encoded: `codes` indexes into `vocabulary`, so word features are computed once per unique word.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    text_of: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = pc.dictionary_encode(word_lists.flatten())
        codes = encoded.indices.to_numpy()
        is_non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        text_indices = offsets_to_segment_ids(word_lists.offsets.to_numpy())[
            is_non_empty
        ]
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return cls(
            encoded.dictionary,
            codes[is_non_empty].astype(np.int64),
            text_indices,
            offsets,
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def sum_by_text(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum `vocab_values`, which holds one value per vocabulary entry, over the words of each text."""
        return np.bincount(
            self.text_of, vocab_values[self.codes], len(self.bounds) - 1
        ).astype(float)
