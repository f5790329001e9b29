"""Shingle sets, b-bit MinHash signatures, and blocking keys for finding similar signatures.

Signatures follow Li and König, "b-Bit Minwise Hashing" (2010). The keys follow Norouzi et al., "Fast Search in
Hamming Space with Multi-Index Hashing" (2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedwarden.llm.arrays import (
    GOLDEN_RATIO_64,
    TokenizedTexts,
    lengths_to_offsets,
    hash_strings,
    ranges,
    mix64,
)

POSITION_BITS = 9


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit hashes of each text's word shingles, and the per-text offsets into them.

    ASCII letters are lowercased. A text with fewer than `shingle_size` words yields one shingle, and a text with no
    words yields none.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    padded = np.zeros(len(words.codes) + shingle_size * len(texts), np.uint64)
    padded[np.arange(len(words.codes)) + shingle_size * words.text_of] = hash_strings(
        words.vocabulary
    )[words.codes]
    rolling_hashes = padded
    for shift in range(1, shingle_size):
        rolling_hashes = rolling_hashes[:-1] * GOLDEN_RATIO_64 + padded[shift:]
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    hashes = mix64(
        rolling_hashes[
            ranges(words.bounds[:-1] + shingle_size * np.arange(len(texts)), counts)
        ]
    )
    offsets = lengths_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]


def set_fingerprints(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a 128-bit fingerprint for each shingle set, as two 64-bit columns."""
    prefix_sums = np.zeros((2, len(shingles) + 1), np.uint64)
    np.cumsum([shingles, mix64(shingles)], axis=1, out=prefix_sums[:, 1:])
    return np.diff(prefix_sums[:, bounds]).T


@dataclass(frozen=True)
class HammingIndex:
    """Index for finding all signature pairs within Hamming distance `radius`, measured in symbols.

    A signature has `symbols` symbols of `bits` bits each. It is split into `radius // 2 + 1` chunks, so any pair within
    the radius has a chunk with at most one mismatch. Each position gets a key that hashes the rest of its chunk, which
    guarantees that the pair shares a key.
    """

    symbols: int
    bits: int
    radius: int

    def __post_init__(self) -> None:
        if not (
            1 <= self.bits <= 16
            and 2 * self.chunks <= self.symbols <= 1 << POSITION_BITS
        ):
            raise ValueError(
                "a signature needs 1 to 16 bits a symbol, two symbols a chunk and at most 512 symbols"
            )

    @classmethod
    def for_similarity(
        cls, similarity: float, symbols: int, bits: int, miss_rate: float
    ) -> HammingIndex:
        """Build an index with the smallest radius that misses at most `miss_rate` of pairs at this Jaccard similarity."""
        p_mismatch = (1 - similarity) * (1 - 2.0**-bits)
        distance_pmf = (
            math.comb(symbols, n) * p_mismatch**n * (1 - p_mismatch) ** (symbols - n)
            for n in range(symbols)
        )
        return cls(
            symbols, bits, sum(cdf < 1 - miss_rate for cdf in accumulate(distance_pmf))
        )

    @property
    def chunks(self) -> int:
        return self.radius // 2 + 1

    @property
    def symbol_type(self) -> np.dtype:
        return np.min_scalar_type((1 << self.bits) - 1)

    @property
    def chunk_of(self) -> np.ndarray:
        return np.arange(self.symbols) * self.chunks // self.symbols

    @property
    def chunk_starts(self) -> np.ndarray:
        return np.searchsorted(self.chunk_of, np.arange(self.chunks))

    def sign(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute one MinHash signature per set. Each symbol permutes the shingles with a different odd multiplier."""
        values = (shingles >> 32).astype(np.uint32) | 1
        non_empty = np.flatnonzero(np.diff(bounds))
        min_hashes = np.zeros((self.symbols, len(bounds) - 1), np.uint32)
        permuted = np.empty_like(values)
        for row, multiplier in zip(
            min_hashes, mix64(np.arange(self.symbols)).astype(np.uint32) | 1
        ):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), bounds[non_empty]
            )
        return (mix64(min_hashes.T) >> (64 - self.bits)).astype(self.symbol_type)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return a key per signature and position: a hash of the chunk's other symbols, followed by the position."""
        positions = np.arange(self.symbols, dtype=np.uint64)
        symbol_hashes = mix64(positions << 16 | signatures)
        masked_hashes = (
            np.add.reduceat(symbol_hashes, self.chunk_starts, axis=1)[:, self.chunk_of]
            - symbol_hashes
        )
        return (masked_hashes << POSITION_BITS | positions).view(np.int64)

    def positions(self, keys: np.ndarray) -> np.ndarray:
        """Extract the wildcard position from each key."""
        return keys & ((1 << POSITION_BITS) - 1)

    def by_chunk(self, signatures: np.ndarray) -> np.ndarray:
        """Reshape to `[signature, chunk, offset]`, padding chunks to a multiple of eight symbols for `chunk_errors`."""
        offsets = np.arange(self.symbols) - self.chunk_starts[self.chunk_of]
        padded = np.zeros(
            (len(signatures), self.chunks, offsets.max() // 8 * 8 + 8), self.symbol_type
        )
        padded[:, self.chunk_of, offsets] = signatures
        return padded

    @staticmethod
    def chunk_errors(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Count the mismatched symbols for each pair and chunk."""
        return np.bitwise_count((left != right).view(np.uint64)).sum(
            axis=2, dtype=np.int16
        )
