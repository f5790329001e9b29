"""Int8 scalar quantization of vectors, with a bound on the resulting cosine similarity error."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from feedwarden.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    get_bytes_and_offsets,
)

MAX_QUANTIZED_VALUE = 127


def byte_codes(vectors: pa.Array) -> pa.Array:
    """Quantize finite, non-zero vectors to int8, scaling each one's largest magnitude to `MAX_QUANTIZED_VALUE`."""
    values = vectors.flatten().to_numpy().astype(np.float64)
    offsets = lengths_to_offsets(vectors.value_lengths().to_numpy())
    max_abs = np.maximum.reduceat(np.abs(values), offsets[:-1])
    return to_binary_array(
        np.rint(
            values / max_abs[offsets_to_segment_ids(offsets)] * MAX_QUANTIZED_VALUE
        ).astype(np.int8),
        offsets,
    )


def decode_unit_vectors(codes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode equal-length codes into unit vectors and per-vector error bounds.

    The error in the dot product of two vectors is at most the sum of their bounds. Rounding moves each component by at
    most half a quantization step, which bounds the angle between a code and its original vector, and a cosine changes
    by no more than its angle does. The bound also covers float32 rounding error.
    """
    quantized = (
        get_bytes_and_offsets(codes)[0]
        .view(np.int8)
        .reshape(len(codes), -1)
        .astype(np.float32)
    )
    norms = np.linalg.norm(quantized, axis=1)
    dimensions = quantized.shape[1]
    max_angles = np.arcsin(np.minimum(math.sqrt(dimensions) / 2 / norms, 1))
    return (
        quantized / norms[:, None],
        max_angles + dimensions * np.finfo(np.float32).eps,
    )
