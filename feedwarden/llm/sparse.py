"""Sparse feature vectors for the text classifiers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedwarden.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    offsets_to_segment_ids,
)
from feedwarden.llm.tasks import map_texts


@dataclass(frozen=True)
class SparseRows:
    """A compressed sparse row (CSR) matrix with one row per text. `bounds` holds the row offsets."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def counting(cls, rows: np.ndarray, columns: np.ndarray, n_rows: int) -> SparseRows:
        """Build a matrix that counts the occurrences of each `(row, column)` pair."""
        packed_indices, counts = np.unique(rows << 32 | columns, return_counts=True)
        return cls(
            packed_indices & 0xFFFFFFFF,
            counts,
            np.searchsorted(packed_indices >> 32, np.arange(n_rows + 1)),
        )

    @property
    def rows(self) -> np.ndarray:
        return offsets_to_segment_ids(self.bounds)

    def with_values(self, values: np.ndarray) -> SparseRows:
        return SparseRows(self.columns, values, self.bounds)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], len(self.bounds) - 1
        )


def collect_features(
    sample: DataFrame, featurize: Callable[[pa.Array], SparseRows]
) -> tuple[SparseRows, np.ndarray]:
    """Featurize a bounded sample on the executors and collect its features and labels, ordered by `rank`."""

    def featurize_batch(texts: pa.Array) -> pa.Array:
        matrix = featurize(texts)
        fields = {
            "columns": matrix.columns.astype(np.int32),
            "values": matrix.values.astype(np.float32),
        }
        return pa.StructArray.from_arrays(
            [to_list_array(field, matrix.bounds) for field in fields.values()],
            list(fields),
        )

    features = map_texts(
        featurize_batch, "text", "struct<columns: array<int>, values: array<float>>"
    ).alias("lists")
    table = (
        sample.select("rank", "label", features)
        .select("rank", "label", "lists.*")
        .toArrow()
        .sort_by("rank")
    )
    columns, values = (table[name].combine_chunks() for name in ("columns", "values"))
    offsets = lengths_to_offsets(columns.value_lengths().to_numpy())
    return (
        SparseRows(columns.flatten().to_numpy(), values.flatten().to_numpy(), offsets),
        table["label"].to_numpy(),
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
