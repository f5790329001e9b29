"""Helpers for running vectorized code in Spark tasks with bounded memory."""

from __future__ import annotations

import ctypes
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.llm.arrays import find_run_offsets

SLICE_BYTES = 2 * 1024 * 1024
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 1 MB unless the session already sets a size. This does not affect results.

    By default a batch can hold 64 MB, and the JVM and the Python worker each keep several off-heap copies of it.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, "1m")


class WorkerCachedObject:
    """A broadcast object of bounded size, deserialized once per Python worker and reused along with its caches."""

    def __init__(self, spark: SparkSession, value: Any):
        self._box = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    @property
    def value(self) -> Any:
        cache = self._box.value
        if "value" not in cache:
            _release_unused_memory()
            cache["value"] = pickle.loads(cache["pickled"])
        return cache["value"]


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield `(row slice, texts)` chunks of about `slice_bytes` without splitting a text. Nulls become empty strings."""
    texts = texts.fill_null("")
    sizes = pc.binary_length(texts).to_numpy()
    for start, end in pairwise(
        find_run_offsets(np.cumsum(sizes) // slice_bytes).tolist()
    ):
        yield slice(start, end), texts[start:end]
    _release_unused_memory()


def _release_unused_memory() -> None:
    """Return free memory to the OS. Workers are reused across jobs, and allocators otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def map_texts(
    func: Callable[[pa.Array], pa.Array], text_column: Column | str, result_type: str
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, one slice of rows at a time."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for _, chunk in iter_text_slices(texts)])

    column = F.col(text_column) if isinstance(text_column, str) else text_column
    return F.arrow_udf(process_batch, result_type)(column.cast("string"))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to batches of complete groups, avoiding the overhead of one call per small group.

    Keys must be numeric and non-null, and the caller must ensure that no group is large.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered: list[pa.RecordBatch] = []
        for batch in batches:
            last_group_start = find_group_offsets(batch, keys)[-2]
            if last_group_start:
                yield from func(
                    pa.concat_batches([*buffered, batch[:last_group_start]])
                )
                buffered = []
            buffered.append(batch[last_group_start:])
        if buffered:
            yield from func(pa.concat_batches(buffered))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def find_group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    return find_run_offsets(*(batch[key].to_numpy() for key in keys))


def unpack_with_results(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Unpack the `row` struct, which isolates input columns from intermediate ones, and add the result columns."""
    names = [
        name for name in df.schema["row"].dataType.names if name.lower() not in results
    ]
    input_columns = (F.col("row")[name].alias(name) for name in names)
    return df.select(
        *input_columns, *(column.alias(name) for name, column in results.items())
    )
