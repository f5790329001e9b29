"""Column helpers for aggregates, literals and long-format results."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from functools import lru_cache, reduce, wraps
from typing import Any

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder per Spark application, since each step of building an expression is a JVM call."""
    cached_build = lru_cache(maxsize=4096)(lambda sc, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))


def share(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is zero or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum `value` over the rows matching `where`, returning 0 if there are no non-null values."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda left, right: left | right, conditions, F.lit(False))


def nested_literal(value: Any, schema: str) -> Column:
    """Build a nested literal from a single JSON string instead of passing it to Spark element by element."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def string_array_literal(values: Iterable[str]) -> Column:
    return nested_literal(list(values), "array<string>")


def lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up `key` in a small literal string map, returning null for an unknown key."""
    return F.try_element_at(nested_literal(dict(mapping), "map<string, string>"), key)


def explode_literal_rows(schema: str, rows: Iterable[Iterable[Any]]) -> Column:
    """Return a generator column that cross joins each input row with the given literal rows."""
    field_names = [field.split()[0] for field in schema.split(",")]
    return F.inline(
        nested_literal(
            [dict(zip(field_names, row)) for row in rows], f"array<struct<{schema}>>"
        )
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` references it, even inside a lambda."""
    return F.get(F.transform(F.array(value), func), 0)


def unpivot_to_rows(schema: str, rows: Iterable[Iterable[Any]]) -> Column:
    """Return a generator column that expands each input row into the given rows of literals and columns.

    Use it to unpivot a wide aggregate, so that any number of rules or columns is measured in a single pass and each
    gets an output row, even on empty input.
    """
    structs = (
        F.struct(*(F.lit(value) for value in row)).cast(f"struct<{schema}>")
        for row in rows
    )
    return F.inline(F.array(*structs).cast(f"array<struct<{schema}>>"))
