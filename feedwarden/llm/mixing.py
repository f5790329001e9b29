"""Mix data sources to target weights, filling each source's budget as a subset-sum problem over document sizes.

Each source is repeated in full as many times as fit in its target. To fill the remainder, documents are grouped by
exact size, a bounded knapsack sets a quota for each size class, and seeded random sampling selects the documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.llm.arrays import get_bytes_and_offsets
from feedwarden.llm.tasks import map_texts, unpack_with_results
from feedwarden.operators.ordering import add_row_numbers, add_running_totals
from feedwarden.operators.skew import join_lookup
from feedwarden.sources.workspace import StagingArea, stage

# Budget reserved for the knapsack solver. The rest is first allocated proportionally across size classes.
KNAPSACK_RESERVE = 16_384
SLICE_ROWS = 512
RANDOM_KEY_RANGE = 2**62
SIZE_CLASS_COLUMNS = ("origin", "size")


@dataclass(frozen=True)
class MixBudget:
    """Size limits for the mix: `share` times the corpus size, with at most `max_copies` copies of each document."""

    share: float = 1.5
    max_copies: int = 2
    seed: int = 0


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace. Return 0 for null."""

    def count_words(texts: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(texts)
        is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
        can_start_word = np.append(True, is_whitespace)
        can_start_word[offsets] = True
        return pa.array(
            np.diff(
                np.searchsorted(
                    np.flatnonzero(can_start_word[:-1] & ~is_whitespace), offsets
                )
            )
        )

    return map_texts(count_words, text, "long")


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return `(source, weight)`, assigning `pattern` round-robin to sources sorted by code point, nulls last."""
    sources = stage(docs.select(F.col("source").cast("string")).distinct(), "sources")
    ranked = add_row_numbers(
        sources, [F.asc_nulls_last("source")], "place", row_count=sources.count()
    )
    weight = F.lit([float(weight) for weight in pattern])[
        ((F.col("place") - 1) % len(pattern)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame, size: Column, weights: DataFrame, budget: MixBudget = MixBudget()
) -> DataFrame:
    """Add each document's `size`, its source's `source_size` and `target`, and its number of `copies` in the mix.

    `size` is in tokens or words, and `weights` has columns `(source, weight)`. The budget is allocated by weight. Each
    target is capped at `max_copies` times the source size, and the excess is redistributed. Null is treated as a
    regular source. Sources without a positive weight get no budget. Documents with a zero or null size are included
    only in full passes over their source. Rows with the same `doc_id`, source and size share a random key, so they get
    the same number of copies. Existing columns with the same names as the outputs are overwritten.

    The selection is stored as one random-key cutoff per source and size, and joined to the documents as a lookup table.
    """
    keyed_docs = docs.select(
        F.struct("*").alias("row"),
        _source_key().alias("origin"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
        F.pmod(F.xxhash64(F.lit(budget.seed), "doc_id"), F.lit(RANDOM_KEY_RANGE)).alias(
            "lot"
        ),
    )
    with StagingArea(docs.sparkSession, "mix") as staging:
        random_keys = staging.stage(keyed_docs.drop("row"))
        size_classes = staging.stage(
            random_keys.groupBy(*SIZE_CLASS_COLUMNS).agg(
                F.count("*").alias("documents")
            )
        )
        targets = _compute_source_targets(size_classes, weights, budget, staging)
        quotas = staging.stage(
            _compute_quotas(size_classes.join(targets, "origin"), budget.seed)
        )
        plan = stage(
            quotas.join(
                _compute_sampling_cutoffs(random_keys, quotas, staging),
                list(SIZE_CLASS_COLUMNS),
                "left",
            ),
            "mix",
        )
    copies = F.col("passes") + F.when(F.col("lot") <= F.col("last_lot"), 1).otherwise(0)
    results = {name: F.col(name) for name in ("size", "source_size", "target")} | {
        "copies": copies
    }
    return unpack_with_results(
        join_lookup(
            keyed_docs, plan, SIZE_CLASS_COLUMNS, "left", ["lot"], row_bytes=256
        ),
        results,
    )


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row `copies` times and add a 1-based `copy` index."""
    return mixed_docs.filter("copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )


def allocate_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return per-size document quotas that fill `budget`, given ascending `sizes` and the available `counts`.

    All but a reserve is allocated proportionally, largest size first with the rounding error carried forward, which
    preserves the source's length distribution. For any budget, the remainder is at most the reserve plus one document.
    """
    fraction = max(budget - KNAPSACK_RESERVE, 0) / max(sizes @ counts, 1)
    carry = 0.0
    quotas = np.zeros_like(counts)
    for i in np.flatnonzero(sizes)[::-1]:
        carry += fraction * counts[i] * sizes[i]
        quotas[i] = min(counts[i], carry // sizes[i])
        carry -= quotas[i] * sizes[i]
    order = np.random.default_rng(seed).permutation(np.flatnonzero(sizes))
    quotas[order] += bounded_knapsack(
        sizes[order], (counts - quotas)[order], max(budget - int(sizes @ quotas), 0)
    )
    return quotas


def bounded_knapsack(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Return the per-size item counts whose total size is closest to `budget`. Ties go to the smaller total."""
    reachable = np.zeros(2 * budget + 1, bool)
    backpointers = np.zeros(2 * budget + 1, np.int32)
    reachable[0] = True
    bundles, max_sum = [], 0
    for i, quantity in _binary_split_counts(counts):
        if reachable[budget]:
            break
        weight = quantity * int(sizes[i])
        if weight >= len(reachable):
            continue
        max_sum = min(max_sum + weight, 2 * budget)
        new_sums = weight + np.flatnonzero(
            reachable[: max_sum + 1 - weight] & ~reachable[weight : max_sum + 1]
        )
        reachable[new_sums], backpointers[new_sums] = True, len(bundles)
        bundles.append((i, quantity))
    sums = np.flatnonzero(reachable)
    selected_counts = np.zeros_like(counts)
    remaining = sums[np.abs(sums - budget).argmin()]
    while remaining:
        i, quantity = bundles[backpointers[remaining]]
        selected_counts[i] += quantity
        remaining -= quantity * sizes[i]
    return selected_counts


def _binary_split_counts(counts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split each count into bundles of 1, 2, 4, ... plus a remainder, so any value up to the count is a subset sum."""
    for i, remaining in enumerate(counts.tolist()):
        quantity = 1
        while remaining > 0:
            yield i, min(quantity, remaining)
            remaining = remaining - quantity
            quantity = 2 * quantity


def _source_key() -> Column:
    """Return a null-safe join key for `source`."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _compute_source_targets(
    size_classes: DataFrame, weights: DataFrame, budget: MixBudget, staging: StagingArea
) -> DataFrame:
    """Compute `(origin, source_size, target)` by water-filling: `target = min(cap, weight * scale)` for a shared scale.

    Sources reach their caps in order of `cap / weight`. Each source gives a candidate scale by assuming that only the
    preceding sources are capped. No candidate exceeds the true scale and one equals it, so the maximum is correct.
    """
    source_sizes = size_classes.groupBy("origin").agg(
        F.sum(F.col("size") * F.col("documents")).alias("source_size")
    )
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_key().alias("origin"))
        .agg(F.max("weight").alias("weight"))
    )
    sources = source_sizes.join(source_weights, "origin", "left").withColumn(
        "cap", F.col("source_size") * budget.max_copies
    )
    sources = staging.stage(
        sources.withColumn(
            "weight", F.coalesce(F.col("weight").cast("double"), F.lit(0.0))
        )
    )
    num_sources, corpus_size = sources.select(
        F.count("*"), F.sum("source_size")
    ).first()
    order = [F.try_divide("cap", "weight"), "origin"]
    totals = add_running_totals(
        sources.filter("weight > 0"), order, ["cap", "weight"], row_count=num_sources
    )
    remaining_budget = budget.share * (corpus_size or 0) - (
        F.col("cap_so_far") - F.col("cap")
    )
    scale = totals.select(
        F.max(
            remaining_budget
            / (F.col("weight_total") - F.col("weight_so_far") + F.col("weight"))
        )
    ).first()[0]
    target = F.least(F.col("cap").cast("double"), F.col("weight") * (scale or 0.0))
    return sources.select("origin", "source_size", target.alias("target"))


def _compute_quotas(size_classes: DataFrame, seed: int) -> DataFrame:
    """Add the number of full `passes` over each source and the `quota` of extra documents to sample per size class.

    Each source's distinct sizes are processed in one task. A source with n words has at most sqrt(2n) of them.
    """

    def allocate_source_quotas(source: pa.Table) -> pa.Table:
        source = source.sort_by("size")
        passes, remainder = divmod(
            round(source["target"][0].as_py()), max(source["source_size"][0].as_py(), 1)
        )
        quotas = allocate_budget(
            source["size"].to_numpy(), source["documents"].to_numpy(), remainder, seed
        )
        return source.append_column(
            "passes", [np.full(len(source), passes)]
        ).append_column("quota", [quotas])

    schema = "origin string, size long, documents long, source_size long, target double, passes long, quota long"
    return size_classes.groupBy("origin").applyInArrow(allocate_source_quotas, schema)


def _compute_sampling_cutoffs(
    random_keys: DataFrame, quotas: DataFrame, staging: StagingArea
) -> DataFrame:
    """Return the `quota`-th smallest random key of each size class as `last_lot`.

    A class can be very large, so keys are counted in range buckets and only the bucket containing the cutoff is sorted.
    """
    bucket_width = F.floor(
        RANDOM_KEY_RANGE / F.ceil(F.col("documents") / SLICE_ROWS)
    ).alias("width")
    sampled_classes = quotas.filter("quota > 0").select(
        *SIZE_CLASS_COLUMNS, "quota", bucket_width
    )
    bucketed = join_lookup(
        random_keys, sampled_classes, SIZE_CLASS_COLUMNS, identity=["lot"]
    ).withColumn("range", F.expr("lot div width"))
    preceding_count = F.sum("count").over(
        Window.partitionBy(*SIZE_CLASS_COLUMNS).orderBy("range")
    ) - F.col("count")
    bucket_counts = bucketed.groupBy(
        *SIZE_CLASS_COLUMNS, "range", "width", "quota"
    ).count()
    cutoff_buckets = bucket_counts.withColumn(
        "place", F.col("quota") - preceding_count
    ).filter("place BETWEEN 1 AND count")
    cutoff_buckets = staging.stage(cutoff_buckets.drop("quota", "count"))
    candidates = join_lookup(
        random_keys, cutoff_buckets, SIZE_CLASS_COLUMNS, identity=["lot"]
    ).filter("lot div width = range")
    ranked = candidates.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy(*SIZE_CLASS_COLUMNS).orderBy("lot")),
    )
    return ranked.filter("rank = place").select(
        *SIZE_CLASS_COLUMNS, F.col("lot").alias("last_lot")
    )
