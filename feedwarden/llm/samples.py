"""Size-limited document sampling for model training."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANK_RANGE = 2**62
SAMPLE_TASKS = 12


@dataclass(frozen=True)
class SampleConfig:
    """Row and byte limits for a sample, independent of corpus size. The seed determines which rows are selected."""

    rows: int
    text_bytes: int
    seed: int = 0


@contextmanager
def sampled_texts(
    docs: DataFrame, bound: SampleConfig, labels: DataFrame | None = None
) -> Iterator[DataFrame]:
    """Yield a sample of full texts as `(rank, text, label)`, cached for the duration of the `with` block.

    `rank` defines a seeded random order. If `labels` is given as `(doc_id, label)`, only labelled documents are
    sampled. Ids are sampled first, so only the selected texts are shuffled. Rows with a null id or label are dropped,
    as is any text larger than one eighth of the byte limit. Duplicate ids are collapsed to their maximum label and
    text. Null text is treated as empty.
    """
    docs = docs.select(
        "doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    population = docs.select("doc_id", F.lit(0)) if labels is None else labels
    rank = F.pmod(F.xxhash64(F.lit(bound.seed), "doc_id"), F.lit(RANK_RANGE))
    population = population.toDF("doc_id", "label").dropna().withColumn("rank", rank)
    approx_id_count = population.select(F.approx_count_distinct("rank")).first()[0]
    candidates = population.filter(
        F.col("rank")
        <= min(
            RANK_RANGE, RANK_RANGE * (2 * bound.rows + 100) // max(approx_id_count, 1)
        )
    )
    sampled_ids = (
        candidates.groupBy("doc_id", "rank")
        .agg(F.max("label").alias("label"))
        .orderBy("rank")
        .limit(bound.rows)
    )
    sample = docs.join(F.broadcast(sampled_ids), "doc_id").filter(
        F.octet_length("text") <= bound.text_bytes // 8
    )
    sample = (
        sample.groupBy("rank", "label")
        .agg(F.max("text").alias("text"))
        .coalesce(SAMPLE_TASKS)
        .persist()
    )
    try:
        sizes = np.array(
            sorted(sample.select("rank", F.octet_length("text")).collect()), np.int64
        ).reshape(-1, 2)
        ranks_within_limit = sizes[np.cumsum(sizes[:, 1]) <= bound.text_bytes, 0]
        yield sample.filter(F.col("rank") <= int(ranks_within_limit.max(initial=-1)))
    finally:
        sample.unpersist()
