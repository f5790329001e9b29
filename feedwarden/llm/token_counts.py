"""Exact token counts computed map-side with a two-tier lookup. Pre-tokens are never shuffled."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedwarden.llm.arrays import hash_strings, sum_segments
from feedwarden.llm.encoders import Encoder
from feedwarden.llm.hash_table import ABSENT, HashTable
from feedwarden.llm.samples import SampleConfig, sampled_texts
from feedwarden.llm.tasks import WorkerCachedObject, map_texts

FREQUENCY_SAMPLE = SampleConfig(rows=5_000, text_bytes=12 * 1024 * 1024)

# Maximum pre-token length in the lookup table, so a token count fits in one byte and a slot takes nine bytes.
TABLE_ENTRY_BYTES = 64


def count_tokens(
    docs: DataFrame,
    encoder: Encoder,
    table_entries: int = 250_000,
    sample_config: SampleConfig = FREQUENCY_SAMPLE,
    output: str = "n_tokens",
) -> DataFrame:
    """Add the token count of each full `text` as column `output`, replacing any existing column of that name.

    The first tier is a broadcast lookup table of the `table_entries` most frequent pre-tokens in a bounded sample.
    Misses fall back to the worker's encoder cache, so the sample affects only performance, never the counts.
    Null or empty texts have zero tokens. Every row is counted independently, including duplicates.
    """
    table = build_token_count_lookup(docs, encoder, table_entries, sample_config)
    broadcast_state = WorkerCachedObject(docs.sparkSession, (encoder, table))
    return docs.withColumn(
        output,
        map_texts(
            lambda texts: _count_batch_tokens(texts, *broadcast_state.value),
            "text",
            "long",
        ),
    )


def build_token_count_lookup(
    docs: DataFrame, encoder: Encoder, max_entries: int, sample_config: SampleConfig
) -> HashTable:
    with sampled_texts(docs, sample_config) as sample:
        pretokens = encoder.cut(
            sample.select("text").toArrow()["text"].combine_chunks()
        )
    by_frequency = np.argsort(-np.bincount(pretokens.codes), kind="stable")
    fits_in_table = pc.binary_length(pretokens.distinct).to_numpy() <= TABLE_ENTRY_BYTES
    top_pretokens = pretokens.distinct.take(
        by_frequency[fits_in_table[by_frequency]][:max_entries]
    )
    table = HashTable(len(top_pretokens), np.int8)
    table.insert(hash_strings(top_pretokens), encoder.fresh_ids(top_pretokens)[1])
    return table


def _count_batch_tokens(
    texts: pa.Array, encoder: Encoder, table: HashTable
) -> pa.Array:
    pretokens = encoder.cut(texts)
    token_counts = table.lookup(hash_strings(pretokens.distinct))
    misses = np.flatnonzero(token_counts == ABSENT)
    _, id_offsets = encoder.cached_ids(pretokens.distinct.take(misses))
    token_counts[misses] = np.diff(id_offsets)
    return pa.array(sum_segments(token_counts[pretokens.codes], pretokens.bounds))
