"""Build a sequence packing plan for training from raw documents: filter, deduplicate, mix and pack.

Each stage consumes the previous stage's output. Models are fitted on the tables in the data directory.
Stages can run independently, so each one sets a small Arrow batch size for sending text to Python workers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.llm import queries
from feedwarden.llm.language import identify_languages
from feedwarden.llm.mixing import (
    mix_sources,
    explode_copies,
    assign_cyclic_weights,
    word_count,
)
from feedwarden.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from feedwarden.llm.tasks import configure_arrow_batch_size
from feedwarden.llm.toxicity import score_toxicity
from feedwarden.sources.tables import read_table
from feedwarden.sources.workspace import StagingArea, stage

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents not confidently identified as a corpus language, including those with null or empty text.

    This stage and the next three drop any columns outside the documents table schema.
    """
    configure_arrow_batch_size(spark)
    identified_df = identify_languages(
        docs, queries.language_model(spark, sf_dir), host="source"
    )
    return identified_df.filter("kept").select(*DOCUMENT_COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text scores at or above the toxicity threshold. Null text is treated as empty."""
    configure_arrow_batch_size(spark)
    scored_df = score_toxicity(docs, queries.toxicity_model(spark, sf_dir))
    return scored_df.filter(F.col("score") < queries.TOXICITY_THRESHOLD).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one row with the lowest ID per cluster.

    Documents with no words are kept. Rows with a null ID are dropped.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), SimilarityConfig(percent=80, shingle_words=5)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting each row 0, 1 or 2 times. Null is treated as a separate source."""
    configure_arrow_batch_size(spark)
    weights = assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return explode_copies(
        mix_sources(docs, word_count("text"), weights, queries.MIX_BUDGET)
    ).select(*DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's chunks into training sequences, including duplicate rows. Null text is treated as empty."""
    configure_arrow_batch_size(spark)
    return queries.packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (final_name, final_transform) = STAGES
    with StagingArea(spark, "corpus") as staging_area:
        for _, transform in upstream_stages:
            docs = staging_area.replace(docs, transform(spark, docs, sf_dir))
        return stage(final_transform(spark, docs, sf_dir), final_name)
