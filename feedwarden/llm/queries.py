"""Queries that run the corpus operators with production settings over full Parquet tables in a folder.

The `_SQL` constants are DuckDB reference implementations for some of the results. Only the tests run them.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.llm.encoders import load_encoder
from feedwarden.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    extract_page_signals,
)
from feedwarden.llm.mixing import (
    MixBudget,
    mix_sources,
    assign_cyclic_weights,
    word_count,
)
from feedwarden.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from feedwarden.llm.packing import chunk_documents, pack_chunks
from feedwarden.llm.quality_model import fit_quality_model, score_quality
from feedwarden.llm.repetition import check_repetition
from feedwarden.llm.similar_vectors import VectorSearchConfig, find_similar_vectors
from feedwarden.llm.token_counts import count_tokens
from feedwarden.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from feedwarden.sources.tables import read_table
from feedwarden.sources.workspace import stage

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.7
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
CONTEXT_TOKENS = 4096
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = MixBudget(share=1.5, max_copies=2)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of each web page (by `page_id`) and document (by `doc_id`, using `source` as its host)."""
    model = language_model(spark, folder)
    pages = extract_page_signals(read_table(spark, folder, "pages"))
    page_languages = identify_languages(
        pages, model, host="host", declared="declared", id_column="page_id"
    )
    doc_languages = identify_languages(
        _read_documents(spark, folder), model, host="source"
    )
    result_columns = ("language", "confidence", "kept")
    return doc_languages.select("doc_id", *result_columns).unionByName(
        page_languages.select("page_id", *result_columns), allowMissingColumns=True
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probability that each document is toxic, holding out 20% of documents from training."""
    scored = score_toxicity(
        _read_documents(spark, folder), toxicity_model(spark, folder)
    )
    return _select_predictions(scored, _toxicity_test_fold(), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probability that each document is high quality, holding out 25% of documents from training."""
    docs = _read_documents(spark, folder)
    held_out = _fold(4) == 2
    model = fit_quality_model(
        docs,
        read_table(spark, folder, "labels")
        .filter(~held_out)
        .select("doc_id", "quality"),
    )
    return _select_predictions(score_quality(docs, model), held_out, QUALITY_THRESHOLD)


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the repetition rules."""
    return check_repetition(
        _read_documents(spark, folder).select("doc_id", "text")
    ).drop("text")


_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_SHINGLES_SQL = """(
    SELECT doc_id, start,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
            AS shingle
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS start FROM docs)
    QUALIFY start <= greatest(n - 5, 0))"""

REPETITION_COUNTS_SQL = f"""
    WITH docs AS (
        SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL.format("text")} AS words,
            [line FOR line IN split(coalesce(text, ''), chr(10)) IF len({_WORDS_SQL.format("line")}) > 0] AS lines
        FROM documents),
    windows AS (
        SELECT doc_id, start FROM {_SHINGLES_SQL} QUALIFY count(*) OVER (PARTITION BY doc_id, shingle) > 1),
    repeats AS (SELECT doc_id, count(DISTINCT start + step) AS n FROM windows, range(5) AS t(step) GROUP BY 1)
    SELECT doc_id, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM docs LEFT JOIN repeats USING (doc_id)"""


def text_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 85% on five-word shingles."""
    components = find_near_duplicates(
        _read_documents(spark, folder), SimilarityConfig(percent=85)
    )
    return components.select("doc_id", "n_shingles", "component_id", "kept")


_LOWER_CASE_SQL = (
    f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)

TEXT_DUPLICATES_SQL = f"""
    WITH RECURSIVE docs AS (SELECT doc_id, {_WORDS_SQL.format(_LOWER_CASE_SQL)} AS words FROM documents),
    shingles AS MATERIALIZED (SELECT DISTINCT doc_id, shingle FROM {_SHINGLES_SQL}),
    sizes AS (SELECT doc_id, count(shingle) AS n FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY 1),
    links AS MATERIALIZED (
        SELECT a, b
        FROM (SELECT x.doc_id, y.doc_id, count(*) FROM shingles x JOIN shingles y USING (shingle) GROUP BY 1, 2)
            AS t(a, b, common)
        JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b WHERE 100 * common >= 85 * (x.n + y.n - common)),
    reach(doc_id, other) AS (SELECT doc_id, doc_id FROM docs UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
    SELECT doc_id, n AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
    FROM sizes JOIN reach USING (doc_id) GROUP BY 1, 2"""


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate embeddings using a cosine similarity threshold of 0.9."""
    return find_similar_vectors(
        read_table(spark, folder, "embeddings"), VectorSearchConfig(cosine=0.9)
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context window."""
    return count_tokens(
        _read_documents(spark, folder), load_encoder("piece_bpe_32k.model")
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the source mix."""
    doc_sizes = stage(
        _read_documents(spark, folder).select(
            "doc_id", "source", word_count("text").alias("words")
        ),
        "sizes",
    )
    mixed = mix_sources(
        doc_sizes,
        F.col("words"),
        assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS),
        MIX_BUDGET,
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training sequence and offset of each document chunk."""
    return packing_plan(_read_documents(spark, folder))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return each chunk's sequence and offset, replacing its token ids with a CRC32 checksum."""
    chunks = chunk_documents(
        docs, load_encoder("byte_bpe_50k.json"), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def language_model(spark: SparkSession, folder: str) -> LanguageModel:
    docs = _read_documents(spark, folder)
    return fit_language_model(docs, docs.select("doc_id", "lang"))


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    labels = read_table(spark, folder, "labels").filter(~_toxicity_test_fold())
    return fit_toxicity_model(
        _read_documents(spark, folder), labels.select("doc_id", "toxic")
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def _fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _toxicity_test_fold() -> Column:
    return _fold(5) == 0


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
