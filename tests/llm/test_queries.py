"""End-to-end tests for the corpus queries and pipeline, using reference SQL, held-out labels and injected documents."""

import shutil
import statistics
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from feedwarden.llm import queries
from feedwarden.llm.tasks import ARROW_BATCH_BYTES_KEY
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    edited,
    with_conflicting_columns,
)

TABLES = ("documents", "labels", "pages", "embeddings")


def read_rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def test_repetition_counts_match_sql(spark, usual_folder):
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    result_df = queries.repetition_verdicts(spark, usual_folder).select(*columns)
    assert_matches_sql(result_df, queries.REPETITION_COUNTS_SQL, usual_folder)


def test_text_duplicates_match_sql(spark, usual_folder):
    assert_matches_sql(
        queries.text_duplicates(spark, usual_folder),
        queries.TEXT_DUPLICATES_SQL,
        usual_folder,
    )


@pytest.mark.parametrize(
    "query, label, folds, fold",
    [
        (queries.toxicity_scores, "toxic", 5, 0),
        (queries.quality_scores, "quality", 4, 2),
    ],
)
def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, large_folder, tmp_path, query, label, folds, fold
):
    scored = collect_by_id(query(spark, large_folder))
    labels = pq.read_table(f"{large_folder}/labels.parquet")
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        for doc_id, row in scored.items()
    )
    held_out_mask = [scored[doc_id].held_out for doc_id in labels["doc_id"].to_pylist()]
    for true_label in (0, 1):
        held_out_rows = [
            row
            for row in labels.filter(held_out_mask).to_pylist()
            if row[label] == true_label
        ]
        assert (
            statistics.mean(
                scored[row["doc_id"]].predicted == true_label for row in held_out_rows
            )
            >= 0.9
        )

    flipped_labels = pc.if_else(
        pa.array(held_out_mask), pc.subtract(1, labels[label]), labels[label]
    )
    pq.write_table(
        labels.drop(label).append_column(label, flipped_labels),
        tmp_path / "labels.parquet",
    )
    shutil.copy(f"{large_folder}/documents.parquet", tmp_path)
    assert collect_by_id(query(spark, str(tmp_path))) == scored


def test_identifies_page_and_document_languages(spark, usual_folder):
    results = queries.languages(spark, usual_folder).collect()
    page_languages = {
        row["page_id"]: row["url"].split("/")[3]
        for row in read_rows(usual_folder, "pages")
    }
    doc_languages = {
        row["doc_id"]: row["lang"] for row in read_rows(usual_folder, "documents")
    }
    for id_column, expected in (("page_id", page_languages), ("doc_id", doc_languages)):
        is_correct = [
            row.language == expected[row[id_column]]
            for row in results
            if row[id_column] is not None
        ]
        assert len(is_correct) == len(expected) and statistics.mean(is_correct) >= 0.97


def test_each_stage_processes_previous_stage_output(spark, usual_folder, tmp_path):
    labels = {row["doc_id"]: row for row in read_rows(usual_folder, "labels")}
    labelled_rows = [
        row | labels[row["doc_id"]]
        for row in read_rows(usual_folder, "documents")
        if row["doc_id"] in labels
    ]
    component_sizes = Counter(
        row.component_id
        for row in queries.text_duplicates(spark, usual_folder).collect()
    )
    eligible_rows = [
        row
        for row in labelled_rows
        if row["quality"]
        and row["n_chars"] > 1500
        and component_sizes[row["doc_id"]] == 1
    ]
    clean_rows = [row for row in eligible_rows if not row["toxic"]][:80]
    toxic_row = next(
        row for row in eligible_rows if row["toxic"] and row["lang"] == "en"
    )
    # Synthetic documents that the language, toxicity and deduplication stages should drop, respectively.
    injected_texts = {
        -1: "это совсем другой язык " * 9,
        -2: toxic_row["text"],
        10**6: edited(clean_rows[0]["text"], 1, 1),
    }
    blank_rows = [
        {"doc_id": 10**7 + i, "text": text}
        for i, text in enumerate(EDGE_CASE_TEXTS[:4])
    ]
    rows = [
        *clean_rows,
        clean_rows[1],
        *blank_rows,
        *({"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()),
    ]
    docs_df, id_counts_by_stage = documents(spark, rows), []
    for stage_name, run_stage in corpus_pipeline.STAGES:
        assert docs_df.columns == list(corpus_pipeline.DOCUMENT_COLUMNS)
        run_stage(spark, with_conflicting_columns(docs_df), usual_folder).write.parquet(
            f"{tmp_path}/{stage_name}"
        )
        docs_df = spark.read.parquet(f"{tmp_path}/{stage_name}")
        id_counts_by_stage.append(
            Counter(
                row.doc_id
                for row in docs_df.collect()
                if "piece" not in row or row.piece == 0
            )
        )
    language_filtered, non_toxic, deduplicated, mixed, packed = id_counts_by_stage
    assert deduplicated == Counter(row["doc_id"] for row in clean_rows)
    assert (set(language_filtered - non_toxic), set(non_toxic - deduplicated)) == (
        {-2},
        {10**6, clean_rows[1]["doc_id"]},
    )
    assert (
        set(mixed) <= set(deduplicated)
        and set(mixed.values()) == {1, 2}
        and packed == mixed
    )


def test_empty_tables_return_empty_results(spark, usual_folder, tmp_path):
    for table in TABLES:
        pq.write_table(
            pq.read_schema(f"{usual_folder}/{table}.parquet").empty_table(),
            tmp_path / f"{table}.parquet",
        )
    for query in (
        corpus_pipeline.run,
        queries.languages,
        queries.quality_scores,
        queries.source_mix,
    ):
        assert query(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("chosen, used", [(None, "1m"), ("8m", "8m")])
def test_pipeline_sets_arrow_batch_limit_unless_already_configured(
    spark, usual_folder, configure, chosen, used
):
    configure({ARROW_BATCH_BYTES_KEY: used})
    if chosen is None:
        spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    corpus_pipeline.pack(spark, documents(spark, ["text"]), usual_folder)
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == used
