"""Tests for the language, toxicity and quality models on unseen texts. The insults are made-up words."""

import random

import pyarrow as pa
import pytest

from feedwarden.llm.language import (
    FusionConfig,
    fit_language_model,
    identify_languages,
    extract_page_signals,
)
from feedwarden.llm.quality_model import fit_quality_model, score_quality
from feedwarden.llm.samples import SampleConfig, sampled_texts
from feedwarden.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.samples import collect_tuples

INSULTS = ("blorpnik", "zugwump", "kravoxy")
MISSPELLED_INSULTS = ("bloorpnik", "zugwumpz", "KRAVOXI!!")


def generate_toxic_text(seed, num_words, insults=INSULTS):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(insults) if i % 30 == 9 else word
        for i, word in enumerate(generate_text(seed, num_words).split())
    )


def generate_low_quality_text(seed, language="en"):
    words = generate_text(seed, 60, language).split()
    variants = [
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(word for word in words[:6] for _ in range(10)),
    ]
    return variants[seed % 3]


def make_labelled_documents(spark, texts_and_labels):
    texts, labels = zip(*texts_and_labels)
    return documents(spark, texts), spark.createDataFrame(
        pa.table({"doc_id": range(len(labels)), "label": labels})
    )


def scores(scored_df):
    return [row[1] for row in collect_tuples(scored_df, "doc_id", "score")]


@pytest.fixture(scope="module")
def toxicity(spark):
    examples = [
        (
            (generate_toxic_text(seed, 90), 1)
            if seed % 5 == 0
            else (generate_text(seed, 90), 0)
        )
        for seed in range(300)
    ]
    return fit_toxicity_model(
        *make_labelled_documents(
            spark, [*examples, (None, 0), (generate_toxic_text(1, 90), None)]
        )
    )


@pytest.fixture(scope="module")
def quality(spark):
    examples = [
        (
            (generate_low_quality_text(seed), 0)
            if seed % 5 == 0
            else (generate_text(seed, 60), 1)
        )
        for seed in range(300)
    ]
    return fit_quality_model(
        *make_labelled_documents(
            spark, [*examples, (None, 1), (generate_low_quality_text(1), None)]
        )
    )


@pytest.fixture(scope="module")
def languages(spark):
    examples = [
        (generate_text(seed, 50, language), language)
        for seed in range(30)
        for language in SYLLABLES
    ]
    return fit_language_model(
        *make_labelled_documents(spark, [*examples, (None, "en"), ("unlabelled", None)])
    )


def test_toxicity_model_detects_insults_and_unseen_misspellings(spark, toxicity):
    texts = [
        generate_toxic_text(1000, 90),
        generate_toxic_text(1001, 90, MISSPELLED_INSULTS),
        generate_text(1002, 90),
        generate_text(1003, 90, "fr"),
        "",
        None,
    ]
    assert [
        score > 0.5
        for score in scores(score_toxicity(documents(spark, texts), toxicity))
    ] == [1, 1, 0, 0, 0, 0]


def test_long_texts_are_scored_without_truncation(spark, toxicity, quality):
    prefix = generate_text(7, 200_000)
    docs_df = documents(
        spark,
        [
            prefix,
            f"{prefix} {'zugwump ' * 10_000}",
            f"{prefix} {generate_low_quality_text(0) * 8000}",
        ],
    )
    assert [score > 0.5 for score in scores(score_toxicity(docs_df, toxicity))[:2]] == [
        False,
        True,
    ]
    assert [score > 0.7 for score in scores(score_quality(docs_df, quality))[::2]] == [
        True,
        False,
    ]


def test_detects_low_quality_text_with_unseen_vocabulary(spark, quality):
    texts = [
        generate_text(1000, 60),
        generate_text(1001, 600),
        *(generate_low_quality_text(seed, "de") for seed in range(3)),
    ]
    assert [
        score >= 0.7
        for score in scores(score_quality(documents(spark, texts), quality))
    ] == [1, 1, 0, 0, 0]
    assert 0 < (quality.weights != 0).sum() < 2000


@pytest.mark.parametrize(
    "model, score", [("toxicity", score_toxicity), ("quality", score_quality)]
)
def test_edge_case_scores_depend_only_on_text(
    spark, request, small_batches, model, score
):
    model = request.getfixturevalue(model)
    rows = [
        *EDGE_CASE_TEXTS,
        *(
            {"doc_id": None, "text": text, "source": "other"}
            for text in EDGE_CASE_TEXTS
        ),
    ]
    scored = collect_tuples(
        score(with_conflicting_columns(documents(spark, rows)), model), "text", "score"
    )
    assert (
        len(scored) == len(rows)
        and scored[::2] == scored[1::2]
        and all(0 <= row[1] <= 1 for row in scored)
    )
    assert score(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", ["label IS NULL", "label = 0", "label = 1"])
def test_models_fit_with_no_labels_or_single_class(spark, labels):
    docs_df, labels_df = make_labelled_documents(
        spark, [(generate_text(seed, 20), seed % 2) for seed in range(6)]
    )
    toxicity_scores = scores(
        score_toxicity(docs_df, fit_toxicity_model(docs_df, labels_df.filter(labels)))
    )
    quality_scores = scores(
        score_quality(docs_df, fit_quality_model(docs_df, labels_df.filter(labels)))
    )
    assert {score > 0.5 for score in toxicity_scores + quality_scores} == {
        labels == "label = 1"
    }


@pytest.mark.parametrize(
    "bound, rows", [(SampleConfig(20, 10**6), 20), (SampleConfig(500, 1000), 10)]
)
def test_sampling_respects_row_and_size_limits_and_is_deterministic(spark, bound, rows):
    def collect_sample(num_partitions):
        with sampled_texts(
            documents(spark, [f"{n:0100d}" for n in range(400)], num_partitions), bound
        ) as sample_df:
            return collect_tuples(sample_df)

    assert len(collect_sample(1)) == rows and collect_sample(1) == collect_sample(5)


def test_identifies_known_languages_and_rejects_unrecognized_texts(
    spark, languages, small_batches
):
    known_texts = [
        generate_text(seed, 8, language)
        for seed in range(100, 130)
        for language in SYLLABLES
    ]
    unknown_texts = [
        None,
        "",
        "12 + 34 = 46",
        "это совсем другой язык",
        "まったく 別の 言語",
    ]
    mixed_language_text = (
        f"{generate_text(1, 50_000)} {generate_text(1, 100_000, 'de')}"
    )
    rows = [*known_texts, *unknown_texts, mixed_language_text, *EDGE_CASE_TEXTS]
    results = collect_by_id(
        identify_languages(
            with_conflicting_columns(documents(spark, rows)), languages, host="source"
        )
    )
    assert [
        (results[doc_id].language, results[doc_id].kept) for doc_id in range(90)
    ] == [(language, True) for language in SYLLABLES] * 30
    assert [results[doc_id].kept for doc_id in range(90, 95)] == [False] * 5
    assert [results[doc_id].language for doc_id in range(93, 96)] == [
        "und",
        "und",
        "de",
    ]
    assert len(results) == len(rows) and all(
        0 < row.confidence <= 1 and row.host == "theirs" for row in results.values()
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_each_signal_can_determine_language_of_ambiguous_page(
    spark, request, languages, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    site_languages = {
        "https://a.one.com/": "de",
        "https://b.one.com/": "fr",
        "//www.two.org": "de",
        "http://three.com": "en",
    }
    site_languages |= {f"http://{name}.net/": "en" for name in ("four", "five")}
    crawled_pages = [
        (url, f"<p>{generate_text(seed, 30, language)}")
        for url, language in site_languages.items()
        for seed in range(30)
    ]
    boilerplate = f"<nav>{generate_text(1, 99)}</nav><script>x = '</p>{generate_text(2, 99)}'</script><!-- {generate_text(3, 99)} -->"
    cases = [
        ("https://user@A.ONE.com:80/x", "<p>123", "de"),
        ("https://b.one.com/x", "<p>123", "fr"),
        ("https://new.two.org/x", "<p>123", "de"),
        ("https://unheard.fr/x", "<p>123", "fr"),
        (None, None, "en"),
        ("https://a.one.com/x", "<HTML class=x lang='FR-ca'><p>123", "fr"),
        (
            "https://a.one.com/x",
            f'<html lang="de">{boilerplate}<p>{generate_text(5, 30, "fr")}',
            "fr",
        ),
    ]
    urls, html = zip(*(row[:2] for row in cases + crawled_pages))
    pages_df = extract_page_signals(
        spark.createDataFrame(
            pa.table({"page_id": range(len(urls)), "url": urls, "html": html})
        )
    )
    results = collect_tuples(
        identify_languages(
            pages_df, languages, "host", "declared", id_column="page_id"
        ),
        "page_id",
        "language",
    )
    assert [row[1] for row in results[: len(cases)]] == [
        language for _, _, language in cases
    ]


def test_language_identification_handles_ties_duplicate_rows_and_empty_input(
    spark, languages
):
    tied_df = identify_languages(
        documents(spark, [None]), languages, fusion=FusionConfig(suffix_languages={})
    )
    assert collect_tuples(tied_df, "language", "confidence", "kept") == [
        ("de", 0.25, False)
    ]
    duplicates_df = documents(
        spark, [{"doc_id": None, "text": generate_text(1, 20, "fr")}] * 2
    )
    assert (
        collect_tuples(identify_languages(duplicates_df, languages), "language")
        == [("fr",)] * 2
    )
    empty_df = documents(spark, [])
    untrained_model = fit_language_model(empty_df, empty_df.select("doc_id", "lang"))
    assert identify_languages(empty_df, untrained_model).collect() == []
    assert (
        collect_tuples(
            identify_languages(duplicates_df, untrained_model), "language", "kept"
        )
        == [("und", False)] * 2
    )
