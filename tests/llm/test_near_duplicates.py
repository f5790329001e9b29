"""Tests for near-duplicate text and vector detection against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from feedwarden.llm import similar_vectors
from feedwarden.llm.forest import RandomProjectionForest
from feedwarden.llm.hamming_join import close_pairs, find_shared_buckets
from feedwarden.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from feedwarden.llm.signatures import HammingIndex
from feedwarden.llm.similar_vectors import VectorSearchConfig, find_similar_vectors
from feedwarden.llm.tiles import TILE_KEY_COLUMNS, replicate_to_tiles
from feedwarden.llm.vector_codes import byte_codes, decode_unit_vectors
from feedwarden.sources.workspace import StagingArea
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.samples import collect_tuples


def reference_connected_components(nodes, edges):
    components = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if components[a] != components[b]
    ]:
        for a, b in unmerged_edges:
            components[a] = components[b] = min(components[a], components[b])
    return components


def brute_force_duplicate_groups(texts, threshold_percent):
    def extract_shingles(text):
        words = [word.encode().lower() for word in split_words(text)]
        return {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }

    shingles = list(map(extract_shingles, texts))
    pairs = combinations(range(len(shingles)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= threshold_percent * len(shingles[a] | shingles[b])
    ]
    return [
        (doc_id, len(shingles[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in reference_connected_components(
            range(len(shingles)), edges
        ).items()
    ]


@pytest.fixture(scope="module")
def texts():
    """Return edge cases, exact and near duplicates, a chain of edits, and distinct texts that share a passage."""
    original = generate_text("crowd", 200)
    passage = generate_text("passage", 60)
    chain = [generate_text("chain", 300)]
    for step in range(25):
        chain.append(edited(chain[-1], 3, step))
    rows = [
        *EDGE_CASE_TEXTS * 2,
        *("Two WORDS", "É x", "é x", "a a a a a", "a a a a a a a", "a a a a"),
        *[generate_text("copied", 30)] * 150,
        *(edited(original, 1 + seed % 5, seed) for seed in range(250)),
        original,
        *(
            edited(original, 6, seed // 2) + " twin" * (seed % 2)
            for seed in range(2000, 2010)
        ),
        *(
            " ".join(edited(original, 3, 7).split()[:num_words])
            for num_words in (150, 175)
        ),
        *chain,
        *(f"{passage} {generate_text(seed, 5 + seed % 30)}" for seed in range(80)),
        *(generate_text(seed, 40) for seed in range(50)),
    ]
    return random.Random(1).sample(rows, len(rows))


def test_duplicate_groups_match_brute_force(spark, texts):
    result_df = find_near_duplicates(
        with_conflicting_columns(documents(spark, texts)), SimilarityConfig(percent=85)
    )
    assert collect_tuples(
        result_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == brute_force_duplicate_groups(texts, 85)


def test_splitting_skewed_buckets_and_cells_preserves_results(
    spark, texts, no_broadcasts, monkeypatch
):
    monkeypatch.setattr("feedwarden.llm.hamming_join.SLICE_ROWS", 16)
    monkeypatch.setattr("feedwarden.llm.hamming_join.LOAD_SAMPLING", 2)
    monkeypatch.setattr("feedwarden.llm.near_duplicates.CELL_BYTES", 30_000)
    result_df = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(percent=80, bits=16)
    )
    assert collect_tuples(
        result_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == brute_force_duplicate_groups(texts, 80)


def test_large_loose_cluster_yields_few_candidate_pairs(spark, monkeypatch):
    pair_counts = []

    def close_pairs_spy(*args):
        pairs_df = close_pairs(*args)
        pair_counts.extend(len(row.lefts) for row in pairs_df.collect())
        return pairs_df

    monkeypatch.setattr("feedwarden.llm.near_duplicates.close_pairs", close_pairs_spy)
    original = generate_text("crowd", 200)
    texts = [original, *(edited(original, 1 + seed % 8, seed) for seed in range(8000))]
    result_df = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(percent=85)
    )
    assert 3000 < result_df.filter("component_id = 0").count() < 5000 and sum(
        pair_counts
    ) < len(texts)


def test_jaccard_threshold_is_exact_and_texts_are_not_truncated(spark):
    def make_text(word_prefix, num_shingles):
        return " ".join(f"{word_prefix}{i}" for i in range(num_shingles + 4))

    prefix = generate_text("start", 150_000)
    texts = [
        make_text("a", 100),
        make_text("a", 85),
        make_text("b", 100),
        make_text("b", 84),
    ]
    texts += [
        f"{prefix} {generate_text(1, 50_000)}",
        f"{prefix} {generate_text(2, 50_000)}",
        f"{prefix} {generate_text(2, 50_001)}",
    ]
    result_df = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(percent=85)
    )
    assert [row[1] for row in collect_tuples(result_df, "doc_id", "component_id")] == [
        0,
        0,
        2,
        3,
        4,
        5,
        5,
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 100)
    ids_and_texts = [
        (7, text),
        (7, text),
        (8, edited(text, 1, 1)),
        (-3, None),
        (4, "one"),
        (4, "other"),
        (None, "x"),
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark, [{"doc_id": doc_id, "text": text} for doc_id, text in ids_and_texts]
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_tuples(deduplicated_df, "doc_id", "row") == [
        (-3, "theirs"),
        (4, "theirs"),
        (7, "theirs"),
    ]
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_hamming_radius_meets_target_miss_rate_at_threshold():
    index = HammingIndex.for_similarity(0.85, symbols=144, bits=8, miss_rate=0.01)
    unions = np.random.default_rng(1).integers(0, 2**64, (20_000, 200), np.uint64)
    left, right = (
        index.sign(sets.ravel(), np.arange(20_001) * 185)
        for sets in (unions[:, 15:], unions[:, :185])
    )
    distances = (left != right).sum(axis=1)
    assert (
        distances.var() == pytest.approx(144 * 0.15 * 0.85, rel=0.05)
        and (distances > index.radius).mean() <= 0.012
    )


def test_hamming_join_returns_each_pair_within_radius_once(
    spark, small_batches, monkeypatch
):
    monkeypatch.setattr("feedwarden.llm.hamming_join.SLICE_ROWS", 8)
    monkeypatch.setattr("feedwarden.llm.hamming_join.LOAD_SAMPLING", 2)
    index = HammingIndex(symbols=30, bits=2, radius=5)
    rng = np.random.default_rng(3)
    signatures = (rng.integers(1, 4, (150, 30)) * (rng.random((150, 30)) < 0.1)).astype(
        np.uint8
    )
    table = pa.table(
        {"member": range(150), "signature": [row.tobytes() for row in signatures]}
    )
    members_df = spark.createDataFrame(table).selectExpr(
        "*", "member AS label", "member % 3 AS cell"
    )
    with StagingArea(spark, "test") as staging:
        pair_batches = close_pairs(
            find_shared_buckets(members_df, index, staging), members_df, index, staging
        ).collect()
    actual_pairs = sorted(
        tuple(sorted(pair))
        for row in pair_batches
        for pair in zip(row.lefts, row.rights)
    )
    assert actual_pairs == [
        (a, b)
        for a, b in combinations(range(150), 2)
        if (signatures[a] != signatures[b]).sum() <= 5
    ]


def test_tile_size_and_replication_are_bounded_for_large_group_of_known_duplicates(
    spark,
):
    members_df = spark.range(3000).selectExpr(
        "0L AS group", "id AS member", "if(id < 10, id, -1) AS label"
    )
    with StagingArea(spark, "test") as staging:
        tile_sizes = [
            row["count"]
            for row in replicate_to_tiles(members_df, 50, staging)
            .groupBy(*TILE_KEY_COLUMNS)
            .count()
            .collect()
        ]
    assert max(tile_sizes) < 100 and sum(tile_sizes) < 4000


def embeddings(spark, vectors, ids=None):
    columns = {
        "vec_id": pa.array(range(len(vectors)) if ids is None else ids, pa.int64()),
        "embedding": pa.array(list(vectors), pa.list_(pa.float64())),
    }
    return with_conflicting_columns(
        spark.createDataFrame(pa.table(columns)).repartition(3)
    )


@pytest.mark.parametrize("leaf_rows", [2048, 20])
def test_similar_vectors_match_brute_force(spark, request, small_batches, leaf_rows):
    if leaf_rows == 20:
        request.getfixturevalue("no_broadcasts")
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(3, 24))
    dense_cluster = centres[0] + rng.normal(size=(200, 24)) * rng.choice(
        [0.02, 0.02, 0.4], (200, 1)
    )
    loose_cluster = centres[1] + 0.3 * rng.normal(size=(40, 24))
    vectors = rng.permutation(
        [
            *dense_cluster,
            *dense_cluster[:9],
            *loose_cluster,
            *[centres[2]] * 30,
            *rng.normal(size=(200, 24)),
        ]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    edges = np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.9, 1)).tolist()
    degree = Counter(np.ravel(edges).tolist())
    components = reference_connected_components(range(len(vectors)), edges)
    result_df = find_similar_vectors(
        embeddings(spark, vectors),
        VectorSearchConfig(recall=1 - 1e-6, leaf_rows=leaf_rows),
    )
    assert collect_tuples(result_df) == [
        (vec_id, degree[vec_id], component_id, vec_id == component_id)
        for vec_id, component_id in components.items()
    ]


@pytest.mark.parametrize("length", [1, 2, 64, 1536])
def test_byte_code_quantization_error_is_within_bounds(length):
    rng = np.random.default_rng(length)
    worst_case_vectors = np.where(
        np.arange(length), rng.choice([-0.499, 0.499, 0.501], (50, 1)), 127
    )
    vectors = np.concatenate(
        (
            rng.normal(size=(100, length)),
            rng.standard_cauchy((100, length)),
            worst_case_vectors,
        )
    )
    vectors = np.concatenate((vectors, np.ones((1, length))))
    exact = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    decoded, error_bounds = decode_unit_vectors(byte_codes(pa.array(list(vectors))))
    assert (
        np.abs(decoded @ decoded.T - exact @ exact.T)
        <= error_bounds[:, None] + error_bounds
    ).all()


def test_only_candidate_vectors_are_verified_and_cosine_threshold_is_exact(
    spark, monkeypatch
):
    verified_ids = []
    find_candidates = similar_vectors._suspects

    def find_candidates_spy(*args):
        candidates_df = find_candidates(*args)
        verified_ids.extend(row.member for row in candidates_df.collect())
        return candidates_df

    monkeypatch.setattr(similar_vectors, "_suspects", find_candidates_spy)
    rng = np.random.default_rng(5)
    cosines = [0.9 + 1e-12, 0.9 - 1e-12] * 50
    planes = np.linalg.qr(rng.normal(size=(100, 64, 2))).Q
    neighbours = [
        plane @ [cosine, (1 - cosine**2) ** 0.5]
        for plane, cosine in zip(planes, cosines)
    ]
    vectors = [*planes[:, :, 0], *neighbours, *rng.normal(size=(2000, 64))]
    result_df = find_similar_vectors(
        embeddings(spark, vectors), VectorSearchConfig(recall=1 - 1e-6, leaf_rows=256)
    )
    assert collect_tuples(result_df.filter("NOT kept")) == [
        (100 + kept_id, 1, kept_id, False) for kept_id in range(0, 100, 2)
    ]
    assert sorted(verified_ids) == list(range(200))


def test_invalid_and_zero_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [-np.inf, 1.0],
    ] * 2
    valid_vectors = [
        [1.0, 1.0],
        [1e300, 1e300],
        [1e-300, 1e-300],
        [1.0, 1.0, 0.0],
        [-1.0, -1.0],
        [-1.0, -1.0],
        [1.0, 1.0],
    ]
    result_df = find_similar_vectors(
        embeddings(spark, invalid_vectors + valid_vectors, [*range(19), 18, None])
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (*range(14), 17, 18)]
    assert collect_tuples(result_df) == sorted(
        [*singletons, (14, 2, 14, True), (15, 2, 14, False), (16, 2, 14, False)]
    )
    assert find_similar_vectors(embeddings(spark, [])).collect() == []


@pytest.mark.parametrize("vectors", [10**4, 10**7])
def test_forest_meets_target_recall_at_threshold_regardless_of_size(vectors):
    planes = np.linalg.qr(np.random.default_rng(2).normal(size=(2000, 64, 2))).Q
    forest = RandomProjectionForest.sized_for(
        vectors, 2048, cosine=0.9, recall=0.95, spill=0.05, seed=0
    )
    left, right = (
        set(zip(*forest.leaves(planes @ [cosine, (1 - cosine**2) ** 0.5])))
        for cosine in (1, 0.9)
    )
    assert len({row for row, _ in left & right}) >= 0.935 * 2000
