"""Tests for token counting and sequence packing against reference tokenizers and naive best-fit packing."""

import math
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedwarden.llm.encoders import load_encoder
from feedwarden.llm.hash_table import ABSENT, HashTable
from feedwarden.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    chunk_documents,
    pack_chunks,
)
from feedwarden.llm.token_counts import count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.samples import collect_tuples

VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json")
FRAGMENTS = [
    *" \n\r\t\x0b\x1c\x85\xa0\u2003\u3000▁aZ1.;{é漢😀'",
    " ",
    "  ",
    "the",
    "'s",
    "<|endoftext|>",
    "<s>",
    "à",
]


def load_reference_encoder(file):
    path = str(Path(os.environ["TOKENIZER_DIR"], file))
    if file.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("file", VOCABULARIES)
def test_concatenated_pretoken_ids_match_full_text_encoding(file, monkeypatch):
    monkeypatch.setattr("feedwarden.llm.encoders.CACHE_ENTRIES", 500)
    encoder = load_encoder(file)
    reference_encode = load_reference_encoder(file)
    rng = random.Random(5)
    for _ in range(20):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(200)
        ]
        pretokens = encoder.cut(pa.array(texts))
        token_ids, offsets = encoder.cached_ids(pretokens.distinct)
        for text, codes in zip(
            texts, np.split(pretokens.codes, pretokens.bounds[1:-1])
        ):
            assert [
                token_id
                for code in codes
                for token_id in token_ids[offsets[code] : offsets[code + 1]]
            ] == reference_encode(text), repr(text)


@pytest.mark.parametrize("file", VOCABULARIES[:2])
def test_standard_encoders_pretokenize_into_words(file):
    assert len(load_encoder(file).cut(pa.array(["a b  b\nb"])).codes) == 4


def test_hash_table_lookup_handles_collisions():
    hashes = np.arange(40, dtype=np.uint64) << 32 | 127
    table = HashTable(30, np.int8)
    table.insert(hashes[:30], np.arange(30))
    assert table.lookup(hashes).tolist() == [*range(30), *[ABSENT] * 10]


@pytest.mark.parametrize(
    "file, entries",
    [(VOCABULARIES[0], 250_000), (VOCABULARIES[0], 0), (VOCABULARIES[1], 50)],
)
def test_token_counts_match_reference_across_cache_tiers(spark, file, entries):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 50) for seed in range(20)),
        generate_text(0, 100_000),
    ]
    reference_encode = load_reference_encoder(file)
    rows = [*texts, {"doc_id": 4, "text": texts[4]}, {"doc_id": None, "text": "no id"}]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows)), load_encoder(file), entries
    )
    assert counts_df.count() == len(rows)
    assert all(
        row.n_tokens == len(reference_encode(row.text or ""))
        for row in counts_df.collect()
    )


def test_count_tokens_does_not_shuffle(spark, usual_folder, capsys):
    count_tokens(
        spark.read.parquet(f"{usual_folder}/documents.parquet"),
        load_encoder(VOCABULARIES[0]),
    ).explain()
    assert "Exchange" not in capsys.readouterr().out


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.sampled_from([1, 7, 16, 31]).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_best_fit_selects_fullest_bin_with_enough_space(case):
    capacity, lengths = case
    bin_usage = defaultdict(int)
    for length, bin_id, offset in zip(
        lengths, *pack_best_fit(lengths, capacity), strict=True
    ):
        assert offset == max(
            (used for used in bin_usage.values() if used + length <= capacity),
            default=0,
        )
        assert offset == bin_usage[bin_id]
        bin_usage[bin_id] += length


@pytest.mark.parametrize("shard_pieces", [150, 32_768])
def test_documents_round_trip_through_packed_sequences(
    spark, small_batches, shard_pieces
):
    capacity = 64
    reference_encode = load_reference_encoder("byte_bpe_50k.json")
    boundary_texts = [" the" * num_tokens for num_tokens in (62, 63, 64, 127, 128)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *(generate_text(seed, seed % 40) for seed in range(400)),
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    packed_df = pack_chunks(
        chunk_documents(docs_df, load_encoder("byte_bpe_50k.json"), capacity, 0),
        capacity,
        shard_pieces,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    tokens_by_doc = defaultdict(list)
    for row in packed_df.orderBy("doc_id", "piece").collect():
        sequence = sequences[row.sequence_id]
        assert (row.doc_id, row.offset) in zip(sequence.doc_ids, sequence.offsets)
        assert row.start == len(tokens_by_doc[row.doc_id]) and (
            row.piece == 0 or row.length == capacity
        )
        tokens_by_doc[row.doc_id] += np.frombuffer(sequence.ids, "<u4")[
            row.offset : row.offset + row.length
        ].tolist()
    assert list(tokens_by_doc.values()) == [
        [*reference_encode(text or ""), 0] for text in texts
    ]
    total_tokens = sum(map(len, tokens_by_doc.values()))
    lengths = [len(row.ids) // 4 for row in sequences.values()]
    assert sum(lengths) == total_tokens and max(lengths) <= capacity
    assert len(sequences) <= 1.05 * math.ceil(total_tokens / capacity)


def test_packing_breaks_ties_deterministically_and_keeps_duplicate_and_null_ids(spark):
    rows = [
        *["same length"] * 30,
        {"doc_id": 1, "text": "same length"},
        {"doc_id": None, "text": None},
    ]

    def collect_packed(rows, num_partitions):
        docs_df = documents(spark, rows, num_partitions)
        return collect_tuples(
            pack_chunks(
                chunk_documents(docs_df, load_encoder("byte_bpe_50k.json"), 8, 0), 8, 10
            )
        )

    assert (
        collect_packed(rows, 1) == collect_packed(rows, 5)
        and len(collect_packed(rows, 2)) == 32
    )
    assert (
        collect_packed([], 1)
        == count_tokens(documents(spark, []), load_encoder(VOCABULARIES[0])).collect()
        == []
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_many_null_doc_ids_do_not_skew_shards(spark, request, broadcasts):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    chunks_df = spark.range(6000).selectExpr(
        "if(id < 2000, NULL, id) AS doc_id",
        "0 AS piece",
        "if(id < 2000, 6L, 1L) AS length",
        "id AS _metadata",
    )
    packed_rows = pack_chunks(chunks_df, capacity=8, shard_pieces=300).collect()
    assert sorted(row["_metadata"] for row in packed_rows) == list(range(6000))
    assert max(Counter(row.sequence_id % 20 for row in packed_rows).values()) <= 600
    assert len({row.sequence_id for row in packed_rows}) <= 1.1 * 2000
