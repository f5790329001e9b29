"""Small synthetic corpora for tests, including deliberate edge cases."""

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "en": "th ing wh ea ly ed sh ou and the".split(),
    "de": "sch ung keit ei ü pf ver ach der ö".split(),
    "fr": "eau é oi ment aux è que ier les ç".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "  two  words \n",
    "\nfirst\n\n\nthird \n last\r\n",
    "no\u00a0break\u2003 spaces\u0085 \u3000\nand\x1f \x1c\n separators\u2028 here",
    "É é İ ß 漢字 😀😀 é \x00 \ufeff �",
    "it's  we'll\t'd 12345 3.14 <s> </s> <unk> <|endoftext|> a<|endoftext|>b  <|endoftext|>\n",
    "▁ a▁b ▁▁ c▁ \n▁",
    "# * $ % & | < > #*$",
    "x" * 20_000,
]

# Output and intermediate column names used by the operators, for testing name collisions with input columns.
CONFLICTING_COLUMNS = (
    "score kept language confidence n_words failed_rules n_tokens component_id n_links member label group size copies "
    "target taken row host own votes lot origin piece length offset sequence_id ids place span fingerprint text_hash"
).split()


def generate_text(seed, num_words, language="en"):
    rng = random.Random(f"{seed} {language}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def edited(text, num_edits, seed):
    """Return the text with `num_edits` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, rows, num_partitions=3):
    """Create a documents DataFrame from texts or dicts. `doc_id` defaults to the zero-based row index."""
    rows = [
        {"doc_id": i} | (row if isinstance(row, dict) else {"text": row})
        for i, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA)
    ).repartition(num_partitions)


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("theirs") for name in CONFLICTING_COLUMNS})


def collect_by_id(df, id_column="doc_id"):
    rows = df.collect()
    assert len({row[id_column] for row in rows}) == len(rows)
    return {row[id_column]: row for row in rows}
