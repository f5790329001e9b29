"""Format conversations for training, and parse the output back to verify a lossless round trip."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from feedwarden.llm.chat_template import CHATML, START, ChatTemplate
from feedwarden.operators.skew import join_lookup
from feedwarden.sources.workspace import stage

PARTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "span": pa.int64(),
        "part": pa.int64(),
        "segments": pa.list_(pa.struct({"text": pa.string(), "loss": pa.bool_()})),
        "order_faults": pa.int64(),
    }
)
DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "order_faults": pa.int64(),
    }
)


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = CHATML, span_turns: int = 256
) -> DataFrame:
    """Apply the template's state machine to `(conv_id, turn, role, text)` rows, producing `segments` with loss flags.

    A typical conversation produces one row. A long one is partitioned across tasks in spans of `span_turns` turn
    numbers and flagged `in_spans`. Its rows are ordered by `span` and `part`, and each holds at most `span_turns` turns.
    `order_faults` counts out-of-order turns and an invalid ending; these turns are still formatted.

    Turns are sorted by `turn` (nulls last), then by role and text; duplicate rows are kept as separate turns. A null
    role or text is treated as empty, and all rows with a null `conv_id` form one conversation. Other columns are ignored.
    """
    span = F.coalesce(F.expr(f"turn div {span_turns:d}"), F.lit(2**63 - 1))
    turns_df = turns_df.select(
        F.struct(
            F.col("conv_id").cast("long").alias("conv_id"), span.alias("span")
        ).alias("place"),
        "turn",
        *(
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    boundaries_df = stage(_get_span_boundaries(turns_df, span_turns), "chat-seams")
    long_df = join_lookup(turns_df, boundaries_df, ["place"], "inner", ["turn"])
    short_df = join_lookup(turns_df, boundaries_df, ["place"], "anti", ["turn"])
    short_df = short_df.withColumns(
        {"role_before": F.lit(None).cast("string"), "is_last": F.lit(True)}
    )

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = groupby(_rows(batches), itemgetter("place"))
        return _to_record_batches(
            (
                part
                for _, rows in spans
                for part in _format_span(rows, template, span_turns)
            ),
            PARTS_SCHEMA,
        )

    def format_turns(df: DataFrame, in_spans: bool) -> DataFrame:
        sorted_df = df.repartition("place").sortWithinPartitions(
            "place.conv_id", "place.span", F.asc_nulls_last("turn"), "role", "text"
        )
        return sorted_df.mapInArrow(
            format_partition, from_arrow_schema(PARTS_SCHEMA)
        ).withColumn("in_spans", F.lit(in_spans))

    return format_turns(short_df, False).union(format_turns(long_df, True))


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Parse formatted conversations and compute checksums and counts for reconciling each with its source.

    `turns_sha256` hashes the role and text of every turn, each followed by a line feed. `loss_chars` and `loss_sha256`
    cover the unescaped text of the loss segments. Hashing is order-dependent, so the parts of a conversation stream
    sequentially through one task. Only multi-part conversations are shuffled for this.
    """

    def compute_partition_digests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_rows(batches), itemgetter("conv_id"))
        return _to_record_batches(
            (
                _compute_digest(conv_id, parts, template)
                for conv_id, parts in conversations
            ),
            DIGESTS_SCHEMA,
        )

    multipart_df = (
        formatted_df.where("in_spans")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "span", "part")
    )
    return (
        formatted_df.where("NOT in_spans")
        .union(multipart_df)
        .mapInArrow(compute_partition_digests, from_arrow_schema(DIGESTS_SCHEMA))
    )


def _get_span_boundaries(turns_df: DataFrame, span_turns: int) -> DataFrame:
    """Return the preceding role and an `is_last` flag for each span of a long conversation, without reading `text`."""
    last_turn = F.max(F.struct(F.isnull("turn"), "turn", "role"))
    spans_df = turns_df.groupBy("place").agg(
        last_turn["role"].alias("last_role"), F.count("*").alias("turns")
    )
    conversation_window = Window.partitionBy("place.conv_id").orderBy("place.span")
    boundaries_df = spans_df.select(
        "place",
        "turns",
        F.lag("last_role").over(conversation_window).alias("role_before"),
        F.lead("last_role").over(conversation_window).isNull().alias("is_last"),
    )
    return boundaries_df.where(
        f"role_before IS NOT NULL OR NOT is_last OR turns > {span_turns:d}"
    ).drop("turns")


def _format_span(
    turns: Iterator[dict], template: ChatTemplate, turns_per_part: int
) -> Iterator[dict]:
    parts = batched(turns, turns_per_part)
    current_part, part_index = next(parts), 0
    span_key, previous_role, is_last = itemgetter("place", "role_before", "is_last")(
        current_part[0]
    )
    state = START if previous_role is None else template.step(START, previous_role)[0]
    while current_part:
        segments, order_faults = [], 0
        for turn in current_part:
            state, is_allowed = template.step(state, turn["role"])
            segments += template.segments(state, turn["text"])
            order_faults += not is_allowed
        current_part = next(parts, None)
        order_faults += is_last and not current_part and not template.may_end(state)
        yield span_key | {
            "part": part_index,
            "segments": segments,
            "order_faults": order_faults,
        }
        part_index += 1


def _compute_digest(
    conv_id: int | None, parts: Iterator[dict], template: ChatTemplate
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(
        ("n_turns", "loss_chars", "formatted_chars", "order_faults"), 0
    )
    for part in parts:
        formatted_text = "".join(segment["text"] for segment in part["segments"])
        for role, text in template.parse(formatted_text):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        loss_text = "".join(
            template.unescape(segment["text"])
            for segment in part["segments"]
            if segment["loss"]
        )
        loss_hash.update(loss_text.encode())
        counts["loss_chars"] += len(loss_text)
        counts["formatted_chars"] += len(formatted_text)
        counts["order_faults"] += part["order_faults"]
    return counts | {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch_rows in batched(rows, 256):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)
