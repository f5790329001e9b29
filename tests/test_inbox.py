"""Tests for messy inbox files and contract drafting, checked against a reference CSV parser and SQL."""

from collections import defaultdict

import pyarrow.parquet as pq

from feedwarden.contracts import LOANS
from feedwarden.functions.csv_text import clean_name
from feedwarden.queries import comparison, contracts, files, releases, sql_parts
from tests.compare import assert_matches_sql, run_sql
from tests.samples import make_raw_table, collect_tuples


def parse_records(content):
    """Yield the fields of each CSV record, or None for a malformed record and [] for an empty one."""
    text = content.removeprefix("\ufeff")
    fields = [""]
    state = "start"
    is_malformed = False
    is_empty = True
    for index, character in enumerate(text):
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += character.strip('"')
        elif character == "\n":
            yield None if is_malformed else [] if is_empty else fields
            fields = [""]
            state = "start"
            is_malformed = False
            is_empty = True
        elif text[index : index + 2] != "\r\n":
            is_empty = False
            if character == ",":
                fields, state = [*fields, ""], "start"
            elif character == '"' and state != "plain":
                fields[-1], state = fields[-1] + '"' * (state == "closed"), "quoted"
            else:
                is_malformed |= character == '"' or state == "closed"
                fields[-1], state = fields[-1] + character, "plain"
    yield None if is_malformed or state == "quoted" else [] if is_empty else fields


def inbox(folder):
    return sorted(
        pq.read_table(f"{folder}/inbox_files.parquet").to_pylist(),
        key=lambda file: file["file_name"],
    )


def test_multiline_release_yields_one_validated_row_per_record(
    spark, usual_folder, tmp_path
):
    rows = []
    for file in inbox(usual_folder):
        if (file["feed"], file["release_tag"]) == ("loans", "2026h1"):
            header, *records = parse_records(file["content"])
            for record in (record for record in records if record != []):
                values = dict(
                    reversed(list(zip(map(clean_name, header or []), record or [])))
                )
                rows.append(
                    {field.name: values.get(field.header) for field in LOANS.fields}
                )
    pq.write_table(make_raw_table(rows), tmp_path / "records.parquet")
    actual_df = releases.validate_multiline_release(spark, usual_folder)
    assert any("\n" in (row["bank_street"] or "") for row in rows)
    assert_matches_sql(
        actual_df,
        f"SELECT {', '.join(actual_df.columns)} FROM {sql_parts.checked(LOANS, 'records')}",
        tmp_path,
    )


def test_flags_later_duplicate_files_as_redelivered(spark, usual_folder):
    files_by_content, expected = defaultdict(list), []
    for file in sorted(inbox(usual_folder), key=lambda file: file["landed_at"]):
        earlier_copies = files_by_content[
            file["content"].removeprefix("\ufeff").replace("\r\n", "\n").rstrip("\n")
        ]
        name = file["file_name"]
        delivery = (file["feed"], file["release_tag"])
        if earlier_copies and (
            row_count := sum(
                record != [] for record in list(parse_records(file["content"]))[1:]
            )
        ):
            same_bytes = earlier_copies[0]["content"] == file["content"]
            same_delivery = delivery in [
                (other["feed"], other["release_tag"]) for other in earlier_copies
            ]
            expected.append(
                (
                    name,
                    *delivery,
                    earlier_copies[0]["file_name"],
                    same_bytes,
                    same_delivery,
                    row_count,
                )
            )
        earlier_copies.append(file)
    assert expected and collect_tuples(
        files.redelivered_files(spark, usual_folder)
    ) == sorted(expected)


def test_inferred_key_match_count_is_comparable_to_contract_key(spark, usual_folder):
    key_columns = (
        contracts.draft_contract(spark, usual_folder)
        .filter("in_key AND required")
        .collect()
    )
    key_sql = ", ".join(
        sql_parts.parse_column(row.source_name, row.proposed_type, LOANS)
        for row in key_columns
    )
    unique_key_queries = (
        f"SELECT {key_sql} FROM loans_{side} GROUP BY ALL HAVING count(*) = 1"
        for side in ("previous", "current")
    )
    _, [(match_count,)] = run_sql(
        f"SELECT count(*) FROM ({' INTERSECT '.join(unique_key_queries)})", usual_folder
    )
    baseline_count = (
        comparison.matching_summary(spark, usual_folder)
        .filter("feed = 'loans'")
        .first()
        .matched
    )
    assert 1 <= len(key_columns) <= 7 and match_count >= 0.95 * baseline_count
