"""Tests for reading, landing, validating and writing CSV files."""

import gzip
import hashlib
import io
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedwarden.contracts import RETAIL
from feedwarden.plans.export import SUMMARY_FILE, prepare_release
from feedwarden.sources.archive import BYTE_ORDER_MARK, land_files
from feedwarden.sources.csv_release import CsvRelease, read_release
from feedwarden.sources.file_tasks import records
from feedwarden.sources.files import HiddenFilesError, NoFilesError
from feedwarden.sources.manifest import file_digests
from feedwarden.sources.tables import create_string_table
from tests.samples import csv_text, line, make_raw_df, collect_tuples, write_file

FIELD_TEXT = st.text(st.sampled_from(" ,\"\t\\#'aé😀"), max_size=6)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    rows=st.lists(st.tuples(FIELD_TEXT, FIELD_TEXT, FIELD_TEXT), min_size=60),
    quote_all=st.booleans(),
)
def test_correctly_quoted_fields_round_trip(spark, tmp_path_factory, rows, quote_all):
    text = csv_text(
        [dict(zip("abc", row)) for row in rows], dict(zip("abc", "ABC")), quote_all
    )
    path = write_file(tmp_path_factory.mktemp("csv") / "drawn.csv", text)
    expected = [
        (row_id, *(field or None for field in row))
        for row_id, row in enumerate(rows, 1)
    ]
    assert (
        collect_tuples(read_release(spark, path, "abc"), "row_id", *"abc") == expected
    )


@pytest.mark.parametrize("split_bytes", ["97", "128m"])
def test_row_ids_follow_file_and_line_order_for_any_split_size(
    spark, tmp_path, configure, monkeypatch, split_bytes
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    monkeypatch.setattr("feedwarden.sources.csv_release.STRETCH_BYTES", 150)
    expected = []
    files = [
        ("B b.csv", "n,Kind", "{n},{name}", "\n"),
        ("a.csv", BYTE_ORDER_MARK + '"Kind","N"', '"{name}",{n}', "\r\n"),
        ("é.csv", "n", "{n}", "\n"),
    ]
    for name, header, row_template, line_end in files:
        lines = [header]
        for n in range(70):
            lines.append("" if n % 7 < 2 else row_template.format(n=n, name=name))
            if lines[-1]:
                expected.append(
                    (
                        len(expected) + 1,
                        name,
                        len(lines),
                        str(n),
                        name if "," in header else None,
                    )
                )
        write_file(tmp_path / name, line_end.join(lines))
    assert collect_tuples(read_release(spark, f"{tmp_path}/*.csv")) == expected


def test_reads_ragged_whitespace_and_repeated_header_lines_as_rows(spark, tmp_path):
    path = write_file(
        tmp_path / "ragged.csv", 'a,Row ID,A\n1\n1,2,3,4\n  \na,Row ID,A\nx\ry,""\n'
    )
    df = read_release(spark, path)
    assert collect_tuples(df, "row_id", "a", "source_row_id") == [
        (1, "1", None),
        (2, "1", "2"),
        (3, "  ", None),
        (4, "a", "Row ID"),
        (5, "x\ry", None),
    ]


@pytest.mark.parametrize("separator", ";|\t")
def test_supports_custom_separators(spark, tmp_path, separator):
    path = write_file(
        tmp_path / "a.csv", 'Net, EUR;"A;B"\n1,5;"x;y"\n;z'.replace(";", separator)
    )
    df = read_release(spark, path, separator=separator)
    assert collect_tuples(df, "net_eur", "a_b") == [
        ("1,5", f"x{separator}y"),
        (None, "z"),
    ]


def test_reads_gzip_files(spark, tmp_path):
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"a\n1\n2\n"))
    assert collect_tuples(read_release(spark, str(tmp_path)), "row_id", "a") == [
        (1, "1"),
        (2, "2"),
    ]


@pytest.mark.parametrize("pattern", ["", "*.csv", "absent/*"])
def test_raises_when_no_files_match_pattern(spark, tmp_path, pattern):
    with pytest.raises(NoFilesError):
        read_release(spark, f"{tmp_path}/{pattern}")


@pytest.mark.parametrize("pattern", ["*/*.csv", "*", ""])
def test_raises_on_hidden_data_files_spark_would_skip(spark, tmp_path, pattern):
    for name in ("a.csv", "_SUCCESS"):
        write_file(tmp_path / "q1" / name, "a\n1\n")
    assert read_release(spark, f"{tmp_path}/{pattern}").count() == 1
    write_file(tmp_path / "q1/_b.csv", "a\n2\n")
    with pytest.raises(HiddenFilesError, match="_b.csv"):
        read_release(spark, f"{tmp_path}/{pattern}")


@pytest.mark.parametrize("multiline", [False, True])
def test_ignores_extra_fields_and_reads_malformed_records_as_nulls(
    spark, tmp_path, multiline
):
    long_value = "é" * 30_000
    lines = [
        "a,b",
        '1,"x,y"' + "," * 21_000,
        f'"{long_value}",2',
        '3,x"y',
        '"4"x,y',
        "5,6" + ',""' * 21_000,
        '7,"open',
    ]
    df = read_release(
        spark, write_file(tmp_path / "a.csv", "\n".join(lines)), multiline=multiline
    )
    expected = [
        ("1", "x,y"),
        (long_value, "2"),
        (None, None),
        (None, None),
        ("5", "6"),
        (None, None),
    ]
    assert [row[1:] for row in collect_tuples(df, "row_id", "a", "b")] == expected


def test_preserves_line_breaks_in_quoted_fields(spark, tmp_path):
    rows = [
        {"a": a, "b": b}
        for a, b in (("x\ny", "\r\n"), ('"\n"', "\n\n1,2\n"), ("x\ry", " z\r\n "))
    ]
    text = BYTE_ORDER_MARK + csv_text(
        rows, {"a": "A\n", "b": "B"}, quote_all=True, line_end="\r\n\n"
    )
    df = read_release(spark, write_file(tmp_path / "a.csv", text), multiline=True)
    assert collect_tuples(df, "row_id", "a", "b") == [
        (row_id, *row.values()) for row_id, row in enumerate(rows, 1)
    ]


def test_mid_field_quote_does_not_start_quoted_field():
    content = b'a"b,c\n"a"b",c\n"a"b,"c\nd"\n"a""\nb"\n"open\nend'
    expected = [b'a"b,c', b'"a"b",c', b'"a"b,"c\nd"', b'"a""\nb"', b'"open\nend']
    assert list(records(io.BytesIO(content), ",", multiline=True)) == expected


def test_reads_headers_without_scanning_whole_file(spark, tmp_path):
    # The file is deliberately truncated, so decompressing all of it would raise an error.
    compressed = gzip.compress(
        b"a,b\n" + b"".join(b"%d,%d\n" % (n, n * n) for n in range(300_000)),
        compresslevel=1,
    )
    (tmp_path / "cut.csv.gz").write_bytes(compressed[:-1000])
    assert collect_tuples(CsvRelease(spark, str(tmp_path)).headers, "header_line") == [
        ("a,b",)
    ]


def test_reads_files_with_spark_only_codec(spark, tmp_path):
    create_string_table(spark, a=["1"]).coalesce(1).write.csv(
        f"{tmp_path}/q1", header=True, compression="deflate"
    )
    assert collect_tuples(read_release(spark, f"{tmp_path}/q1"), "row_id", "a") == [
        (1, "1")
    ]


@pytest.mark.parametrize("tag", ["?", "квартал " * 40], ids=["short", "long"])
def test_landing_preserves_bytes_and_names_and_prevents_path_traversal(
    spark, tmp_path, tag
):
    files = {
        "a.csv": BYTE_ORDER_MARK + "a\r\n1",
        "../../up": "é",
        "_a": "x",
        "a*[b].gz": "y",
        "escaped~%": "z",
        "": "",
    }
    files |= {"я" * 300 + ".csv": "a\n3", "б" * 53 + ".csv": "a\n2"}
    archive_df = create_string_table(
        spark,
        file_name=[*files],
        content=[*files.values()],
        release_tag=[tag] * len(files),
    )
    landing = land_files(
        archive_df.selectExpr("*", "'..' AS feed"), str(tmp_path / "in box")
    )
    expected = [
        (name, hashlib.sha256(text.encode()).hexdigest(), len(text.encode()))
        for name, text in files.items()
    ]
    assert collect_tuples(file_digests(spark, landing.pattern("..", tag))) == sorted(
        expected
    )
    df = read_release(spark, landing.pattern(), "a", folder_as="tag")
    assert collect_tuples(df, "tag", "row_id", "a") == [
        (tag, 1, "1"),
        (tag, 2, "2"),
        (tag, 3, "3"),
    ]
    assert [path.name for path in tmp_path.iterdir()] == ["in box"]


def test_prepare_release_writes_csv_with_normalized_ids(spark, tmp_path):
    export_df = make_raw_df(
        spark,
        [
            line(customer_id="50123.0", description=' "A", b '),
            line(price="2.0", country=""),
        ],
        RETAIL,
    )
    assert (
        prepare_release(
            export_df, RETAIL, f"{tmp_path}/out", decimal_ids=["customer_id"]
        )
        == 2
    )
    assert json.loads((tmp_path / "out" / SUMMARY_FILE).read_text()) == {"rows": 2}
    headers = {path.read_text().splitlines()[0] for path in tmp_path.glob("out/*.csv")}
    assert headers == {
        "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
    }
    assert collect_tuples(
        read_release(spark, f"{tmp_path}/out"),
        "customer_id",
        "description",
        "price",
        "country",
    ) == [
        ("50001", "TEA TIN, SMALL", "2.0", None),
        ("50123", ' "A", b ', "1.25", "Skiplelève"),
    ]
