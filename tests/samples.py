"""Helpers for building small raw releases in tests. All names, streets and banks are fictional."""

from __future__ import annotations

import csv
import io
from pathlib import Path

import pyarrow as pa

from feedwarden.contracts import LOANS, RETAIL, Contract
from feedwarden.operators.conform import conform

VALID_ROWS = {
    LOANS: {
        "as_of_date": "2026-06-30",
        "program": " G1",
        "lender_id": "77",
        "borrower_name": "Quillfeather Bakery",
        "borrower_street": "9 Madeup Crescent",
        "borrower_city": "Nowhere, Upper",
        "borrower_state": "VT",
        "borrower_zip": "05401",
        "bank_name": 'The "Pretend" Bank',
        "bank_state": "NY",
        "bank_zip": "10001",
        "gross_approval": "80000.0",
        "sba_guaranteed": "400.0",
        "approval_date": "2018-05-09",
        "approval_fy": "2018",
        "first_disbursement_date": "2018-06-01",
        "processing_method": "Fast Lane",
        "interest_rate": "7.25",
        "fixed_or_variable": "V",
        "term_months": "84.0",
        "naics_code": "311811",
        "project_county": "CHITTENDEN",
        "project_state": "VT",
        "business_type": "PARTNERSHIP",
        "loan_status": "EXEMPT",
        "charge_off_amount": "0.0",
        "revolver": "N",
        "jobs_supported": "3.0",
        "collateral": "Y",
    },
    RETAIL: {
        "invoice": "100200",
        "stock_code": "40417",
        "description": "TEA TIN, SMALL",
        "quantity": "4",
        "invoice_ts": "2024-12-03 09:15:00",
        "price": "1.25",
        "customer_id": "50001",
        "country": "Skiplelève",
    },
}


def loan(**changes: str | None) -> dict:
    """Return the raw values of a valid loan, keyed by conformed column name, with `changes` applied."""
    return VALID_ROWS[LOANS] | changes


def line(**changes: str | None) -> dict:
    return VALID_ROWS[RETAIL] | changes


def make_raw_table(rows: list[dict], contract: Contract = LOANS) -> pa.Table:
    """Build an Arrow table with source column names. `row_id` defaults to the row's 1-based position."""
    columns = {
        "row_id": pa.array(
            [row.get("row_id", position) for position, row in enumerate(rows, 1)],
            pa.int64(),
        )
    }
    if any("release_no" in row for row in rows):
        columns["release_no"] = pa.array(
            [row["release_no"] for row in rows], pa.int32()
        )
    string_columns = {
        field.header: pa.array([row.get(field.name) for row in rows], pa.string())
        for field in contract.fields
    }
    return pa.table(columns | string_columns)


def make_raw_df(spark, rows: list[dict], contract: Contract = LOANS):
    return spark.createDataFrame(make_raw_table(rows, contract))


def typed(spark, rows: list[dict], contract: Contract = LOANS):
    raw_df = make_raw_df(spark, rows, contract)
    return conform(
        raw_df,
        contract,
        keep=[name for name in ("row_id", "release_no") if name in raw_df.columns],
    )


def csv_text(
    rows: list[dict],
    headers: dict[str, str],
    quote_all: bool = False,
    line_end: str = "\n",
) -> str:
    """Serialize rows to CSV. `headers` maps conformed column names to CSV headers, in file order."""
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL,
        lineterminator=line_end,
    )
    writer.writerows(
        [headers.values(), *([row.get(name) for name in headers] for row in rows)]
    )
    return buffer.getvalue()


def source_headers(contract: Contract, exclude: tuple[str, ...] = ()) -> dict[str, str]:
    return {
        field.name: field.source
        for field in contract.fields
        if field.name not in exclude
    }


def write_file(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode("utf-8"))
    return str(path)


def collect_tuples(df, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples sorted with nulls last, selecting only `columns` if given."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
