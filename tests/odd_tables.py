"""Generate a small test dataset of edge cases and data quality problems.

The rows are synthetic and deliberately corrupted. Values are drawn from small pools to force frequent collisions
on keys, loose keys and lenders, and a third of all rows are duplicates of a single record.
"""

from __future__ import annotations

import hashlib
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from feedwarden.contracts import LOANS, RETAIL, Contract
from tests.samples import VALID_ROWS, csv_text, make_raw_table, source_headers

TYPICAL_VALUES = {
    "lender_id": ["77", "77", "77", "8", " 8 "],
    "approval_date": ["2018-05-09", "5/9/2018", "2017-10-01", "2018-9-30"],
    "gross_approval": ["80000", "8e4", "12500000.0", "900.5"],
    "sba_guaranteed": ["400", "400.0", "450", "500"],
    "borrower_zip": ["05401", "5401", "05401-1234", "99950"],
    "project_state": ["VT", "VT", "MH", "TX"],
    "jobs_supported": ["3", "0", "-0"],
    "interest_rate": ["7.25", "7.25", "2", "25", None],
    "term_months": ["84", "84.0", "1", "480", "117"],
    "naics_code": ["311811", "722511"],
    "loan_status": ["EXEMPT", "P I F", "PIF", "COMMIT", "CHGOFF"],
    "paid_in_full_date": [None, "2021-01-31"],
    "bank_name": [
        "Pretend Bank",
        "PRETEND BANK",
        "c/o QUILLFEATHER bakery, 9 madeup crescent",
    ],
    "invoice": ["100200", "100201", "C100200", "c100200", "A100300", "100200-R"],
    "stock_code": ["40417", "post", "gift_10"],
    "quantity": ["4", "4.0", "-1", "0.4"],
    "invoice_ts": ["2024-12-03 09:15:00", "2024-12-3 23:59:59", "2024-12-04"],
    "price": ["1.25", "1.25", "0"],
    "customer_id": ["50001", "50001.0", "50001.00", None],
    "country": ["Skiplelève", "SKIPLELÈVE"],
}
CORRUPT_VALUES = {
    "date": [
        "2019-02-29",
        "13/1/2019",
        "0000-00-00",
        "2019",
        "19-1-1",
        "2019-01-01T00:00:00",
        " 1/2/2019",
        "\t1/2/2019",
        "2019-01-01 25:00:00",
        "1500-03-01",
        "9999-12-31",
        "٢٠١٩-01-01",
    ],
    "number": [
        "1,000",
        "5d",
        "NaN",
        "Infinity",
        "1e999",
        "0x1p3",
        "+.5",
        "5.",
        "-7",
        "1e",
        ".",
        "\t5",
        "５",
    ],
    "integer": ["2018.5", "2019.5", "2147483648", "-2147483648", "1e3", "FY18"],
    "boolean": ["yes", "t", " False ", "0", "TRUE\t"],
    "zip": ["12", "501", "9O21O", "Q9Z 4X7", "１２３４", "😀😀😀😀😀😀"],
    "status": ["p i f", "P  I  F", "PIF\t", "CLOSED"],
    "string": [
        'a "quoted", text',
        "back\\slash",
        "tab\t",
        "ÀÉÎ😀",
        "x" * 3000,
        "null",
        "#1",
        "%_.*",
    ],
}
BLANK_VALUES = [None, "", "   "]


def _row(rng: random.Random, contract: Contract) -> dict:
    if rng.random() < 0.02:
        return {}

    def sample_value(name: str, declared_type: str) -> str | None:
        typical_values = TYPICAL_VALUES.get(name, [VALID_ROWS[contract].get(name)])
        return rng.choice(
            rng.choices(
                [typical_values, CORRUPT_VALUES[declared_type], BLANK_VALUES],
                [94, 3, 3],
            )[0]
        )

    return {
        field.name: sample_value(field.name, field.type) for field in contract.fields
    }


def _generate_releases(
    rng: random.Random, contract: Contract, num_releases: int, num_records: int
) -> list[list[dict]]:
    """Generate successive releases in which records are updated, have their keys revised, drop out and reappear."""
    records = [_row(rng, contract) for _ in range(num_records)]
    hot_key_record = _row(rng, contract)
    mutable_fields = [
        *contract.compare.tracked_fields,
        *contract.revisable_key,
        *contract.key,
    ]
    releases = []
    for _ in range(num_releases):
        for record in rng.sample(records, num_records * 2 // 3):
            name = rng.choice(mutable_fields + ["loan_status"] * 6)
            record[name] = _row(rng, contract).get(name)
        rows = [dict(record) for record in records if rng.random() < 0.9] + [
            dict(hot_key_record) for _ in range(num_records // 2)
        ]
        releases.append(rng.sample(rows, len(rows)))
    return releases


def _assign_random_row_ids(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Return the rows with unique IDs that are non-contiguous, unordered and possibly negative."""
    return [
        row | {"row_id": row_id}
        for row, row_id in zip(rows, rng.sample(range(-50, 10 * len(rows)), len(rows)))
    ]


def _files(rng: random.Random) -> list[tuple[str, str, str, str]]:
    (q1, q2), (y2024, y2025) = _generate_releases(
        rng, LOANS, 2, 60
    ), _generate_releases(rng, RETAIL, 2, 40)
    loan_headers = source_headers(LOANS)
    retail_headers = source_headers(RETAIL)
    shuffled_headers = {
        name: f" {loan_headers[name].upper()}*"
        for name in rng.sample(list(loan_headers), len(loan_headers))
    }
    extended_headers = loan_headers | {
        "extra": 'Desk "#", north',
        "again": "Gross-Approval",
        "twice": "GROSSAPPROVAL",
        "none": "",
    }
    ragged_csv = (
        csv_text(q2[:20], loan_headers)
        + "\n   \n2026-06-30,G1\n"
        + csv_text(q2[20:22], loan_headers).replace("\n", ",x,\n")
    )
    return [
        ("b.csv", "loans", "2026q1", csv_text(q1[:50], extended_headers)),
        (
            "_a b+%41.csv",
            "loans",
            "2026q1",
            "\ufeff"
            + csv_text(q1[50:], shuffled_headers, quote_all=True, line_end="\r\n"),
        ),
        ("ragged.csv", "loans", "2026q2", ragged_csv + csv_text([], loan_headers)),
        (
            "../é[*].gz",
            "loans",
            "2026q2",
            csv_text(q2[22:60], shuffled_headers, line_end="\r\n\r\n").rstrip(),
        ),
        (
            "Z.csv",
            "loans",
            "2026q2",
            csv_text(q2[60:], source_headers(LOANS, ("program", "revolver"))),
        ),
        ("empty.csv", "loans", "2026q2", ""),
        ("headless.csv", "loans", "2026q2", "\n1,2\n3"),
        (
            "short.csv",
            "loans",
            "late/2026 {q2}",
            csv_text(q2[:3], source_headers(LOANS, ("program", "approval_fy"))),
        ),
        (".nothing", "loans", "", ""),
        ("r1.csv", "retail", "2024", csv_text(y2024, retail_headers)),
        (
            "r2.csv",
            "retail",
            "2025",
            "\ufeff"
            + csv_text(y2025, dict(sorted(retail_headers.items())), quote_all=True),
        ),
        ("r3.csv", "retail", "2025a", csv_text([], retail_headers).rstrip()),
        ("other.txt", "Loans", "2026q2", 'Ä,"b,c"\n1\n1,2\n"1,""2",3,\n'),
    ]


def tables() -> dict[str, pa.Table]:
    rng = random.Random(7)
    tables_by_name = {}
    for feed, contract in (("loans", LOANS), ("retail", RETAIL)):
        for side, rows in zip(
            ("previous", "current"), _generate_releases(rng, contract, 2, 260)
        ):
            tables_by_name[f"{feed}_{side}"] = make_raw_table(
                _assign_random_row_ids(rng, rows), contract
            )
    previous = tables_by_name["loans_previous"]
    tables_by_name["loans_previous"] = previous.append_column(
        "subprogram", pa.nulls(len(previous), pa.string())
    )

    releases = zip((-1, 2, 3, 7, 8, 20), _generate_releases(rng, LOANS, 6, 70))
    history = [
        row | {"release_no": release_no}
        for release_no, rows in releases
        for row in rows
    ]
    tables_by_name["loan_history"] = make_raw_table(
        _assign_random_row_ids(rng, history)
    )

    files = [
        dict(zip(("file_name", "feed", "release_tag", "content"), file))
        for file in _files(rng)
    ]
    landed_files = [
        file
        | {"landed_at": datetime(2026, 7, 1) + timedelta(hours=rng.randrange(9000))}
        for file in files
    ]
    tables_by_name["feed_files"] = pa.Table.from_pylist(landed_files)
    manifest_rows = [
        file | {"sha256": hashlib.sha256(file["content"].encode()).hexdigest()}
        for file in files[1:]
    ]
    manifest_rows[0]["sha256"] = manifest_rows[0]["sha256"].upper()
    manifest_rows.append(
        {
            "file_name": "lost.csv",
            "feed": "retail",
            "release_tag": "2026",
            "sha256": "0" * 64,
        }
    )
    tables_by_name["feed_manifest"] = pa.Table.from_pylist(manifest_rows).drop_columns(
        "content"
    )

    row_ids = [
        tables_by_name[f"loans_{side}"]["row_id"].to_pylist() + [10**9]
        for side in ("previous", "current")
    ]
    tables_by_name["match_reviews"] = pa.table(
        {
            "review_id": range(80),
            "previous_row_id": rng.choices(row_ids[0][-12:], k=80),
            "current_row_id": rng.choices(row_ids[1][-12:], k=80),
            "same_loan": rng.choices([True, False, None], k=80),
            "held_out": rng.choices([True, False], k=80),
        }
    )

    numeric_values = [0.0, -0.0, 0.05, 0.095, 0.1, -1.0, float("nan"), None]
    tables_by_name["lineitem"] = pa.table(
        {
            "l_orderkey": rng.choices([*range(60), 2**40], k=200),
            "l_linenumber": pa.array(rng.choices([1, 2, 3, None], k=200), pa.int32()),
            **{
                name: rng.choices(numeric_values, k=200)
                for name in ("l_quantity", "l_extendedprice", "l_discount", "l_tax")
            },
            "l_returnflag": rng.choices(["R", " R", "A", None], k=200),
            "l_linestatus": rng.choices(["O", "F", None], k=200),
            "l_shipdate": rng.choices([datetime(1998, 1, 1)] * 5 + [None], k=200),
        }
    )
    tables_by_name["customer"] = pa.table(
        {"c_custkey": range(12), "c_acctbal": rng.choices(numeric_values, k=12)}
    )
    orders = {
        "o_custkey": rng.choices([*range(14), None], k=50),
        "o_totalprice": rng.choices(numeric_values, k=50),
    }
    tables_by_name["orders"] = pa.table({"o_orderkey": range(50), **orders})

    transactions = [
        {
            "quantity": str(rng.randint(-9, 3)),
            "invoice_ts": f"2024-12-{rng.randint(0, 12)}",
        }
        for _ in range(900)
    ]
    tables_by_name["retail_ledger"] = make_raw_table(
        _assign_random_row_ids(rng, [_row(rng, RETAIL) | txn for txn in transactions]),
        RETAIL,
    )
    return tables_by_name


def write(output_dir: Path, empty: bool = False) -> str:
    for name, table in tables().items():
        pq.write_table(
            table.slice(0, 0) if empty else table, output_dir / f"{name}.parquet"
        )
    return str(output_dir)
