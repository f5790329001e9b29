"""Test ties, nulls and thresholds on small synthetic releases against hand-computed results."""

import hashlib
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedwarden.contracts import LOANS, RETAIL
from feedwarden.queries import (
    comparison,
    contracts,
    drift,
    files,
    learned,
    linkage,
    profiles,
    releases,
    rules,
    verdicts,
)
from tests.samples import (
    csv_text,
    line,
    loan,
    make_raw_table,
    source_headers,
    collect_tuples,
)

RELEASES = (
    "loans_previous",
    "loans_current",
    "loan_history",
    "retail_previous",
    "retail_current",
    "retail_ledger",
)
FILE_COLUMNS = ("file_name", "feed", "release_tag", "content", "landed_at")


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that writes the given tables and runs a query on them. Omitted releases are empty."""

    def run_query(query, delivered_files=(), **tables):
        for name in RELEASES:
            tables[name] = make_raw_table(
                tables.get(name, []), RETAIL if "retail" in name else LOANS
            )
        file_records = [
            dict(zip(FILE_COLUMNS, (*file, datetime(2026, 7, 1))))
            for file in delivered_files
        ]
        tables |= dict.fromkeys(
            ("feed_files", "inbox_files"), pa.Table.from_pylist(file_records)
        )
        for name, table in tables.items():
            pq.write_table(pa.table(table), tmp_path / f"{name}.parquet")
        return query(spark, str(tmp_path))

    return run_query


def loans(column, *values, **overrides):
    """Build one loan per value of the given column, each with a distinct key."""
    return [
        loan(**{"jobs_supported": str(index), **overrides, column: value})
        for index, value in enumerate(values)
    ]


def rows_for_column(df, column_name):
    return [row[1:] for row in collect_tuples(df.filter(df[0] == column_name))]


def test_category_drift_counts_null_in_distribution_but_not_as_code(ask):
    previous = loans("loan_status", "PIF", "PIF", "CHGOFF", None)
    current = loans("loan_status", "P I F", "COMMIT")
    result_df = ask(
        drift.category_drift, loans_previous=previous, loans_current=current
    )
    assert rows_for_column(result_df, "loan_status") == [(1, 1, 0.5)]


def test_number_drift_uses_lower_median_and_groups_tied_values(ask):
    previous = loans("term_months", "1", "2", "3", "4", None)
    current = loans("term_months", "2", "2.0", "2", "9")
    result_df = ask(drift.number_drift, loans_previous=previous, loans_current=current)
    assert rows_for_column(result_df, "term_months") == [(4, 4, 2.0, 2.0, 0.25)]


def test_pattern_and_format_drift_report_counts_for_both_releases(ask):
    tables = {
        "loans_previous": loans("bank_zip", " 501", "Ab-é9", None),
        "loans_current": loans("bank_zip", "777", "999", "  "),
        "retail_current": [line(invoice_ts="3/14/2025"), line(invoice_ts=" ")],
    }
    assert rows_for_column(ask(drift.value_shape_drift, **tables), "bank_zip") == [
        ("", 1, 1),
        ("999", 1, 2),
        ("Aa-é9", 1, 0),
    ]
    assert collect_tuples(ask(drift.format_drift, **tables)) == [
        ("loans", "bank_zip", "lost_leading_zero", 1, 2),
        ("retail", "invoice_ts", "unparseable", 0, 1),
        ("retail", "invoice_ts", "us_date_format", 0, 1),
    ]


def test_lender_null_shift_requires_thirty_rows_and_over_one_percentage_point(ask):
    def make_loans(*lender_specs):
        return [
            loan(lender_id=lender_id, revolver=flag)
            for lender_id, row_count, null_count in lender_specs
            for flag in ("?" * null_count).zfill(row_count)
        ]

    previous = make_loans(
        ("one point", 100, 6), ("down", 30, 1), ("small", 29, 0), (None, 30, 0)
    )
    current = make_loans(
        ("one point", 100, 7), ("down", 30, 0), ("small", 30, 30), (None, 30, 30)
    )
    result_df = ask(
        drift.null_shifts_by_lender, loans_previous=previous, loans_current=current
    )
    assert collect_tuples(result_df) == [("down", "revolver", 30, 30, 1, 0, "down")]


def test_column_profile_sorts_numerically_and_breaks_mode_ties_by_smallest_value(ask):
    result_df = ask(
        profiles.column_profile,
        loans_current=loans("term_months", "100", "1e2", "9", "9", "20", "x"),
    ).cache()
    assert rows_for_column(result_df, "term_months") == [
        (1, 3, "9.0", "100.0", "9.0", 2)
    ]
    assert rows_for_column(result_df, "franchise_code") == [(6, 0, None, None, None, 0)]


def test_type_inference_requires_99_percent_of_values_to_parse(ask):
    rows = [
        loan(term_months="84.5" if n < 1 else "84.0", bank_zip="x" if n < 2 else "1")
        for n in range(100)
    ]
    by_column = {
        row[0]: row[1:]
        for row in collect_tuples(ask(profiles.draft_column_types, loans_previous=rows))
    }
    assert by_column["terminmonths"] == (100, 0, 0, 99, 100, "integer")
    assert by_column["bankzip"] == (100, 98, 0, 98, 98, "string")
    assert by_column["franchisecode"] == (0, 0, 0, 0, 0, "string")


def test_lender_attribute_conflicts_are_case_sensitive_but_ignore_spaces_and_leading_zeros(
    ask,
):
    rows = [
        loan(bank_city=city, bank_zip=zip_code)
        for city, zip_code in (("b", "501"), ("B", "00501"), (None, " 501"))
    ]
    result_df = ask(
        profiles.lender_attribute_conflicts,
        loans_current=rows + loans("bank_city", "x", "y", lender_id=""),
    )
    assert collect_tuples(result_df) == [("77", "bank_city", 2, "B", 1, 1)]


def test_range_limits_require_at_least_ten_error_free_values(ask):
    previous = loans("term_months", *map(str, range(1, 201))) + loans(
        "term_months", *["999"] * 9, loan_status=""
    )
    previous += loans(
        "term_months", *"123456789", approval_date="2019-01-01", approval_fy="2019"
    )
    current = loans("term_months", "1", "2", "198", "199", "200", None)
    result_df = ask(
        learned.learn_range_limits, loans_previous=previous, loans_current=current
    )
    assert rows_for_column(result_df, "term_months") == [
        (2018, 200, 2.0, 198.0, 5, 1, 2)
    ]


def test_scorecard_counts_keys_across_lenders_and_breaks_ties_lexicographically(ask):
    previous = [loan(loan_status="PIF")]
    current = [loan(business_type="TRUST"), loan(borrower_zip="12", term_months="7")]
    current += [loan(jobs_supported="-1", lender_id=lender) for lender in (None, "8")]
    assert collect_tuples(
        ask(verdicts.lender_scorecard, loans_previous=previous, loans_current=current)
    ) == [
        ("", 1, 1, 0, 1.0, "U1", 0, 0),
        ("77", 2, 0, 2, 1.0, "V10", 1, 1),
        ("8", 1, 1, 0, 1.0, "U1", 0, 0),
    ]


def test_rollup_distinguishes_null_state_from_subtotal(ask):
    current = [
        loan(business_type=""),
        loan(project_state=""),
        loan(project_state="", gross_approval=""),
    ]
    assert collect_tuples(ask(verdicts.quality_rollup, loans_current=current)) == [
        ("state", "VT", None, 1, 0, 1, 0.0),
        ("state", None, None, 2, 2, 0, 80000.0),
        ("state_year", "VT", 2018, 1, 0, 1, 0.0),
        ("state_year", None, 2018, 2, 2, 0, 80000.0),
        ("total", None, None, 3, 2, 1, 80000.0),
        ("year", None, 2018, 3, 2, 1, 80000.0),
    ]


def test_invoice_uses_worst_line_verdict_and_ignores_nulls_in_conflicts(ask):
    lines = [
        line(),
        line(
            price="-1", customer_id="7", country=None, invoice_ts="2024-12-03 23:00:00"
        ),
    ]
    lines += [
        line(invoice="c100200"),
        line(invoice="100300", quantity="0"),
        line(invoice=None),
    ]
    assert collect_tuples(ask(verdicts.invoice_verdicts, retail_current=lines)) == [
        ("100200", 2, 1, 0, "quarantined", True, "customer_id"),
        ("100300", 1, 1, 0, "quarantined", False, None),
        ("c100200", 1, 0, 1, "flagged", False, None),
    ]


def test_rule_cooccurrence_orders_pairs_lexicographically_and_evaluates_duplicates_per_row(
    ask,
):
    current = [
        loan(business_type="TRUST", borrower_zip="12"),
        loan(borrower_zip="12"),
        loan(business_type="TRUST"),
    ]
    assert collect_tuples(ask(rules.rule_cooccurrence, loans_current=current)) == [
        ("U1", "V10", 1, 2, 2, 1 / 3),
        ("U1", "V3", 2, 2, 2, 1.0),
        ("V10", "V3", 1, 2, 2, 1 / 3),
    ]


def test_rule_trend_new_high_must_exceed_all_earlier_releases(ask):
    types_by_release = {
        1: ("", "INDIVIDUAL"),
        4: ("INDIVIDUAL",),
        5: ("", "INDIVIDUAL"),
        9: ("",),
    }
    history = [
        row
        for release_no, types in types_by_release.items()
        for row in loans("business_type", *types, release_no=release_no)
    ]
    assert collect_tuples(
        ask(rules.rule_trend, loan_history=history)
        .filter("rule_id = 'C5'")
        .drop("rule_id")
    ) == [
        (1, 1, 2, 0.5, None, False),
        (4, 0, 1, 0.0, 0.5, False),
        (5, 1, 2, 0.5, 0.0, False),
        (9, 1, 1, 1.0, 0.5, True),
    ]


def test_corrected_key_field_counts_as_unmatched_not_fixed(ask):
    previous = loans("business_type", "", "", "INDIVIDUAL") + [loan(borrower_zip="12")]
    current = loans("business_type", "", "INDIVIDUAL", "") + [loan(business_type="")]
    actual = collect_tuples(
        ask(rules.rule_regressions, loans_previous=previous, loans_current=current)
    )
    assert len(actual) == 26 and [row for row in actual if any(row[1:])] == [
        ("C5", 1, 1, 1, 0, 1),
        ("V3", 0, 0, 0, 1, 0),
    ]


def test_contract_change_impact_includes_rows_with_unchanged_verdict(ask):
    current = [
        loan(),
        loan(project_state="PW"),
        loan(interest_rate=""),
        loan(interest_rate="", jobs_supported="-1"),
    ]
    assert collect_tuples(ask(rules.contract_change_impact, loans_current=current)) == [
        (2, "quarantined", "passed", "V2", None),
        (3, "passed", "flagged", None, "C6"),
        (4, "quarantined", "quarantined", "V8", "C6,V8"),
    ]


def test_amount_reconciliation_sums_by_outcome(ask):
    previous = [loan(gross_approval=amount) for amount in ("1", "20", "-300")] + [{}]
    current = [loan(gross_approval=amount) for amount in ("1", "20", "20", "4000")]
    assert collect_tuples(
        ask(
            comparison.amount_reconciliation,
            loans_previous=previous,
            loans_current=current,
        )
    ) == [
        ("", 0, 0, 0, 0, 0, 0, 0),
        ("VT", -279, 4041, 1, -280, 4000, 0, 40),
    ]


def test_daily_overlap_ignores_time_and_ambiguous_keys_distinguish_exact_duplicates(
    ask,
):
    previous = [
        line(),
        line(quantity="2"),
        line(invoice_ts="2024-12-01"),
        line(invoice_ts="never"),
    ]
    current = [
        line(invoice_ts="2024-12-03", country="skiplelève"),
        line(quantity="2"),
        line(quantity="2", country=""),
    ]
    tables = {
        "retail_previous": previous,
        "retail_current": current,
        "loans_current": [{}, {"borrower_name": "x"}],
    }
    assert collect_tuples(ask(comparison.retail_overlap_by_day, **tables)) == [
        (date(2024, 12, 1), 1, 0, 0, 1, 0, 0, 0, 0, False),
        (date(2024, 12, 3), 2, 3, 1, 1, 0, 0, 2, 1, True),
    ]
    assert collect_tuples(ask(comparison.ambiguous_keys, **tables)) == [
        ("loans", 1, 2, 2, 1, 0),
        ("retail", 2, 3, 2, 2, 1),
    ]


def test_matching_on_raw_values_can_increase_matches(ask):
    duplicates = [loan(gross_approval="5"), loan(gross_approval="5.0")]
    previous = [loan(borrower_zip="5401", interest_rate=None), *duplicates]
    current = [loan(interest_rate=""), *duplicates]
    result_df = ask(
        linkage.normalization_match_gain, loans_previous=previous, loans_current=current
    )
    assert collect_tuples(result_df.filter("lost <> 0")) == [
        ("all", 2, -1),
        ("borrower_zip", 0, 1),
        ("gross_approval", 3, -2),
    ]


def test_matching_on_raw_values_requires_identical_text(ask):
    matching_pairs = [
        ("5.0", "5.0"),
        ("5", "5"),
        (None, ""),
        ("n/a", "n/a"),
        ("1.0E7", "1.0E7"),
    ]
    differing_pairs = [
        ("5.0", "5"),
        ("5", "05"),
        ("", "n/a"),
        (None, " "),
        ("-0.0", "0.0"),
        ("1.0E7", "10000000"),
    ]
    previous, current = (
        loans("interest_rate", *raw_values)
        for raw_values in zip(*matching_pairs, *differing_pairs)
    )
    result_df = ask(
        linkage.normalization_match_gain, loans_previous=previous, loans_current=current
    )
    assert collect_tuples(result_df.filter("lost <> 0")) == [
        ("all", 5, 6),
        ("interest_rate", 5, 6),
    ]


DELIVERED_FILES = [
    (
        "a",
        "retail",
        "1",
        '\ufeff"Customer ID",Order,,customer-id,InvoiceDate\r\n,,,,2024-12-9\r\n\r\n"1,""",2\r\n  ',
    ),
    ("b", "retail", "1", "invoicedate,price\n2024-12-10 1:2:3,1,\n2025-02-30,1"),
    ("c", "retail", "2", ""),
    ("d", "other", "1", "x\n1,2\n"),
]


def test_headers_are_normalized_and_only_first_duplicate_is_mapped(ask):
    assert rows_for_column(ask(files.normalize_headers, DELIVERED_FILES), "a") == [
        (1, "Customer ID", "customer_id", "customer_id"),
        (2, "Order", "_order", None),
        (3, "", "", None),
        (4, "customer-id", "customer_id", None),
        (5, "InvoiceDate", "invoicedate", "invoice_ts"),
    ]


def test_column_is_present_if_any_file_has_it(ask):
    result_df = ask(files.check_release_schema, DELIVERED_FILES).filter(
        "release_tag = '1' AND column_name < 'p'"
    )
    assert [row[2:] for row in collect_tuples(result_df)] == [
        ("country", "missing_optional", 0, 2),
        ("customer_id", "present", 1, 1),
        ("description", "missing_optional", 0, 2),
        ("invoice", "missing_required", 0, 2),
        ("invoice_ts", "present", 2, 0),
        ("order", "unexpected", 1, 1),
    ]


def test_ragged_lines_count_as_rows_and_empty_lines_only_affect_line_numbers(ask):
    expected_summary = [
        ("retail", "1", 2, 5, date(2024, 12, 10)),
        ("retail", "2", 1, 0, None),
    ]
    assert (
        collect_tuples(ask(files.release_summary, DELIVERED_FILES)) == expected_summary
    )
    expected_ragged = [("a", 4, 5, 2), ("a", 5, 5, 1), ("b", 2, 2, 3), ("d", 2, 1, 2)]
    assert collect_tuples(ask(files.ragged_lines, DELIVERED_FILES)) == expected_ragged


def test_checksum_comparison_is_case_sensitive(ask):
    checksum_a, _, checksum_c, _ = (
        hashlib.sha256(file[3].encode()).hexdigest() for file in DELIVERED_FILES
    )
    result_df = ask(
        files.verify_manifest,
        DELIVERED_FILES,
        feed_manifest={
            "file_name": [*"acz"],
            "sha256": [checksum_a.upper(), checksum_c, checksum_c],
        },
    )
    assert [
        row[1] for row in collect_tuples(result_df, "file_name", "status")
    ] == "changed unlisted ok unlisted missing".split()


def test_quality_gate_evaluates_each_delivery_independently(spark, ask, tmp_path):
    def make_delivery(tag, rows, exclude=()):
        return tag, "retail", tag, csv_text(rows, source_headers(RETAIL, exclude))

    lines = [
        line(
            stock_code=str(n),
            description="" if n < 50 else "x",
            price=str(998 - n or 1),
        )
        for n in range(1000)
    ]
    delivered_files = [
        make_delivery("at both limits", lines),
        make_delivery("one row fewer", lines[:-2] + lines[-1:]),
        make_delivery("header only", []),
        make_delivery("refused", lines[:1], exclude=("stock_code", "price")),
        (
            "я" * 300,
            "retail",
            "wrecked",
            make_delivery("", [])[3] + "," * 21_000 + '\n"open',
        ),
    ]
    result_df = ask(
        lambda spark, folder: releases.gate_deliveries(
            spark, folder, f"{tmp_path}/out"
        ),
        delivered_files,
    )
    assert [row[1:] for row in collect_tuples(result_df)] == [
        ("at both limits", None, 1000, 1, 50, False, False, 0),
        ("header only", None, 0, 0, 0, False, False, 0),
        ("one row fewer", None, 999, 1, 50, True, True, 2),
        ("refused", "price,stock_code", None, None, None, None, None, 1),
        ("wrecked", None, 2, 2, 0, True, False, 2),
    ]
    version_dir = tmp_path / "out/retail/v000001"
    assert len(list(version_dir.glob("reports/release_name=*"))) == 4 and not list(
        version_dir.glob("*/*refused")
    )
    breach_messages = (
        spark.read.parquet(f"{version_dir}/outcomes")
        .filter("release_tag = 'wrecked'")
        .first()
        .breaches
    )
    assert breach_messages == [
        "100.0000% of the rows are quarantined, and the limit is 0.1000%"
    ]


def test_redelivery_detection_ignores_line_endings_and_treats_earliest_file_as_original(
    ask,
):
    text = 'a,b\n1,"x\ny"\n\nbro"ken\n2,"open\nend'
    delivered_files = [
        ("b", "loans", "1", text, datetime(2026, 1, 1)),
        ("Z", "retail", "1", text, datetime(2026, 1, 1)),
        ("a", "loans", "1", "\ufeff" + text.replace("\n", "\r\n") + "\r\n\n"),
        ("other case", "loans", "1", text.upper()),
        *(
            (name, "loans", "1", content)
            for name, content in zip("hijk", ["a,b\n", "a,b\n", "\n1", "\n1"])
        ),
    ]
    assert collect_tuples(ask(files.redelivered_files, delivered_files)) == [
        ("a", "loans", "1", "Z", False, True, 3),
        ("b", "loans", "1", "Z", True, False, 3),
        ("k", "loans", "1", "j", True, True, 1),
    ]


def test_cancellations_match_sold_units_once_without_carrying_shortfalls_forward(ask):
    def make_ledger_entry(day, units, customer="50001"):
        invoice = "C100200" if units < 0 else "100200"
        return line(
            invoice=invoice,
            invoice_ts=f"2024-12-{day}",
            quantity=str(units),
            customer_id=customer,
        )

    ledger = [
        make_ledger_entry(1, -2),
        make_ledger_entry(2, -3),
        make_ledger_entry(2, -4),
        make_ledger_entry(2, 5, "50001.0"),
        make_ledger_entry(3, 4),
        make_ledger_entry(4, -4),
        make_ledger_entry(5, -1),
    ]
    ledger += [
        make_ledger_entry(1, 9, None),
        make_ledger_entry(2, -(2**31), None),
        make_ledger_entry(1, 9) | {"invoice": "C1"},
        make_ledger_entry(9, -1) | {"invoice": "c1"},
    ]
    result_df = ask(verdicts.unmatched_cancellations, retail_ledger=ledger)
    assert collect_tuples(result_df, "row_id", "unmatched_units", "reason") == [
        (1, 2, "no_sale"),
        (3, 2, "exceeds_sales"),
        (7, 1, "exceeds_sales"),
        (9, 2**31, "untraceable"),
    ]


def test_edited_contract_is_applied_and_invalid_contract_reports_all_errors(ask):
    current = loans(
        "naics_code", "238110", " 44120", "238110.0", "044120", "none", None
    )
    actual = collect_tuples(
        ask(contracts.run_user_contracts, loans_current=current).drop("message")
    )
    assert {row[2]: row[3] for row in actual[:27] if row[3]} == {"V11": 2, "V9": 4}
    assert [row[1:3] for row in actual[27:]] == [
        ("bad_as_of", "never"),
        ("bad_condition", "C1"),
        ("bad_key", "missing_col"),
        ("bad_loose_key", "naics_code"),
        ("bad_severity", "C1"),
        ("bad_tracked_field", "gone"),
        ("duplicate_id", "C1"),
        ("stray_entry", "C1"),
        ("unknown_column", "C1"),
    ]


def test_draft_contract_infers_allowed_values_and_null_severity_from_both_releases(ask):
    previous = [
        loan(gross_approval=str(n), bank_city="aB"[n % 2], bank_name=f"bank {n % 61}")
        for n in range(1000)
    ]
    changes = (
        [{"bank_city": "twice", "program": ""}] * 2
        + [{"bank_city": "once"}]
        + [{"revolver": " "}] * 100
    )
    changes += [{"collateral": None}] * 101
    current = [row | change for row, change in zip(previous, changes + [{}] * 1000)]
    draft_df = ask(
        contracts.draft_contract, loans_previous=previous, loans_current=current
    )
    by_column = {row[0]: row[1:] for row in collect_tuples(draft_df)}
    assert len(by_column) == 40 and [
        name for name, row in by_column.items() if row[-1]
    ] == ["grossapproval"]
    assert [
        by_column[name][1:4]
        for name in (
            "bankcity",
            "bankname",
            "program",
            "revolverstatus",
            "collateralind",
        )
    ] == [
        ("string", "B|a|twice", "error"),
        ("string", None, "error"),
        ("string", "G1", "error"),
        ("boolean", None, "warning"),
        ("boolean", None, "info"),
    ]
