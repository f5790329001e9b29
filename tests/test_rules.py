"""Tests for built-in rules, row routing and reporting, using injected data errors."""

from dataclasses import replace

import pytest

from feedwarden.contracts import LOANS, RETAIL, Rule
from feedwarden.operators import routing, rules
from feedwarden.operators.profiling import find_pii_leaks
from feedwarden.operators.routing import QualityThresholds
from tests.samples import line, loan, collect_tuples, typed

# Each case is (overrides applied to a valid row, IDs of the rules expected to fail).
LOAN_CASES = [
    ({}, ""),
    ({"approval_date": "2018-13-45"}, "C1"),
    ({"sba_guaranteed": "n/a"}, "C2"),
    ({"loan_status": " "}, "C3"),
    ({"interest_rate": "", "approval_date": "2009-09-30", "approval_fy": "2009"}, "C4"),
    (
        {"interest_rate": "", "approval_date": "2009-10-01", "approval_fy": "2010"},
        "C4 C6",
    ),
    ({"business_type": None}, "C5"),
    ({"loan_status": "Exempt"}, "V1"),
    ({"project_state": "vt"}, "V2"),
    ({"project_state": None}, "V2"),
    ({"project_state": "PW"}, ""),
    ({"borrower_zip": "12"}, "V3"),
    ({"gross_approval": "0", "sba_guaranteed": "0"}, "V4"),
    ({"interest_rate": "25"}, ""),
    ({"interest_rate": "25.01"}, "V5"),
    ({"interest_rate": "-1"}, "V5"),
    ({"interest_rate": "2"}, ""),
    ({"interest_rate": "0"}, "V6"),
    ({"term_months": "480"}, "K1"),
    ({"term_months": "0.5"}, "K1 V7"),
    ({"term_months": None}, "V7"),
    ({"jobs_supported": "-1"}, "V8"),
    ({"naics_code": "31181"}, "V9"),
    ({"naics_code": "311811\n"}, "V9"),
    ({"business_type": "TRUST"}, "V10"),
    ({"sba_guaranteed": "80000.01"}, "X1"),
    ({"approval_fy": "2019"}, "X2"),
    ({"loan_status": "CHGOFF"}, "X3"),
    ({"charge_off_date": "2020-01-01"}, "X3"),
    ({"loan_status": "P I F"}, "X4"),
    ({"loan_status": "CHGOFF", "charge_off_date": "2018-05-08"}, "X5"),
    ({"charge_off_amount": "80001"}, "X6"),
    ({"as_of_date": "2018-05-08"}, "X7"),
    ({"first_disbursement_date": "2018-05-08"}, "X8"),
    ({"jobs_supported": "999"}, "U1"),
    ({"jobs_supported": "999.0", "borrower_zip": "5401"}, "U1"),
]
RETAIL_CASES = [
    ({}, ""),
    ({"invoice": None, "quantity": "-1"}, "C1"),
    ({"customer_id": ""}, "C2"),
    ({"description": " "}, "C3"),
    ({"quantity": "0.4"}, "V1"),
    ({"price": "-3"}, "V2"),
    ({"price": "0"}, "V3"),
    ({"invoice": "c100200"}, "V4"),
    ({"invoice": "C100200"}, "X1"),
    ({"invoice": "C100200", "quantity": "-2"}, ""),
    ({"quantity": "-2"}, "X2"),
    ({"stock_code": "bank charges"}, "K1"),
    ({"stock_code": "gift_0001"}, "K1"),
    ({"stock_code": "same"}, "U1"),
    ({"stock_code": "same", "invoice_ts": "2024-12-03 17:00:00"}, "U1"),
]


@pytest.mark.parametrize(
    "contract, make, numbered, cases",
    [
        (LOANS, loan, "jobs_supported", LOAN_CASES),
        (RETAIL, line, "stock_code", RETAIL_CASES),
    ],
    ids=["loans", "retail"],
)
def test_injected_errors_fail_exactly_the_expected_rules(
    spark, contract, make, numbered, cases
):
    rows = [
        make(**{numbered: str(index)} | overrides)
        for index, (overrides, _) in enumerate(cases)
    ]
    failures_df = rules.get_rule_failures(
        rules.check_release(typed(spark, rows, contract), contract), contract
    )
    expected = [
        (row_id, rule_id)
        for row_id, (_, rule_ids) in enumerate(cases, 1)
        for rule_id in rule_ids.split()
    ]
    assert collect_tuples(failures_df, "row_id", "rule_id") == expected
    assert {rule_id for _, rule_id in expected} == {rule.id for rule in contract.rules}


@pytest.fixture(scope="module")
def routed(spark):
    rows = [
        loan(jobs_supported="1"),
        loan(jobs_supported="2", term_months="117"),
        loan(jobs_supported="3", business_type="TRUST", borrower_zip="12"),
        loan(jobs_supported="-4", interest_rate="56", business_type="TRUST"),
    ]
    return routing.route_rows(rules.check_release(typed(spark, rows), LOANS), LOANS)


def test_routes_and_flags_rows_by_rule_severity(routed):
    assert collect_tuples(
        routing.clean_rows(routed), "row_id", "flagged", "warning_rules"
    ) == [
        (1, False, None),
        (2, False, None),
        (3, True, "V10,V3"),
    ]
    assert collect_tuples(
        routing.quarantine_rows(routed), "row_id", "error_rules", "warning_rules"
    ) == [(4, "V5,V8", "V10")]
    assert not set(LOANS.personal_columns) & set(routed.columns)


@pytest.mark.parametrize(
    "limits, breached",
    [
        (QualityThresholds(), []),
        (QualityThresholds(0.25, 0.25), []),
        (QualityThresholds(0.2, 0.9), ["quarantined"]),
        (QualityThresholds(None, 0.0), ["flagged"]),
    ],
)
def test_threshold_is_breached_only_when_strictly_exceeded(routed, limits, breached):
    gate_df = routing.evaluate_quality_gate(routing.summarize_split(routed), limits)
    assert [row.metric for row in gate_df.collect() if row.breached] == breached


def test_rule_examples_use_lowest_row_id_and_mask_pii(spark):
    pii_rule = Rule(
        "P1",
        "info",
        "validity",
        "borrower_name LIKE '%Bakery'",
        ["borrower_name", "revolver", "key_count"],
    )
    contract = replace(LOANS, rules=[*LOANS.rules, pii_rule])
    rows = [
        loan(row_id=9, sba_guaranteed="9e7"),
        loan(row_id=4, sba_guaranteed="1.25e7", loan_status="CHGOFF"),
    ]
    checked_df = rules.check_release(typed(spark, rows, contract), contract)
    examples_df = rules.add_rule_examples(
        rules.summarize_rules(checked_df, contract), checked_df, contract
    )
    assert collect_tuples(
        examples_df.dropna(), "rule_id", "first_row_id", "example"
    ) == [
        ("P1", 4, "borrower_name=<personal>; revolver=false; key_count=1"),
        ("X1", 4, "sba_guaranteed=12500000.0; gross_approval=80000.0"),
        ("X3", 4, "loan_status=CHGOFF; charge_off_date=missing"),
    ]


def test_pii_leak_scan_matches_literally_ignoring_ascii_case(spark):
    # All names are synthetic.
    rows = [
        loan(bank_name="c/o QUILLFEATHER bakery, twice quillfeather bakery"),
        loan(bank_name="Quillfeather  Bakery"),
        loan(
            borrower_name="Café Léonie",
            bank_name="CAFÉ LÉONIE",
            bank_city="CAFé LéONIE",
        ),
        loan(borrower_name="A_B%C.D*E", bank_name="AxBxCxDxE"),
        loan(borrower_name="Nowhere"),
    ]
    assert collect_tuples(find_pii_leaks(typed(spark, rows), LOANS)) == [
        (1, "borrower_name", "bank_name"),
        (3, "borrower_name", "bank_city"),
    ]
