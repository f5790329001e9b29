"""Data contract for the business loan feed: a quarterly full snapshot of the loan book, with no loan IDs."""

from dataclasses import replace

from feedwarden.contracts.model import Comparison, Contract, Field, Rule, Spellings

# USPS codes for the US states, DC, the territories and the freely associated states.
STATES = """
    AL AK AZ AR CA CO CT DE DC FL GA HI ID IL IN IA KS KY LA ME MD MA MI MN MS MO MT NE NV NH NJ NM NY NC ND OH OK OR
    PA RI SC SD TN TX UT VT VA WA WV WI WY PR GU VI AS MP MH FM PW
""".split()
FREELY_ASSOCIATED_STATES = ("MH", "FM", "PW")

# Source columns in file order: target column name, source header, declared type.
FIELDS = (
    Field("as_of_date", "asofdate", "date", required=True),
    Field("program", "program", required=True),
    Field("lender_id", "locationid"),
    Field("borrower_name", "borrname", pii=True),
    Field("borrower_street", "borrstreet", pii=True),
    Field("borrower_city", "borrcity"),
    Field("borrower_state", "borrstate", allowed="states"),
    Field("borrower_zip", "borrzip", "zip"),
    Field("bank_name", "bankname"),
    Field("bank_fdic_number", "bankfdicnumber"),
    Field("bank_ncua_number", "bankncuanumber"),
    Field("bank_street", "bankstreet"),
    Field("bank_city", "bankcity"),
    Field("bank_state", "bankstate", allowed="states"),
    Field("bank_zip", "bankzip", "zip"),
    Field("gross_approval", "grossapproval", "number", required=True),
    Field("sba_guaranteed", "sbaguaranteedapproval", "number", required=True),
    Field("approval_date", "approvaldate", "date", required=True),
    Field("approval_fy", "approvalfy", "integer", required=True),
    Field("first_disbursement_date", "firstdisbursementdate", "date"),
    Field("processing_method", "processingmethod"),
    Field("interest_rate", "initialinterestrate", "number"),
    Field(
        "fixed_or_variable", "fixedorvariableinterestind", allowed="fixed_or_variable"
    ),
    Field("term_months", "terminmonths", "number"),
    Field("naics_code", "naicscode"),
    Field("naics_description", "naicsdescription"),
    Field("franchise_code", "franchisecode"),
    Field("franchise_name", "franchisename"),
    Field("project_county", "projectcounty"),
    Field("project_state", "projectstate", allowed="states"),
    Field("sba_district_office", "sbadistrictoffice"),
    Field("congressional_district", "congressionaldistrict"),
    Field("business_type", "businesstype", allowed="business_type"),
    Field("business_age", "businessage"),
    Field("loan_status", "loanstatus", "status", required=True, allowed="loan_status"),
    Field("paid_in_full_date", "paidinfulldate", "date"),
    Field("charge_off_date", "chargeoffdate", "date"),
    Field("charge_off_amount", "grosschargeoffamount", "number"),
    Field("revolver", "revolverstatus", "boolean"),
    Field("jobs_supported", "jobssupported", "number"),
    Field("collateral", "collateralind", "boolean"),
    Field("sold_secondary_market", "soldsecmrktind", "boolean"),
)

# Documented code values and standard loan terms (in months).
ALLOWED_VALUES = {
    "loan_status": ("PIF", "EXEMPT", "CANCLD", "CHGOFF", "COMMIT"),
    "business_type": ("CORPORATION", "INDIVIDUAL", "PARTNERSHIP"),
    "fixed_or_variable": ("F", "V"),
    "states": STATES,
    "standard_terms": (12, 24, 36, 48, 60, 72, 84, 96, 120, 180, 240, 300),
}

# Data quality rules: ID, severity, check type, failure condition, columns shown in examples, description.
RULES = (
    Rule(
        "C1",
        "error",
        "completeness",
        "approval_date IS NULL",
        ["approval_date"],
        "No readable approval date",
    ),
    Rule(
        "C2",
        "error",
        "completeness",
        "gross_approval IS NULL OR sba_guaranteed IS NULL",
        ["gross_approval", "sba_guaranteed"],
        "No readable amount lent or guaranteed",
    ),
    Rule(
        "C3",
        "error",
        "completeness",
        "loan_status IS NULL",
        ["loan_status"],
        "No status",
    ),
    Rule(
        "C4",
        "info",
        "completeness",
        "interest_rate IS NULL",
        ["interest_rate", "approval_fy"],
        "No interest rate, which is usual before fiscal 2010",
    ),
    Rule(
        "C5",
        "warning",
        "completeness",
        "business_type IS NULL",
        ["business_type"],
        "No business type",
    ),
    Rule(
        "C6",
        "warning",
        "completeness",
        "interest_rate IS NULL AND approval_fy >= 2010",
        ["interest_rate", "approval_fy"],
        "No interest rate although approved in fiscal 2010 or later",
    ),
    Rule(
        "V1",
        "error",
        "validity",
        "loan_status NOT IN ({loan_status})",
        ["loan_status"],
        "Undocumented status",
    ),
    Rule(
        "V2",
        "error",
        "validity",
        "(project_state IN ({states})) IS NOT TRUE",
        ["project_state"],
        "Project state absent or not a known code",
    ),
    Rule(
        "V3",
        "warning",
        "validity",
        r"(borrower_zip RLIKE r'^[0-9]{5}\z') IS NOT TRUE",
        ["borrower_zip"],
        "Borrower ZIP absent or not five digits",
    ),
    Rule(
        "V4",
        "error",
        "validity",
        "gross_approval <= 0",
        ["gross_approval"],
        "Amount lent is not positive",
    ),
    Rule(
        "V5",
        "error",
        "validity",
        "interest_rate NOT BETWEEN 0 AND 25",
        ["interest_rate"],
        "Impossible rate",
    ),
    Rule(
        "V6",
        "warning",
        "validity",
        "interest_rate >= 0 AND interest_rate < 2",
        ["interest_rate"],
        "Suspiciously low rate, under 2%",
    ),
    Rule(
        "V7",
        "warning",
        "validity",
        "(term_months BETWEEN 1 AND 480) IS NOT TRUE",
        ["term_months"],
        "Term absent or outside 1 to 480 months",
    ),
    Rule(
        "V8",
        "error",
        "validity",
        "jobs_supported < 0",
        ["jobs_supported"],
        "Negative number of jobs",
    ),
    Rule(
        "V9",
        "warning",
        "validity",
        r"(naics_code RLIKE r'^[0-9]{6}\z') IS NOT TRUE",
        ["naics_code"],
        "Industry code absent or not six digits",
    ),
    Rule(
        "V10",
        "warning",
        "validity",
        "business_type NOT IN ({business_type})",
        ["business_type"],
        "Undocumented business type",
    ),
    Rule(
        "X1",
        "error",
        "consistency",
        "sba_guaranteed > gross_approval",
        ["sba_guaranteed", "gross_approval"],
        "More guaranteed than lent",
    ),
    Rule(
        "X2",
        "error",
        "consistency",
        "approval_fy <> year(add_months(approval_date, 3))",
        ["approval_fy", "approval_date"],
        "Approval date lies outside the stated fiscal year, which starts in October",
    ),
    Rule(
        "X3",
        "error",
        "consistency",
        "(loan_status = 'CHGOFF') <> (charge_off_date IS NOT NULL)",
        ["loan_status", "charge_off_date"],
        "Charged-off status and charge-off date do not come together",
    ),
    Rule(
        "X4",
        "warning",
        "consistency",
        "loan_status = 'PIF' AND paid_in_full_date IS NULL",
        ["loan_status", "paid_in_full_date"],
        "Paid in full, but not said when",
    ),
    Rule(
        "X5",
        "error",
        "consistency",
        "charge_off_date < approval_date",
        ["charge_off_date", "approval_date"],
        "Charged off before it was approved",
    ),
    Rule(
        "X6",
        "warning",
        "consistency",
        "charge_off_amount > gross_approval",
        ["charge_off_amount", "gross_approval"],
        "More charged off than lent",
    ),
    Rule(
        "X7",
        "error",
        "consistency",
        "approval_date > as_of_date",
        ["approval_date", "as_of_date"],
        "Approved after the date of the release",
    ),
    Rule(
        "X8",
        "warning",
        "consistency",
        "first_disbursement_date < approval_date",
        ["first_disbursement_date", "approval_date"],
        "Paid out before it was approved",
    ),
    Rule(
        "K1",
        "info",
        "known_issue",
        "term_months NOT IN ({standard_terms})",
        ["term_months", "loan_status"],
        "Unusual term, as left by the publisher's rewriting of terms",
    ),
    Rule(
        "U1",
        "warning",
        "uniqueness",
        "key_count > 1",
        [],
        "Shares its key with another loan, so it is untrackable",
    ),
)

LOANS = Contract(
    dataset="Business loans",
    version="3",
    fields=FIELDS,
    rules=RULES,
    allowed=ALLOWED_VALUES,
    as_of="as_of_date",
    spellings=Spellings(
        date_formats=("%Y-%m-%d", "%m/%d/%Y"),
        boolean_true=("Y", "TRUE", "T", "1"),
        boolean_false=("N", "FALSE", "F", "0"),
        status_map={"P I F": "PIF"},
    ),
    key=(
        "approval_date",
        "gross_approval",
        "sba_guaranteed",
        "borrower_zip",
        "project_state",
        "jobs_supported",
        "interest_rate",
    ),
    loose_key=("approval_date", "gross_approval", "borrower_zip", "project_state"),
    compare=Comparison(
        tracked_fields=(
            "naics_code",
            "project_county",
            "business_type",
            "term_months",
            "loan_status",
            "charge_off_date",
            "paid_in_full_date",
        ),
        expected_changes=("loan_status", "charge_off_date", "paid_in_full_date"),
        status_field="loan_status",
        resolved=("PIF", "CHGOFF"),
        reopened=("EXEMPT", "COMMIT"),
        resolved_dates={"PIF": "paid_in_full_date", "CHGOFF": "charge_off_date"},
        group_field="approval_fy",
        breakdown_field="term_months",
    ),
    report={
        "title": "Release quality",
        "entity": "loans",
        "entity_singular": "loan",
        "privacy_note": "The columns with borrowers' names and streets are left out of every output.",
        "match_description": "the date, amounts, place, jobs and rate stated at approval",
        "expected_change": "A loan's status and closing dates move with time; its other tracked fields should not.",
        "reopen_note": "closed loans are open again, which the publisher should explain.",
        "labels": {
            "gross_approval": "amount lent",
            "sba_guaranteed": "amount guaranteed",
            "approval_fy": "fiscal year of approval",
            "naics_code": "industry code",
            "term_months": "term in months",
        },
        "notes": [
            "The feed has no loan id, so a corrected key field shows as one removed and one new loan.",
            "Rates were rarely reported before fiscal 2010. Those gaps are counted (C4); later ones are flagged (C6).",
            "Terms get rewritten after approval (K1), which is why the term is not part of the key.",
        ],
    },
)

# Earlier versions, used to load older tables. Version 3 allowed more states, and version 2 added rule C6.
LOANS_V2 = replace(
    LOANS,
    version="2",
    allowed=ALLOWED_VALUES
    | {"states": [code for code in STATES if code not in FREELY_ASSOCIATED_STATES]},
)
LOANS_V1 = replace(LOANS_V2.without_rules("C6"), version="1")
