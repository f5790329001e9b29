"""DuckDB SQL fragments shared by the queries' `_SQL` constants: type casting, keys, rules, matching and CSV parsing.

Column lists and descriptions come from the contracts. All logic is reimplemented to cross-check the library.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from feedwarden.contracts import FEEDS, LOANS, RETAIL, Contract, Field
from feedwarden.contracts.loans import STATES
from feedwarden.contracts.retail import FEE_CODES


def listed(items: Iterable[str], template: str = "{0}", separator: str = ", ") -> str:
    return separator.join(map(template.format, items))


def quoted(values: Iterable[str]) -> str:
    return listed((value.replace("'", "''") for value in values), "'{0}'")


def union(selects: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({select})" for select in selects)


def each_feed(build_query: Callable[[str, Contract], str]) -> str:
    return union(
        f"SELECT '{feed}' AS feed, * FROM ({build_query(feed, contract)})"
        for feed, contract in FEEDS.items()
    )


def each_side(build_query: Callable[[str], str]) -> str:
    return union(
        f"SELECT '{side}' AS release_name, * FROM ({build_query(side)})"
        for side in ("previous", "current")
    )


def same(columns: Iterable[str], left: str, right: str) -> str:
    return listed(columns, f"{left}.{{0}} IS NOT DISTINCT FROM {right}.{{0}}", " AND ")


_ISO_DATE_PATTERN = r"\d{4}-\d\d?-\d\d?"
_DATE_FORMATS = {
    LOANS: {_ISO_DATE_PATTERN: "%Y-%m-%d", r"\d\d?/\d\d?/\d{4}": "%m/%d/%Y"},
    RETAIL: {
        _ISO_DATE_PATTERN: "%Y-%m-%d",
        _ISO_DATE_PATTERN + r" \d\d?:\d\d?:\d\d?": "%Y-%m-%d %H:%M:%S",
    },
}


def parse_column(column: str, declared_type: str, contract: Contract) -> str:
    """Build an expression that parses a string column to its declared type."""
    trimmed = f"nullif(trim({column}, ' '), '')"
    number_expr = (
        rf"CASE WHEN regexp_full_match({trimmed}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
        f" AND isfinite(try_cast({trimmed} AS DOUBLE)) THEN try_cast({trimmed} AS DOUBLE) + 0.0 END"
    )
    date_cases = (
        f"WHEN regexp_full_match({trimmed}, '{pattern}') THEN CAST(try_strptime({trimmed}, '{date_format}') AS DATE)"
        for pattern, date_format in _DATE_FORMATS[contract].items()
    )
    return {
        "string": trimmed,
        "status": f"if({trimmed} = 'P I F', 'PIF', {trimmed})",
        "zip": rf"if(regexp_full_match({trimmed}, '\d\d\d\d?'), right('00' || {trimmed}, 5), left({trimmed}, 5))",
        "number": number_expr,
        "integer": f"try_cast(round_even({number_expr}, 0) AS INTEGER)",
        "date": f"CASE {' '.join(date_cases)} END",
        "boolean": f"""CASE WHEN lower({trimmed}) IN ('y', 'true', 't', '1') THEN true
            WHEN lower({trimmed}) IN ('n', 'false', 'f', '0') THEN false END""",
    }[declared_type]


def typed(
    contract: Contract,
    source: str,
    passthrough_cols: Sequence[str] = ("row_id",),
    personal: bool = False,
) -> str:
    fields = contract.fields if personal else contract.public_fields
    typed_exprs = [
        f"{parse_column(field.header, field.type, contract)} AS {field.name}"
        for field in fields
    ]
    return f"(SELECT {listed([*passthrough_cols, *typed_exprs])} FROM {source})"


def with_key_count(contract: Contract, source: str, within: Sequence[str] = ()) -> str:
    key_count_expr = f"count(*) OVER (PARTITION BY {listed([*within, *contract.key])})"
    return f"(SELECT *, {key_count_expr} AS key_count FROM {typed(contract, source, ['row_id', *within])})"


def snapshot_key(contract: Contract) -> str:
    """Build an MD5 expression over the JSON-encoded key. Doubles use scientific notation from 1e7 up, to match Java."""

    def json_value(name: str) -> str:
        if name not in contract.columns_of_type("number"):
            return f"CAST(to_json({name}) AS VARCHAR)"
        scientific = (
            rf"regexp_replace(printf('%.14e', {name}), '(\.\d+?)0*e\+0*', '\1E')"
        )
        return f"if(abs({name}) >= 1e7, {scientific}, CAST({name} AS VARCHAR))"

    json_fields = (
        f"""'"{name}":' || coalesce({json_value(name)}, 'null')"""
        for name in contract.key
    )
    return f"md5('{{' || concat_ws(',', {listed(json_fields)}) || '}}')"


FAILURE_CONDITIONS = {
    LOANS: {
        "C1": "approval_date IS NULL",
        "C2": "gross_approval + sba_guaranteed IS NULL",
        "C3": "loan_status IS NULL",
        "C4": "interest_rate IS NULL",
        "C5": "business_type IS NULL",
        "C6": "approval_fy > 2009 AND interest_rate IS NULL",
        "V1": "loan_status NOT SIMILAR TO 'PIF|EXEMPT|CANCLD|CHGOFF|COMMIT'",
        "V2": f"coalesce(project_state, '') NOT IN ({quoted(STATES)})",
        "V3": r"coalesce(borrower_zip, '') NOT SIMILAR TO '\d{5}'",
        "V4": "NOT gross_approval > 0",
        "V5": "interest_rate NOT BETWEEN 0 AND 25",
        "V6": "floor(interest_rate) IN (0, 1)",
        "V7": "coalesce(term_months, 0) NOT BETWEEN 1 AND 480",
        "V8": "sign(jobs_supported) = -1",
        "V9": r"coalesce(naics_code, '') NOT SIMILAR TO '\d{6}'",
        "V10": "business_type NOT SIMILAR TO 'CORPORATION|INDIVIDUAL|PARTNERSHIP'",
        "X1": "gross_approval < sba_guaranteed",
        "X2": "approval_fy <> year(approval_date) + month(approval_date) // 10",
        "X3": "if(charge_off_date IS NULL, loan_status = 'CHGOFF', loan_status <> 'CHGOFF')",
        "X4": "paid_in_full_date IS NULL AND loan_status = 'PIF'",
        "X5": "approval_date > charge_off_date",
        "X6": "gross_approval < charge_off_amount",
        "X7": "as_of_date < approval_date",
        "X8": "approval_date > first_disbursement_date",
        "K1": "term_months NOT IN (12, 24, 36, 48, 60, 72, 84, 96, 120, 180, 240, 300)",
        "U1": "key_count <> 1",
    },
    RETAIL: {
        "C1": "invoice IS NULL",
        "C2": "customer_id IS NULL",
        "C3": "description IS NULL",
        "V1": "quantity = 0",
        "V2": "price < 0",
        "V3": "price = 0 AND quantity > 0",
        "V4": r"invoice NOT SIMILAR TO '[AC]?\d{6}'",
        "X1": "left(invoice, 1) = 'C' AND quantity > 0",
        "X2": "left(invoice, 1) <> 'C' AND quantity < 0",
        "K1": f"left(upper(stock_code), 4) = 'GIFT' OR upper(stock_code) IN ({quoted(FEE_CODES)})",
        "U1": "key_count <> 1",
    },
}


def failed_rule_ids(conditions: dict[str, str]) -> str:
    """Build an expression listing the IDs whose conditions are true, sorted lexicographically."""
    case_exprs = listed(
        f"CASE WHEN {condition} THEN '{rule_id}' END"
        for rule_id, condition in sorted(conditions.items())
    )
    return f"list_filter([{case_exprs}], lambda id: id IS NOT NULL)"


def format_rule_ids(contract: Contract, *severities: str, of: str = "failed") -> str:
    rule_ids = quoted(rule.id for rule in contract.rules_of(*severities))
    return f"nullif(array_to_string(list_filter({of}, lambda id: id IN ({rule_ids})), ','), '')"


def checked(contract: Contract, source: str, within: Sequence[str] = ()) -> str:
    """Build a subquery of typed rows with key counts, the `failed` rule list and the derived verdict columns."""
    return f"""(
        SELECT *, {format_rule_ids(contract, "error")} AS error_rules, {format_rule_ids(contract, "warning")} AS warning_rules,
            error_rules IS NOT NULL AS quarantined, warning_rules IS NOT NULL AND NOT quarantined AS flagged,
            if(quarantined, 'quarantine', 'clean') AS destination
        FROM (SELECT *, {failed_rule_ids(FAILURE_CONDITIONS[contract])} AS failed FROM {with_key_count(contract, source, within)}))"""


def rules(contract: Contract) -> str:
    rows = (
        f"({quoted([rule.id, rule.check, rule.severity, rule.description])})"
        for rule in contract.rules
    )
    return f"(SELECT * FROM (VALUES {listed(rows)}) AS t(rule_id, check_kind, severity, description))"


def failures(contract: Contract, source: str, within: Sequence[str] = ()) -> str:
    return f"""
        SELECT row_id, rule_id, severity
        FROM (SELECT row_id, unnest(failed) AS rule_id FROM {checked(contract, source, within)})
        JOIN {rules(contract)} USING (rule_id)"""


def fix_counts(contract: Contract, source: str, within: Sequence[str] = ()) -> str:
    """Build a query that counts the applied fixes as `(column_name, kind, n)`."""

    def get_fix_conditions(field: Field) -> dict[str, str]:
        trimmed = f"trim({field.header}, ' ')"
        unparseable = {
            "unparseable": f"{trimmed} <> '' AND {parse_column(field.header, field.type, contract)} IS NULL"
        }
        return {
            "date": {
                "us_date_format": rf"{field.header} SIMILAR TO '\d\d?/\d\d?/\d\d\d\d'"
            }
            | unparseable,
            "boolean": {"true_false_coding": f"lower({trimmed}) IN ('true', 'false')"}
            | unparseable,
            "zip": {"lost_leading_zero": rf"{trimmed} SIMILAR TO '\d\d\d\d?'"},
            "status": {"respelled": f"{trimmed} = 'P I F'"},
            "string": {},
        }.get(field.type, unparseable)

    conditions = {
        f"{field.name} {kind}": sql
        for field in contract.public_fields
        for kind, sql in get_fix_conditions(field).items()
    }
    group_cols = listed(within, "{0}, ", "")
    return f"""
        SELECT {group_cols} split_part(fix, ' ', 1) AS column_name, split_part(fix, ' ', 2) AS kind, count(*) AS n
        FROM (SELECT {group_cols} unnest({failed_rule_ids(conditions)}) AS fix FROM {source}) GROUP BY ALL"""


def comparison_ctes(contract: Contract, previous: str, current: str) -> str:
    """Build CTEs for validated releases `p` and `c`, matched `pairs` (structs `was`, `now`), `removed` and `added`."""
    return f"""
        p AS MATERIALIZED {checked(contract, previous)},
        c AS MATERIALIZED {checked(contract, current)},
        pairs AS MATERIALIZED (
            SELECT p AS was, c AS now FROM p JOIN c ON {same(contract.key, "p", "c")}
            WHERE p.key_count = 1 AND c.key_count = 1),
        removed AS (SELECT * FROM p WHERE key_count = 1 AND row_id NOT IN (SELECT was.row_id FROM pairs)),
        added AS (SELECT * FROM c WHERE key_count = 1 AND row_id NOT IN (SELECT now.row_id FROM pairs))"""


def feed_comparison_ctes(feed: str) -> str:
    return comparison_ctes(FEEDS[feed], f"{feed}_previous", f"{feed}_current")


def changed(*columns: str) -> str:
    """Build a predicate on `pairs` that is true if any of the given columns changed."""
    return "(" + listed(columns, "was.{0} IS DISTINCT FROM now.{0}", " OR ") + ")"


REOPENED = "coalesce(was.loan_status IN ('PIF', 'CHGOFF') AND now.loan_status IN ('EXEMPT', 'COMMIT'), false)"

REVISIONS = f"""(
    SELECT a.row_id, count(*) AS candidates, min(r.row_id) AS first_candidate_row_id,
        {listed(LOANS.revisable_key, "bool_or(a.{0} IS DISTINCT FROM r.{0}) AS changed_{0}")}
    FROM added a JOIN removed r USING ({listed(LOANS.loose_key)}) GROUP BY a.row_id)"""


def _split_csv_line(line: str) -> str:
    raw_fields = f"""regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)"""
    return f"""list_transform({raw_fields}, lambda f: if(f SIMILAR TO '(?s)".*"', replace(f[2:-2], '""', '"'), f))"""


# CTEs: `files` with their parsed headers, and their data `lines` split into fields.
CSV_FILES = rf"""
    files AS MATERIALIZED (
        SELECT *, list_transform(headers, lambda h: lower(trim(regexp_replace(h, '[^A-Za-z0-9]+', '_', 'g'), '_')))
            AS names
        FROM (
            SELECT *, texts[1] AS header_line, if(texts[1] = '', [], {_split_csv_line("texts[1]")}) AS headers
            FROM (
                SELECT * EXCLUDE (content),
                    regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n') AS texts
                FROM feed_files))),
    lines AS (
        SELECT file_name, line_no, {_split_csv_line("line")} AS fields
        FROM (SELECT file_name, unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no FROM files)
        WHERE line_no > 1 AND line <> '')"""


def delivered_rows(feed: str, tag: str | None = None) -> str:
    """Build a subquery of a feed's raw rows, optionally filtered to one release. Requires the `CSV_FILES` CTEs."""
    columns = (field.header for field in FEEDS[feed].public_fields)
    return f"""(
        SELECT release_tag, row_number() OVER (PARTITION BY release_tag ORDER BY file_name, line_no) AS row_id,
            file_name, line_no, {listed(columns, "nullif(fields[list_position(names, '{0}')], '') AS {0}")}
        FROM lines JOIN files USING (file_name)
        WHERE feed = '{feed}' {f"AND release_tag = '{tag}'" if tag else ""})"""


def missing_required(feed: str) -> str:
    """Build a subquery of the missing required columns in each release of a feed. Requires the `CSV_FILES` CTEs."""
    required_fields = (field for field in FEEDS[feed].fields if field.required)
    missing_cols = failed_rule_ids(
        {
            field.name: f"NOT list_contains(names, '{field.header}')"
            for field in required_fields
        }
    )
    return f"""(
        SELECT release_tag, nullif(array_to_string({missing_cols}, ','), '') AS missing_required
        FROM (SELECT release_tag, flatten(list(names)) AS names FROM files WHERE feed = '{feed}' GROUP BY 1))"""


def is_release_accepted(feed: str, tag: str) -> str:
    return f"EXISTS (SELECT 1 FROM {missing_required(feed)} WHERE release_tag = '{tag}' AND missing_required IS NULL)"
