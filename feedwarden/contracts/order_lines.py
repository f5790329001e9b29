"""Data contract for the warehouse order lines table, which is already typed."""

from feedwarden.contracts.model import Contract, Field, Rule

# Columns used by the key and the rules, with their types. All other columns pass through without validation.
CHECKED_COLUMNS = {
    "l_orderkey": "integer",
    "l_linenumber": "integer",
    "l_quantity": "number",
    "l_extendedprice": "number",
    "l_discount": "number",
    "l_tax": "number",
    "l_returnflag": "string",
    "l_linestatus": "string",
    "l_shipdate": "date",
}

RULES = (
    Rule(
        "C1",
        "error",
        "completeness",
        "l_quantity IS NULL OR l_extendedprice IS NULL OR l_shipdate IS NULL",
        ["l_quantity", "l_extendedprice", "l_shipdate"],
        "No quantity, price or shipping date",
    ),
    Rule(
        "V1",
        "error",
        "validity",
        "l_quantity <= 0 OR l_extendedprice <= 0",
        ["l_quantity", "l_extendedprice"],
        "Quantity or price is not positive",
    ),
    Rule(
        "V2",
        "warning",
        "validity",
        "l_discount NOT BETWEEN 0 AND 0.095",
        ["l_discount"],
        "Unusual discount",
    ),
    Rule(
        "X1",
        "error",
        "consistency",
        "l_returnflag = 'R' AND l_linestatus = 'O'",
        ["l_returnflag", "l_linestatus"],
        "Returned while still open",
    ),
    Rule("K1", "info", "known_issue", "l_tax = 0", ["l_tax"], "Free of tax"),
    Rule(
        "U1",
        "warning",
        "uniqueness",
        "key_count > 1",
        [],
        "The order has another line with this number",
    ),
)

ORDER_LINES = Contract(
    dataset="Order lines",
    version="1",
    fields=[
        Field(name, name, data_type, required=True)
        for name, data_type in CHECKED_COLUMNS.items()
    ],
    key=("l_orderkey", "l_linenumber"),
    rules=RULES,
)
