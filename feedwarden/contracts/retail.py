"""Data contract for the retail feed: yearly exports of invoice lines that overlap by a few days."""

from feedwarden.contracts.model import Comparison, Contract, Field, Rule, Spellings

# Source columns in file order: target column name, source header, declared type.
FIELDS = (
    Field("invoice", "Invoice", required=True),
    Field("stock_code", "StockCode", required=True),
    Field("description", "Description"),
    Field("quantity", "Quantity", "integer", required=True),
    Field("invoice_ts", "InvoiceDate", "date", required=True),
    Field("price", "Price", "number", required=True),
    Field("customer_id", "Customer ID"),
    Field("country", "Country"),
)

# Non-product stock codes: postage, fees and adjustments.
FEE_CODES = (
    "POST",
    "DOT",
    "C2",
    "M",
    "D",
    "S",
    "B",
    "BANK CHARGES",
    "ADJUST",
    "ADJUST2",
    "AMAZONFEE",
    "CRUK",
    "TEST001",
    "TEST002",
)

# Data quality rules: ID, severity, check type, failure condition, columns shown in examples, description.
RULES = (
    Rule(
        "C1",
        "error",
        "completeness",
        "invoice IS NULL",
        ["invoice"],
        "No invoice number",
    ),
    Rule(
        "C2",
        "info",
        "completeness",
        "customer_id IS NULL",
        ["customer_id"],
        "No customer",
    ),
    Rule(
        "C3",
        "warning",
        "completeness",
        "description IS NULL",
        ["description"],
        "No description",
    ),
    Rule(
        "V1",
        "error",
        "validity",
        "quantity = 0",
        ["quantity"],
        "Nothing sold or returned",
    ),
    Rule("V2", "error", "validity", "price < 0", ["price"], "Negative price"),
    Rule(
        "V3",
        "warning",
        "validity",
        "price = 0 AND quantity > 0",
        ["price", "quantity"],
        "Goods given away",
    ),
    Rule(
        "V4",
        "warning",
        "validity",
        r"invoice NOT RLIKE r'^[AC]?[0-9]{6}\z'",
        ["invoice"],
        "Odd invoice number",
    ),
    Rule(
        "X1",
        "warning",
        "consistency",
        "startswith(invoice, 'C') AND quantity > 0",
        ["invoice", "quantity"],
        "A cancellation that adds goods",
    ),
    Rule(
        "X2",
        "warning",
        "consistency",
        "NOT startswith(invoice, 'C') AND quantity < 0",
        ["invoice", "quantity"],
        "Goods taken off outside a cancellation, as in a write-off",
    ),
    Rule(
        "K1",
        "info",
        "known_issue",
        "startswith(upper(stock_code), 'GIFT') OR upper(stock_code) IN ({fee_codes})",
        ["stock_code", "description"],
        "A fee, voucher or adjustment instead of goods",
    ),
    Rule(
        "U1",
        "warning",
        "uniqueness",
        "key_count > 1",
        [],
        "Repeats another line of the same day",
    ),
)

RETAIL = Contract(
    dataset="Retail invoice lines",
    version="1",
    fields=FIELDS,
    rules=RULES,
    allowed={"fee_codes": FEE_CODES},
    as_of="invoice_ts",
    spellings=Spellings(date_formats=("%Y-%m-%d %H:%M:%S", "%Y-%m-%d")),
    key=("invoice", "stock_code", "quantity", "price", "customer_id", "invoice_ts"),
    compare=Comparison(tracked_fields=("description", "country")),
    report={
        "title": "Release quality",
        "entity": "invoice lines",
        "entity_singular": "invoice line",
        "match_description": "everything but description, country and time of day",
        "expected_change": "A line that was invoiced should stay as it is.",
        "labels": {"invoice_ts": "invoice day", "customer_id": "customer"},
        "notes": [
            "Consecutive exports share only a few days, so most lines are in one release alone.",
            "Sales without a customer (C2) and fee lines (K1) are normal in this feed and are only counted.",
        ],
    },
)
