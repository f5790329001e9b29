"""Data contracts for the warehouse customer, order and line item tables, which are validated together."""

from collections.abc import Sequence

from feedwarden.contracts.model import Contract, Field, Rule


def _table(
    dataset: str, key: Sequence[str], amount_col: str, foreign_key: Field | None = None
) -> Contract:
    fields = {name: Field(name, name, "integer", required=True) for name in key}
    fields[amount_col] = Field(amount_col, amount_col, "number", required=True)
    rules = [
        Rule(
            "V1",
            "error",
            "validity",
            f"({amount_col} >= 0) IS NOT TRUE",
            [amount_col],
            "Amount absent or negative",
        )
    ]
    if foreign_key:
        fields[foreign_key.name], parent_col = foreign_key, foreign_key.parent_column
        rules += [
            Rule(
                "X1",
                "error",
                "consistency",
                f"{parent_col} IS NULL",
                [foreign_key.name],
                "Has no parent",
            ),
            Rule(
                "X2",
                "error",
                "consistency",
                f"{parent_col} = 'quarantine'",
                [foreign_key.name],
                "Parent is quarantined",
            ),
        ]
    return Contract(dataset, list(fields.values()), key, rules, version="1")


def _foreign_key_field(column: str, parent_table: str) -> Field:
    return Field(column, column, "integer", required=True, references=parent_table)


WAREHOUSE = {
    "customer": _table("Customers", ["c_custkey"], "c_acctbal"),
    "orders": _table(
        "Orders",
        ["o_orderkey"],
        "o_totalprice",
        _foreign_key_field("o_custkey", "customer"),
    ),
    "lineitem": _table(
        "Lines",
        ["l_orderkey", "l_linenumber"],
        "l_extendedprice",
        _foreign_key_field("l_orderkey", "orders"),
    ),
}
