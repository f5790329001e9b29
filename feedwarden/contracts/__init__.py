"""Data contracts that define a feed's schema and quality rules, plus the built-in contracts."""

from feedwarden.contracts.loading import (
    contract_from_dict,
    contract_to_dict,
    load_contract,
)
from feedwarden.contracts.loans import LOANS
from feedwarden.contracts.model import (
    Comparison,
    Contract,
    ContractError,
    Fault,
    Field,
    Rule,
    Spellings,
)
from feedwarden.contracts.order_lines import ORDER_LINES
from feedwarden.contracts.retail import RETAIL
from feedwarden.contracts.warehouse import WAREHOUSE

FEEDS = {"loans": LOANS, "retail": RETAIL}

__all__ = [
    "FEEDS",
    "LOANS",
    "ORDER_LINES",
    "RETAIL",
    "WAREHOUSE",
    "Comparison",
    "Contract",
    "ContractError",
    "Fault",
    "Field",
    "Rule",
    "Spellings",
    "contract_from_dict",
    "contract_to_dict",
    "load_contract",
]
