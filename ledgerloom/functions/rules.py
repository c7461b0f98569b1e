"""Ordered rules that classify transactions by account code and transaction type."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.columns import ColumnOrName, column, remembered
from ledgerloom.functions.text import SPACE, normalize_text

UNCLASSIFIED = "other"


@dataclass(frozen=True)
class Rule:
    """Matches rows with a type in `types` and an account in `accounts` (not in, if `negated`)."""

    class_name: str
    accounts: tuple[int, ...]
    types: tuple[str, ...]
    negated: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "accounts", tuple(self.accounts))
        object.__setattr__(self, "types", tuple(self.types))


# General-ledger accounts and transaction types for each class.
PAYMENT_RULE = Rule(
    "payment",
    (13150, 21110, 21117),
    ("bill payment", "vendor prepayment", "vendor prepayment application"),
)
ACCRUED_RULE = Rule(
    "accrued", (21109, 21142), ("vendor bill", "bill credit", "item receipt")
)
BILL_RULE = Rule(
    "bill",
    (21110, 21117, 21142),
    ("vendor bill", "bill credit", "vendor credit", "journal"),
)
ADJUSTMENT_RULE = Rule("adjustments", BILL_RULE.accounts, ("journal",), negated=True)

# In order of precedence: the first matching rule wins.
STANDARD_RULES = (PAYMENT_RULE, ACCRUED_RULE, BILL_RULE, ADJUSTMENT_RULE)

# Maps normalized alternative spellings to their canonical transaction type.
TYPE_ALIASES = {
    "bill": "vendor bill",
    "vendorbill": "vendor bill",
    "journal entry": "journal",
    "itemreceipt": "item receipt",
    "billpayment": "bill payment",
    "vendorprepayment": "vendor prepayment",
    "vendorprepayment application": "vendor prepayment application",
}


@remembered
def account_code(account: ColumnOrName) -> Column:
    """Extract an account's five leading digits, ignoring any suffix; null if there is no match."""
    raw = column(account).cast("string")
    code_after_whitespace = F.get(
        F.regexp_extract_all(raw, F.lit(rf"^{SPACE}++(\d{{5}})"), 1), 0
    )
    return (
        F.when(raw.rlike(r"^\d{5}"), raw.substr(1, 5))
        .otherwise(code_after_whitespace)
        .cast("int")
    )


@remembered
def _type_alias_map() -> Column:
    canonical_types = {name: name for rule in STANDARD_RULES for name in rule.types}
    return F.str_to_map(
        F.lit(",".join(map(":".join, {**TYPE_ALIASES, **canonical_types}.items())))
    )


@remembered
def canonical_type(txn_type: ColumnOrName) -> Column:
    """Normalize a transaction type and resolve aliases. Unknown types are only normalized."""
    normalized = normalize_text(txn_type)
    # Fast path: almost all rows match after lowercasing and skip full normalization.
    return F.coalesce(
        F.try_element_at(_type_alias_map(), F.lower(column(txn_type))),
        F.try_element_at(_type_alias_map(), normalized),
        normalized,
    )


@remembered
def rule_matches(code: ColumnOrName, txn_type: ColumnOrName, rule: Rule) -> Column:
    """Check whether an account code and canonical type match the rule. Never returns null."""
    account_matches = F.coalesce(column(code).isin(*rule.accounts), F.lit(False))
    type_matches = F.coalesce(column(txn_type).isin(*rule.types), F.lit(False))
    return (~account_matches if rule.negated else account_matches) & type_matches


def is_adjustment(code: ColumnOrName, txn_type: ColumnOrName) -> Column:
    """Return true for journals outside the bill accounts, including those with a null account."""
    return rule_matches(code, txn_type, ADJUSTMENT_RULE)


@remembered
def classify(
    code: ColumnOrName, txn_type: ColumnOrName, rules: tuple[Rule, ...] = STANDARD_RULES
) -> Column:
    """Return the class of the first matching rule, or `other` if none matches."""
    class_exprs = [
        F.when(rule_matches(code, txn_type, rule), rule.class_name) for rule in rules
    ]
    return F.coalesce(*class_exprs, F.lit(UNCLASSIFIED))
