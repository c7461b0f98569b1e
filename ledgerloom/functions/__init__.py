"""Column functions built from native Spark expressions. None of them raises on malformed text."""

from ledgerloom.functions.dates import parse_day, week_start
from ledgerloom.functions.filenames import (
    file_name_of,
    folder_of,
    is_extract,
    snapshot_timestamp,
)
from ledgerloom.functions.fiscal import (
    fiscal_period,
    next_week,
    next_week_label,
    period_from_label,
    week_from_label,
    week_label,
    weeks_in_year,
)
from ledgerloom.functions.money import parse_amount, parse_amount_or_zero
from ledgerloom.functions.rules import (
    STANDARD_RULES,
    Rule,
    account_code,
    canonical_type,
    classify,
    is_adjustment,
    rule_matches,
)
from ledgerloom.functions.text import (
    equals_exactly,
    equals_folded,
    fold,
    is_missing,
    normalize_text,
    null_if_missing,
    strip,
)

__all__ = [
    "STANDARD_RULES",
    "Rule",
    "account_code",
    "canonical_type",
    "classify",
    "equals_exactly",
    "equals_folded",
    "file_name_of",
    "fiscal_period",
    "fold",
    "folder_of",
    "is_adjustment",
    "is_extract",
    "is_missing",
    "next_week",
    "next_week_label",
    "normalize_text",
    "null_if_missing",
    "parse_amount",
    "parse_amount_or_zero",
    "parse_day",
    "period_from_label",
    "rule_matches",
    "snapshot_timestamp",
    "strip",
    "week_from_label",
    "week_label",
    "week_start",
    "weeks_in_year",
]
