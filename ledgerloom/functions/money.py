"""Parse accounting-formatted amounts into exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.columns import ColumnOrName, column, remembered
from ledgerloom.functions.text import strip

# A scale of 6 keeps fractional cents from rounding to zero. Sums widen to decimal(38,6) and are
# exact, so results do not depend on partitioning.
MONEY_TYPE = "decimal(28,6)"
MONEY_TOTAL_TYPE = "decimal(38,6)"

# Fast path: strings with only these characters need no validation beyond the decimal cast.
_SIMPLE_AMOUNT_PATTERN = r"^[-$(),.0-9]++\z"

_DIGITS = r"(?:\d++\.?\d*+|\.\d++)"
_NUMBER_PATTERN = rf"^[+-]?{_DIGITS}(?:[eE][+-]?0*\d{{1,4}})?\z"

# Matches zero with any exponent, or any number with a very large negative exponent. The decimal
# cast rejects the former and takes minutes to round the latter.
_UNDERFLOW_PATTERN = (
    rf"^[+-]?(?:(?=[0.]++[eE]){_DIGITS}[eE][+-]?|{_DIGITS}[eE]-0*+\d{{4}})\d++\z"
)


@remembered
def parse_amount(amount: ColumnOrName) -> Column:
    """Parse text such as `($1,000.00)` into a decimal rounded to six places, or null if invalid.

    Dollar signs, commas and closing parentheses are ignored in any position, and an opening
    parenthesis is treated as a minus sign. The remainder must be a plain number below 10^22.
    """
    raw = column(amount).cast("string")
    cleaned = F.replace(raw, F.lit("("), F.lit("-"))
    for char in "$,)":
        cleaned = F.replace(cleaned, F.lit(char))
    stripped = strip(cleaned)
    return (
        F.when(raw.rlike(_SIMPLE_AMOUNT_PATTERN), cleaned)
        .when(stripped.rlike(_UNDERFLOW_PATTERN), "0")
        .when(stripped.rlike(_NUMBER_PATTERN), stripped)
        .try_cast(MONEY_TYPE)
    )


@remembered
def parse_amount_or_zero(amount: ColumnOrName) -> Column:
    """Parse an amount with `parse_amount`, defaulting to 0 if it is invalid."""
    return F.coalesce(parse_amount(amount), F.lit(0).cast(MONEY_TYPE))
