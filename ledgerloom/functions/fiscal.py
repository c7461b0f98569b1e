"""Functions for the 4-5-4 fiscal calendar and the week headers in weekly listings."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.columns import ColumnOrName, column, remembered
from ledgerloom.functions.text import SPACE

WEEKS_PER_PERIOD = (4, 5, 4) * 4

# Fiscal period for each of weeks 1 to 53. Week 53 belongs to the last period.
PERIOD_OF_WEEK = (
    *(period for period, weeks in enumerate(WEEKS_PER_PERIOD, 1) for _ in range(weeks)),
    len(WEEKS_PER_PERIOD),
)

# Canonical format for week column headers, and the more lenient pattern used to parse them.
LABEL_FORMAT = "Period %d- Week %d"
_WEEK_HEADER_PATTERN = r"(?i)Period\s*([0-9]+)\s*-\s*Week\s*([0-9]+)"

_MAX_INT = 2**31 - 1

Is53WeekFlag = ColumnOrName | bool


def parse_week_column_name(name: str) -> int | None:
    """Parse the week number from a column name. Driver-side counterpart of `week_from_label`."""
    match = re.search(_WEEK_HEADER_PATTERN, name)
    return int(match[2]) if match else None


def format_week_column_name(week: int) -> str:
    """Format the column name for a week. Driver-side counterpart of `week_label`."""
    return LABEL_FORMAT % (PERIOD_OF_WEEK[week - 1], week)


def _extract_header_number(label: ColumnOrName, group: int) -> Column:
    digits = F.regexp_extract(
        column(label), _WEEK_HEADER_PATTERN.replace(r"\s", SPACE), group
    )
    # Clamp on integer overflow so the label still counts as a week header, just out of range.
    return F.when(digits != "", F.coalesce(digits.try_cast("int"), F.lit(_MAX_INT)))


@remembered
def week_from_label(label: ColumnOrName) -> Column:
    """Extract the week from text like `Period 7- Week 29` (any case or spacing), or return null."""
    return _extract_header_number(label, 2)


@remembered
def period_from_label(label: ColumnOrName) -> Column:
    """Extract the period from a week header without validating it."""
    return _extract_header_number(label, 1)


@remembered
def weeks_in_year(is_53_week: Is53WeekFlag) -> Column:
    """Return 53 if the flag is true, or 52 if it is false or null."""
    flag = F.lit(is_53_week) if isinstance(is_53_week, bool) else column(is_53_week)
    return F.when(flag, 53).otherwise(52)


@remembered
def _period_lookup_array() -> Column:
    return F.expr(f"array{PERIOD_OF_WEEK}")


@remembered
def fiscal_period(week: ColumnOrName, is_53_week: Is53WeekFlag = False) -> Column:
    """Return the period (1 to 12) of a fiscal week, or null if the week is out of range."""
    week_number = column(week)
    in_range = week_number.between(1, weeks_in_year(is_53_week))
    return F.when(
        in_range, F.element_at(_period_lookup_array(), week_number.cast("int"))
    )


@remembered
def week_label(week: ColumnOrName, is_53_week: Is53WeekFlag = False) -> Column:
    """Format a fiscal week as a label such as `Period 7- Week 29`; null if it is out of range."""
    period = fiscal_period(week, is_53_week)
    return F.when(
        period.isNotNull(), F.format_string(LABEL_FORMAT, period, column(week))
    )


@remembered
def next_week(week: ColumnOrName, is_53_week: Is53WeekFlag = False) -> Column:
    """Return the next week number, or null at year end instead of rolling over."""
    return F.when(column(week) < weeks_in_year(is_53_week), column(week) + 1)


@remembered
def next_week_label(week: ColumnOrName, is_53_week: Is53WeekFlag = False) -> Column:
    """Return the next week's label, or null at year end."""
    return week_label(next_week(week, is_53_week), is_53_week)
