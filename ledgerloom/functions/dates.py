"""Date parsing and Monday-to-Sunday week boundaries."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.columns import ColumnOrName, column, remembered
from ledgerloom.functions.text import SPACE, strip

_YEAR = r"((?!0000)\d{4})"
_TIME = r"(?: (?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)?"
_COMMON_DATE_PATTERN = r"^\d\d?+/\d\d?+/[12]\d\d\d\z"
_DATE_PATTERN = (
    rf"^{SPACE}*+(?:(\d\d?)/(\d\d?)/{_YEAR}|{_YEAR}-(\d\d?)-(\d\d?)){_TIME}{SPACE}*+\z"
)

# Additional date formats found in extracts, keyed by name and listed in the order to try them.
DATE_FORMS = {
    "am_pm": ("M/d/yyyy h:mm[:ss] a",),
    "iso_t": ("yyyy-M-d'T'H:mm[:ss]",),
    "short_year": ("M/d/yy",),
    "day_first": ("d/M/yyyy", "d.M.yyyy"),
}

# Regex fragment for each numeric field and optional-section bracket in a datetime pattern.
_FORMAT_TOKEN_PATTERNS = {
    **dict.fromkeys(["M", "d", "H", "h", "m", "s"], r"\d\d?"),
    **dict.fromkeys(["MM", "dd", "HH", "hh", "mm", "ss", "yy"], r"\d\d"),
    "yyyy": _YEAR,
    "[": "(?:",
    "]": ")?",
}


@remembered
def parse_day(text: ColumnOrName, extra_formats: tuple[str, ...] = ()) -> Column:
    """Parse a date in M/d/yyyy or yyyy-M-d format, discarding an optional time component.

    Other formats and invalid dates return null unless one of `extra_formats` (Spark datetime
    patterns) parses them. Rows are parsed independently, so one row's format never affects another.
    """
    raw = column(text).cast("string")
    # Rewrite both formats as year-month-day and cast. Trying datetime patterns in sequence would
    # throw and catch an exception for every failed attempt.
    month_and_day = F.replace(F.substring_index(raw, "/", 2), F.lit("/"), F.lit("-"))
    fast_path = F.concat_ws("-", F.substring_index(raw, "/", -1), month_and_day)
    fallback = F.regexp_replace(raw, _DATE_PATTERN, "$3$4-$1$5-$2$6")
    normalized = F.when(raw.rlike(_COMMON_DATE_PATTERN), fast_path).when(
        raw.rlike(_DATE_PATTERN), fallback
    )
    return F.coalesce(
        normalized.try_cast("date"), *(day_in_format(text, f) for f in extra_formats)
    )


@remembered
def day_in_format(text: ColumnOrName, pattern: str) -> Column:
    """Parse the entire stripped text as a date using a Spark datetime pattern; null if invalid."""
    stripped = strip(column(text).cast("string"))
    # Spark's parser is lenient about case and digit counts, and slow to reject invalid input.
    parsed = F.try_to_timestamp(stripped, F.lit(pattern)).cast("date")
    return F.when(stripped.rlike(_format_to_regex(pattern)), parsed)


def _format_to_regex(pattern: str) -> str:
    def token_to_regex(token: re.Match) -> str:
        if token[2]:
            return _FORMAT_TOKEN_PATTERNS.get(token[0], ".+?")
        return _FORMAT_TOKEN_PATTERNS.get(token[0]) or re.escape(
            token[1] or token[0][0]
        )

    return (
        "^" + re.sub(r"(?s)'([^']*)'|([A-Za-z])\2*|.", token_to_regex, pattern) + r"\z"
    )


@remembered
def week_start(day: ColumnOrName = "txn_day") -> Column:
    """Truncate a date to the Monday of its week, aliased as `week_start`."""
    return F.trunc(column(day), "week").alias("week_start")
