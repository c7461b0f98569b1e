"""Missing-value handling and whitespace and case normalization for manually entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.columns import ColumnOrName, column, remembered

# Placeholders that exports and spreadsheets use for missing values.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Unicode whitespace plus the four ASCII separators. Spark's `trim` only removes plain spaces.
SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
_SPACE_CHARACTERS = "".join(filter(str.isspace, map(chr, range(0x3001))))


@remembered
def _null_token_array() -> Column:
    return F.split(F.lit("|".join(NULL_TOKENS)), r"\|")


@remembered
def is_missing(text: ColumnOrName) -> Column:
    """Return true for nulls, empty strings and null tokens. A single space is not missing."""
    raw = column(text).cast("string")
    is_short = F.octet_length(raw) <= max(map(len, NULL_TOKENS))
    return F.coalesce(
        is_short & F.array_contains(_null_token_array(), raw), F.lit(True)
    )


@remembered
def null_if_missing(text: ColumnOrName) -> Column:
    """Replace missing values with null, leaving other text unchanged."""
    return F.when(~is_missing(text), column(text))


@remembered
def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace, including Unicode whitespace."""
    return F.btrim(column(text), F.lit(_SPACE_CHARACTERS))


@remembered
def fold(text: ColumnOrName) -> Column:
    """Strip and lowercase text, preserving internal whitespace. Missing values become null."""
    return F.lower(strip(null_if_missing(text)))


@remembered
def normalize_text(text: ColumnOrName) -> Column:
    """Normalize text like `fold`, also collapsing internal whitespace to single spaces."""
    return F.trim(F.regexp_replace(F.lower(null_if_missing(text)), SPACE + "++", " "))


@remembered
def equals_exactly(text: ColumnOrName, wanted: str) -> Column:
    """Compare without stripping or case folding, treating missing values as empty strings.

    The common case is a plain equality predicate, which file sources can push down to the scan.
    """
    if wanted == "":
        return is_missing(text)
    return F.lit(False) if wanted in NULL_TOKENS else column(text) == wanted


@remembered
def equals_folded(text: ColumnOrName, wanted: str) -> Column:
    """Compare case-insensitively, stripping `text` but not `wanted`. Missing text counts as empty."""
    matches = F.coalesce(fold(text), F.lit("")) == F.lower(F.lit(wanted))
    if wanted in NULL_TOKENS or wanted != wanted.strip():
        return matches
    # Fast path: most rows match exactly and skip case folding.
    return column(text).eqNullSafe(wanted) | matches
