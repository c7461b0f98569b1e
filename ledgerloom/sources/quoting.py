"""Quote-aware splitting of caret-delimited text into records and fields.

Records end at LF or CRLF, and fields at a caret, except inside double quotes. A quote opens a
quoted field only at the start of the field, and is escaped by doubling. Text after the closing
quote is appended verbatim, so `"Acme" Inc` parses as `Acme Inc`.

Some programs end lines with a bare CR or with CR CR LF. If a file's header ends that way, CR is
used as the record separator and any adjacent LFs are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.columns import ColumnOrName, column, remembered

# Possessive quantifiers match fields of any length without backtracking.
_INSIDE_QUOTES_PATTERN = r'(?:[^"]+|"")*+'
_OPENING_QUOTE_PATTERN = r'"(?<![^\^\n]")'
_QUOTED_FIELD_PATTERN = rf'^"({_INSIDE_QUOTES_PATTERN})"'
_UP_TO_OPEN_FIELD_PATTERN = (
    rf'^(?:[^"]+|{_OPENING_QUOTE_PATTERN}{_INSIDE_QUOTES_PATTERN}"|"(?<=[^\^\n]"))*+'
)

RECORD_PATTERN = (
    rf'(?:[^"\r\n]+|\r(?=[^\n])|{_OPENING_QUOTE_PATTERN}{_INSIDE_QUOTES_PATTERN}"?|")++'
)
FIELD_PATTERN = rf'(?:"{_INSIDE_QUOTES_PATTERN}")?+[^\^]*'

_UP_TO_LINE_BREAK_PATTERN = (
    rf'(?:[^"\r\n]+|"(?<![^\^\r\n]"){_INSIDE_QUOTES_PATTERN}"?|")++'
)
_CR_RECORD_PATTERN = (
    rf"{_UP_TO_LINE_BREAK_PATTERN}(?:\n++{_UP_TO_LINE_BREAK_PATTERN})*+"
)

# The number of leading bytes searched for the end of a file's header.
HEAD_BYTES = 64 * 2**10


def decode_text(data: Column) -> Column:
    """Decode file bytes to a string and strip the byte order mark."""
    return F.regexp_replace(data.cast("string"), r"^\x{FEFF}", "")


@remembered
def line_end_of(data: ColumnOrName) -> Column:
    """Detect the line separator (CR or LF) from a file's leading bytes."""
    head = decode_text(F.substring(column(data), 1, HEAD_BYTES))
    return F.when(
        head.rlike(rf"^[\r\n]*+{_UP_TO_LINE_BREAK_PATTERN}\r[^\n]"), "\r"
    ).otherwise("\n")


def split_records(text: Column, line_end: Column) -> Column:
    """Split text into records, dropping line separators and empty lines."""
    pattern = F.when(line_end == "\r", _CR_RECORD_PATTERN).otherwise(RECORD_PATTERN)
    return F.coalesce(F.regexp_extract_all(text, pattern, 0), F.array())


def get_unclosed_field(text: Column) -> Column:
    """Return the text from an unclosed quote onward, or an empty string if there is none."""
    return F.when(
        text.contains('"'), F.regexp_replace(text, _UP_TO_OPEN_FIELD_PATTERN, "")
    ).otherwise("")


def has_unescaped_quote(text: Column) -> Column:
    """Check for a quote that isn't doubled. Only such text can open or close a quoted field."""
    return text.contains('"') & ~text.rlike(rf"^{_INSIDE_QUOTES_PATTERN}\z")


@remembered
def values_of(record: ColumnOrName) -> Column:
    """Split a record into unquoted fields. Most records have no quotes and use a plain split."""
    text = column(record)
    raw_fields = F.regexp_extract_all(
        F.concat(text, F.lit("^")), F.lit(rf"({FIELD_PATTERN})\^"), 1
    )
    return F.when(
        text.contains('"'), F.transform(raw_fields, _unquote_field)
    ).otherwise(F.split(text, r"\^"))


def _unquote_field(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_replace(field, _QUOTED_FIELD_PATTERN, "")
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)
