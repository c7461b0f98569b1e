"""Column functions that extract metadata from file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.columns import ColumnOrName, column, remembered

# Matches the full file name of a ledger extract and captures its yyyyMMdd_HHmmss timestamp.
EXTRACT_NAME_PATTERN = r"^AP_Analysis_Report_(\d{8}_\d{6})\.csv\z"

_TIMESTAMP_PATTERN = r"((?!0000)\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)"


@remembered
def folder_of(path: ColumnOrName) -> Column:
    """Return the path before the last slash, or an empty string if there is no slash."""
    return F.regexp_extract(column(path), r"(?s)^(.*)/", 1)


@remembered
def file_name_of(path: ColumnOrName) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(column(path), "/", -1)


@remembered
def is_extract(file_name: ColumnOrName) -> Column:
    """Check whether the full file name matches the extract naming pattern (case-sensitive)."""
    return column(file_name).rlike(EXTRACT_NAME_PATTERN)


@remembered
def snapshot_timestamp(file_name: ColumnOrName) -> Column:
    """Parse the timestamp in an extract's file name; null for other files or invalid timestamps."""
    digits = F.get(
        F.regexp_extract_all(column(file_name), F.lit(EXTRACT_NAME_PATTERN), 1), 0
    )
    return F.regexp_replace(digits, _TIMESTAMP_PATTERN, "$1-$2-$3 $4:$5:$6").try_cast(
        "timestamp_ntz"
    )
