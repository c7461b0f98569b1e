"""Accounts-payable reporting, controls and audit jobs for Apache Spark.

The top-level API covers the weekly vendor summary end to end. Everything else is in the
subpackages: `functions`, `operators`, `sources`, `jobs`, `streaming`, `models` and `plans`.
"""

from ledgerloom.functions.rules import STANDARD_RULES, Rule
from ledgerloom.jobs.extracts import (
    run_weekly_report,
    summarize_folders,
    summarize_week,
)
from ledgerloom.operators.ledger import filter_ledger, reportable_rows, typed_ledger
from ledgerloom.operators.listings import append_week_column
from ledgerloom.operators.summary import vendor_totals
from ledgerloom.session import build_session
from ledgerloom.settings import (
    FILE_HEADERS,
    TABLE_COLUMNS,
    DateRange,
    LedgerColumns,
    Segment,
)
from ledgerloom.sources.extracts import load_latest_extract, scan_extract
from ledgerloom.sources.store import Store
from ledgerloom.sources.workbooks import load_workbook

__all__ = [
    "FILE_HEADERS",
    "STANDARD_RULES",
    "TABLE_COLUMNS",
    "DateRange",
    "LedgerColumns",
    "Rule",
    "Segment",
    "Store",
    "append_week_column",
    "build_session",
    "filter_ledger",
    "load_latest_extract",
    "load_workbook",
    "reportable_rows",
    "run_weekly_report",
    "scan_extract",
    "summarize_folders",
    "summarize_week",
    "typed_ledger",
    "vendor_totals",
]
