"""Accounts payable queries for open items, bill settlement and audit tests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import (
    audit,
    documents,
    lump_payments,
    settlements,
    vendor_names,
)
from ledgerloom.plans.inputs import REPORT_WEEK, load_raw_ledger, load_typed_ledger


def open_bill_aging(
    spark: SparkSession, tables: str, as_of: date = REPORT_WEEK.end
) -> DataFrame:
    """Bucket each vendor's unpaid bills by days past due and report its overpayments."""
    return settlements.open_bill_aging(load_typed_ledger(spark, tables), as_of)


def cash_requirements(
    spark: SparkSession, tables: str, as_of: date = REPORT_WEEK.end
) -> DataFrame:
    """Group each vendor's open bills by upcoming due week, for planning payment runs."""
    return settlements.cash_requirements(load_typed_ledger(spark, tables), as_of)


def payment_exceptions(spark: SparkSession, tables: str) -> DataFrame:
    """Find duplicate payments, overpayments, vendor mismatches and payments without a bill."""
    return settlements.payment_exceptions(load_typed_ledger(spark, tables))


def unbilled_receipts(
    spark: SparkSession, tables: str, as_of: date = REPORT_WEEK.end
) -> DataFrame:
    """Find purchase orders whose receipts and bills don't net to zero."""
    return settlements.unbilled_receipts(load_typed_ledger(spark, tables), as_of)


def open_prepayments(
    spark: SparkSession, tables: str, as_of: date = REPORT_WEEK.end
) -> DataFrame:
    """Find prepayments that have a remaining balance or were over-applied."""
    return settlements.open_prepayments(load_typed_ledger(spark, tables), as_of)


def days_to_pay(spark: SparkSession, tables: str) -> DataFrame:
    """Compute days to pay and late payment frequency for each vendor."""
    return settlements.days_to_pay(load_typed_ledger(spark, tables))


def fifo_payment_allocation(spark: SparkSession, tables: str) -> DataFrame:
    """Allocate each vendor's payments to its charges in FIFO order."""
    return settlements.fifo_payment_allocation(load_typed_ledger(spark, tables))


def match_lump_payments(
    spark: SparkSession,
    tables: str,
    max_chance: float = lump_payments.MAX_CHANCE,
    max_rivals: int = lump_payments.MAX_RIVALS,
    block_items: int = lump_payments.BLOCK_ITEMS,
) -> DataFrame:
    """Match payments that have no bill reference to the open bills they settled."""
    limits = max_chance, max_rivals, block_items
    return lump_payments.match_lump_payments(load_typed_ledger(spark, tables), *limits)


def duplicate_bills(spark: SparkSession, tables: str) -> DataFrame:
    """Find likely duplicate bills: those with the same vendor and amount within a week."""
    return audit.duplicate_bills(load_typed_ledger(spark, tables))


def unreversed_adjustments(spark: SparkSession, tables: str) -> DataFrame:
    """Find adjustments left unmatched after one-to-one matching with reversals."""
    return audit.unreversed_adjustments(load_typed_ledger(spark, tables))


def dormant_vendor_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Find vendors reactivated after six months of inactivity, and payments made soon after."""
    return audit.find_dormant_vendor_activity(load_typed_ledger(spark, tables))


def amount_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Find postings with unusually large amounts for their vendor and class."""
    return audit.amount_outliers(load_typed_ledger(spark, tables))


def monetary_unit_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Draw a deterministic audit sample of payments, weighted by amount."""
    return audit.monetary_unit_sample(load_typed_ledger(spark, tables))


def document_families(spark: SparkSession, tables: str) -> DataFrame:
    """Group linked receipts, bills, credits, payments and journals into document families."""
    return documents.document_families(load_raw_ledger(spark, tables))


def journal_chains(spark: SparkSession, tables: str) -> DataFrame:
    """Trace each journal through its reversals and repostings to the root of its chain."""
    return documents.journal_chains(load_raw_ledger(spark, tables))


def vendor_name_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster name variants that split a vendor across summary rows, with their combined net."""
    return vendor_names.vendor_name_clusters(load_typed_ledger(spark, tables))


def similar_vendor_names(spark: SparkSession, tables: str) -> DataFrame:
    """Find pairs of similar vendor names that may be duplicate records for one supplier."""
    return vendor_names.similar_vendor_names(load_raw_ledger(spark, tables))
