"""Streaming queries that process all available input, then stop. Reuse `output` to resume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans.inputs import REPORT_WEEK, resolve_output_folder
from ledgerloom.settings import DateRange
from ledgerloom.sources.store import Store
from ledgerloom.sources.tables import stream_table
from ledgerloom.streaming import files, ledger, snapshots
from ledgerloom.streaming.runner import await_queries


def stream_latest_snapshot_totals(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Maintain weekly vendor totals, overwriting them as newer extracts arrive."""
    output = resolve_output_folder(spark, output)
    records = stream_table(spark, tables, "ledger_snapshots")
    await_queries(snapshots.start_latest_snapshot_totals(records, output))
    return Store(spark, output).read("totals")


def stream_folder_summaries(
    spark: SparkSession,
    tables: str,
    days: DateRange = REPORT_WEEK,
    output: str | None = None,
) -> DataFrame:
    """Maintain each folder's totals for the week from its latest valid extract."""
    output = resolve_output_folder(spark, output)
    extract_stream = stream_table(spark, tables, "extract_files")
    await_queries(files.start_folder_summaries(spark, extract_stream, output, days))
    return Store(spark, output).read("folders")


def stream_workbook_intake(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Validate each new workbook once, ingest its selected sheet and return the intake log."""
    output = resolve_output_folder(spark, output)
    await_queries(
        files.start_workbook_intake(
            spark, stream_table(spark, tables, "workbook_files"), output
        )
    )
    return Store(spark, output).read("intake_log")


def stream_weekly_vendor_totals(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Aggregate totals by vendor and week, dropping late lines entered after the week closed."""
    output = resolve_output_folder(spark, output)
    await_queries(
        ledger.start_weekly_totals(stream_table(spark, tables, "ap_ledger"), output)
    )
    return Store(spark, output).read("weekly_totals")


def stream_distinct_lines(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the ledger stream into a typed and classified table with one row per line."""
    output = resolve_output_folder(spark, output)
    await_queries(
        ledger.start_distinct_lines(stream_table(spark, tables, "ap_ledger"), output)
    )
    return Store(spark, output).read("lines").drop("entered_month")


def stream_bill_payments(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Join bills to payments entered within 60 days, keeping unmatched bills."""
    output = resolve_output_folder(spark, output)
    await_queries(
        ledger.start_bill_payments(stream_table(spark, tables, "ap_ledger"), output)
    )
    return Store(spark, output).read("bill_payments")


def stream_vendor_balances(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Track each vendor's running balance and peak balance, including backdated lines."""
    output = resolve_output_folder(spark, output)
    await_queries(
        ledger.start_vendor_balances(stream_table(spark, tables, "ap_ledger"), output)
    )
    return Store(spark, output).read("balances")
