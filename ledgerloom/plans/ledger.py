"""Queries that clean, filter and classify ledger rows, as full steps and individual transforms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom import functions as L
from ledgerloom.functions.measures import MEASURES
from ledgerloom.jobs import ledger as jobs
from ledgerloom.operators import ledger as ops
from ledgerloom.plans.inputs import (
    REPORT_WEEK,
    resolve_output_folder,
    load_raw_ledger,
    load_reportable_rows,
)
from ledgerloom.settings import DEFAULT_SEGMENT, CORE_FIELDS, DateRange, Segment
from ledgerloom.sources.csv_files import read_csv


def filter_ledger(
    spark: SparkSession, tables: str, segment: Segment = DEFAULT_SEGMENT
) -> DataFrame:
    """Return a segment's non-zero rows, with the amount parsed as a number."""
    return ops.filter_ledger(load_raw_ledger(spark, tables), segment)


def export_filtered_ledger(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export the filtered ledger to CSV and read back its main columns."""
    return export_csv(spark, tables, output).select(
        "line_id", *CORE_FIELDS, "doc_number", "memo"
    )


def export_csv(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export the filtered ledger to CSV and read back all columns to show a lossless round trip."""
    ledger = load_raw_ledger(spark, tables)
    store = jobs.export_filtered_ledger(ledger, resolve_output_folder(spark, output))
    return read_csv(
        spark, store.folder("filtered_ledger"), ops.filter_ledger(ledger).schema
    )


def parse_ledger_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each row's amount, date and account into typed values, with null if parsing fails."""
    return load_raw_ledger(spark, tables).select(
        "line_id",
        L.parse_amount("amount").alias("amount_value"),
        L.parse_amount_or_zero("amount").alias("amount_or_zero"),
        L.parse_day("txn_date").alias("txn_day"),
        L.account_code("gl_account").alias("account_code"),
    )


def classify_transactions(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each row by rule precedence and put its amount in that class's measure column."""
    rows = ops.with_class(load_raw_ledger(spark, tables)).withColumn(
        "amount_value", L.parse_amount("amount")
    )
    return ops.with_class_measures(rows).select(
        "line_id", "account_code", "canonical_type", "class_name", *MEASURES
    )


def filter_nonzero_amount(spark: SparkSession, tables: str) -> DataFrame:
    """Return rows from any segment with a numeric, non-zero amount."""
    return ops.filter_nonzero_amount(load_raw_ledger(spark, tables)).select(
        "line_id", "vendor_name", "amount"
    )


def filter_exact(
    spark: SparkSession, tables: str, segment: Segment = DEFAULT_SEGMENT
) -> DataFrame:
    """Return rows whose merch type exactly matches the segment's."""
    rows = ops.filter_exact(
        load_raw_ledger(spark, tables), "merch_type", segment.merch_type
    )
    return rows.select("line_id", *CORE_FIELDS)


def filter_folded(
    spark: SparkSession, tables: str, segment: Segment = DEFAULT_SEGMENT
) -> DataFrame:
    """Return rows in the segment's category, ignoring case and surrounding whitespace."""
    rows = ops.filter_folded(
        load_raw_ledger(spark, tables), "category", segment.category
    )
    return rows.select("line_id", *CORE_FIELDS)


def filter_date_range(
    spark: SparkSession, tables: str, days: DateRange = REPORT_WEEK
) -> DataFrame:
    """Return rows dated within an inclusive date range."""
    return ops.filter_date_range(load_raw_ledger(spark, tables), days).select(
        "line_id", *CORE_FIELDS
    )


def rule_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Flag the rules that each row matches, before precedence is applied."""
    match_flags = [
        L.rule_matches("account_code", "canonical_type", rule).alias(
            f"fits_{rule.class_name}"
        )
        for rule in L.STANDARD_RULES
    ]
    return ops.with_class(load_raw_ledger(spark, tables)).select(
        "line_id", *match_flags
    )


def is_adjustment(spark: SparkSession, tables: str) -> DataFrame:
    """Flag journal rows whose account is missing or is not a bill account."""
    adjustment_flag = L.is_adjustment("account_code", "canonical_type").alias(
        "is_adjustment"
    )
    return ops.with_class(load_raw_ledger(spark, tables)).select(
        "line_id", "gl_account", "txn_type", adjustment_flag
    )


def spread_by_class(spark: SparkSession, tables: str) -> DataFrame:
    """Return the vendor summary's detail rows, with each amount in one of the four measures."""
    rows = ops.with_class_measures(load_reportable_rows(spark, tables))
    return rows.select("line_id", "vendor", "txn_day", *MEASURES)


def parse_amount(spark: SparkSession, tables: str) -> DataFrame:
    """Return each raw amount with its parsed value."""
    parsed_amount = L.parse_amount("amount").alias("amount_value")
    return load_raw_ledger(spark, tables).select("line_id", "amount", parsed_amount)


def parse_amount_or_zero(spark: SparkSession, tables: str) -> DataFrame:
    """Return each raw amount with its parsed value, or 0 if it is missing or invalid."""
    parsed_amount = L.parse_amount_or_zero("amount").alias("amount_or_zero")
    return load_raw_ledger(spark, tables).select("line_id", "amount", parsed_amount)


def parse_day(spark: SparkSession, tables: str) -> DataFrame:
    """Return each raw transaction date and due date with its parsed date."""
    return load_raw_ledger(spark, tables).select(
        "line_id",
        "txn_date",
        L.parse_day("txn_date").alias("txn_day"),
        "due_date",
        L.parse_day("due_date").alias("due_day"),
    )


def account_code(spark: SparkSession, tables: str) -> DataFrame:
    """Return each raw GL account with its five-digit code."""
    code = L.account_code("gl_account").alias("account_code")
    return load_raw_ledger(spark, tables).select("line_id", "gl_account", code)


def normalize_text(spark: SparkSession, tables: str) -> DataFrame:
    """Trim, lowercase and collapse whitespace in the free-text fields."""
    fields = ("txn_type", "vendor_name", "category", "memo")
    return load_raw_ledger(spark, tables).select(
        "line_id", *[L.normalize_text(f).alias(f) for f in fields]
    )


def canonical_type(spark: SparkSession, tables: str) -> DataFrame:
    """Return each raw transaction type with the canonical form used by the rules."""
    normalized_type = L.canonical_type("txn_type").alias("canonical_type")
    return load_raw_ledger(spark, tables).select("line_id", "txn_type", normalized_type)
