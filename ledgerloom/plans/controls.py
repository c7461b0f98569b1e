"""Data quality checks for the ledger, the classification rules and the summary's exclusions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs import ledger as jobs
from ledgerloom.operators import quality, rule_review
from ledgerloom.plans.inputs import (
    REPORT_WEEK,
    load_nonzero_segment_rows,
    resolve_output_folder,
    load_raw_ledger,
    load_reportable_rows,
    load_typed_ledger,
)
from ledgerloom.settings import CORE_FIELDS, DateRange
from ledgerloom.sources.tables import read_table


def row_counts(
    spark: SparkSession, tables: str, days: DateRange = REPORT_WEEK
) -> DataFrame:
    """Count the rows remaining after each of the weekly job's filters."""
    return quality.row_counts(load_typed_ledger(spark, tables), days)


def quarantine_ledger_rows(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid rows that the weekly job would silently drop, and record the reasons."""
    store = jobs.quarantine_rows(
        load_raw_ledger(spark, tables), resolve_output_folder(spark, output)
    )
    return store.read("quarantine").select("line_id", "reasons", *CORE_FIELDS)


def ledger_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile each text column for missing, distinct, padded and most frequent values."""
    return quality.profile_text_columns(load_raw_ledger(spark, tables))


def control_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Compute weekly control totals that assign every amount to a measure or exclusion reason."""
    return quality.control_totals(load_typed_ledger(spark, tables))


def repeated_line_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Measure the impact of duplicate export lines on each vendor's weekly totals."""
    return quality.repeated_line_impact(load_reportable_rows(spark, tables))


def late_entry_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Measure the late-arriving entries that a summary run right after each week would miss."""
    return quality.late_entry_impact(load_reportable_rows(spark, tables))


def rule_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Return each observed combination of account and type with its class and amount."""
    return rule_review.rule_coverage(load_nonzero_segment_rows(spark, tables))


def type_alias_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """Suggest aliases for unrecognized transaction types and report what each would recover."""
    return rule_review.type_alias_candidates(load_nonzero_segment_rows(spark, tables))


def rule_change_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Report the reclassifications that each draft rule set would cause."""
    draft_rules = read_table(spark, tables, "rule_drafts")
    return rule_review.rule_change_impact(
        load_reportable_rows(spark, tables), draft_rules
    )
