"""Queries over one report folder's successive full extracts, stored in `ledger_snapshots`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs import snapshots as jobs
from ledgerloom.operators import snapshots as ops
from ledgerloom.operators.summary import compute_segment_totals
from ledgerloom.plans.inputs import REPORT_WEEK, resolve_output_folder
from ledgerloom.settings import DateRange
from ledgerloom.sources.tables import read_table


def _load_snapshot_records(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "ledger_snapshots")


def newest_snapshot_summary(
    spark: SparkSession, tables: str, days: DateRange = REPORT_WEEK
) -> DataFrame:
    """Compute the weekly vendor summary from the folder's latest extract."""
    return compute_segment_totals(
        ops.get_latest_snapshot_records(_load_snapshot_records(spark, tables)), days
    )


def snapshot_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Return the lines added, removed or changed between consecutive extracts."""
    return ops.snapshot_diff(_load_snapshot_records(spark, tables))


def restated_weeks(spark: SparkSession, tables: str) -> DataFrame:
    """Find completed weeks whose vendor totals changed in a later extract."""
    return ops.restated_weeks(_load_snapshot_records(spark, tables))


def merge_snapshots(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Merge all extracts into a table of current lines and return it."""
    store = jobs.merge_snapshots(
        _load_snapshot_records(spark, tables), resolve_output_folder(spark, output)
    )
    return store.read("current_lines").drop("changes")


def ledger_line_history(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build a table of each line's version history from the extracts and return it."""
    store = jobs.write_line_history(
        _load_snapshot_records(spark, tables), resolve_output_folder(spark, output)
    )
    return store.read("line_history")


def upsert_weekly_report(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run the weekly job on each extract, and return every week as it was reported."""
    store = jobs.update_weekly_reports(
        _load_snapshot_records(spark, tables), resolve_output_folder(spark, output)
    )
    return store.read("weekly_report")
