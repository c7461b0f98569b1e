"""Plans for the vendor summary: single date range, multiple ranges and fiscal calendar reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.measures import MEASURES
from ledgerloom.functions.money import MONEY_TOTAL_TYPE
from ledgerloom.jobs import ledger as jobs
from ledgerloom.operators import rankings, sketches, summary, trends
from ledgerloom.plans.inputs import (
    REPORT_FISCAL_WEEK,
    REPORT_FISCAL_YEAR,
    REPORT_WEEK,
    YEAR_TO_DATE,
    fiscal_years,
    resolve_output_folder,
    load_raw_ledger,
    load_reportable_rows,
    load_typed_ledger,
)
from ledgerloom.settings import DateRange
from ledgerloom.sources.files import FileTree
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.workbooks import decode_workbooks


def vendor_totals(
    spark: SparkSession, tables: str, days: DateRange = REPORT_WEEK
) -> DataFrame:
    """Report each vendor's accrued purchases, adjustments, bills and payments for a week."""
    return summary.compute_segment_totals(load_raw_ledger(spark, tables), days)


def preview_vendors(
    spark: SparkSession, tables: str, days: DateRange = REPORT_WEEK
) -> DataFrame:
    """Return the first five rows of the weekly summary."""
    in_range_df = load_reportable_rows(spark, tables).where(days.holds())
    return summary.preview_vendors(summary.sum_by_vendor(in_range_df))


def sum_by_vendor(spark: SparkSession, tables: str) -> DataFrame:
    """Sum the four measures by vendor over the whole ledger, with no segment or date filter."""
    return summary.sum_by_vendor(load_typed_ledger(spark, tables))


def project_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return the segment's summary across all dates, with the report's column headers."""
    return summary.project_summary(
        summary.sum_by_vendor(load_reportable_rows(spark, tables))
    )


def order_by_vendor(
    spark: SparkSession, tables: str, days: DateRange = YEAR_TO_DATE
) -> DataFrame:
    """Return the year-to-date summary with its rows numbered in report order."""
    in_range_df = load_reportable_rows(spark, tables).where(days.holds())
    return summary.number_vendors(summary.sum_by_vendor(in_range_df))


def requested_range_totals(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compute summaries for a batch of requests, each with its own date range and segment."""
    requests_df = read_table(spark, tables, "report_requests")
    store = jobs.process_summary_requests(
        load_raw_ledger(spark, tables),
        requests_df,
        resolve_output_folder(spark, output),
    )
    return store.read("totals")


def vendor_weekly_totals(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Backfill the summary of every fiscal week into one table, and read it back."""
    store = jobs.backfill_weekly_totals(
        load_raw_ledger(spark, tables),
        fiscal_years(spark, tables),
        resolve_output_folder(spark, output),
    )
    return store.read("weekly_totals")


def export_summary_workbooks(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write each fiscal week's summary as a spreadsheet, and read the files back."""
    store = jobs.export_summary_workbooks(
        load_raw_ledger(spark, tables),
        fiscal_years(spark, tables),
        resolve_output_folder(spark, output),
    )
    data_rows_df = decode_workbooks(FileTree(spark, store.folder("workbooks"))).where(
        "row_index > 1"
    )
    return data_rows_df.selectExpr(
        "bigint(regexp_extract(file_path, '^FY(.+)_W')) AS fiscal_year",
        "sheet_name",
        "row_index",
        "cells[0].cell_text AS vendor",
        *[
            f"CAST(cells[{i}].cell_text AS {MONEY_TOTAL_TYPE}) AS {measure}"
            for i, measure in enumerate(MEASURES, 1)
        ],
    )


def segment_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate the measures by merch type, category and fiscal year, with all subtotals."""
    return trends.segment_cube(
        load_typed_ledger(spark, tables), fiscal_years(spark, tables)
    )


def fiscal_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up segment measures by fiscal week, period, quarter and year, with year-to-date net."""
    return trends.fiscal_rollup(
        load_reportable_rows(spark, tables), fiscal_years(spark, tables)
    )


def vendor_balance_rollforward(
    spark: SparkSession, tables: str, as_of: date = REPORT_WEEK.end
) -> DataFrame:
    """Compute each vendor's opening balance, movements and closing balance per fiscal period."""
    calendar_df = fiscal_years(spark, tables)
    return trends.vendor_balance_rollforward(
        load_reportable_rows(spark, tables), calendar_df, as_of
    )


def vendor_year_over_year(
    spark: SparkSession,
    tables: str,
    year: int = REPORT_FISCAL_YEAR,
    through_week: int = REPORT_FISCAL_WEEK,
) -> DataFrame:
    """Compare each vendor's year-to-date bills and payments with the same weeks a year earlier."""
    calendar_df = fiscal_years(spark, tables)
    return trends.vendor_year_over_year(
        load_reportable_rows(spark, tables), calendar_df, year, through_week
    )


def weekly_bill_spikes(spark: SparkSession, tables: str) -> DataFrame:
    """Find the weeks in which a regular vendor billed far above its trailing-quarter baseline."""
    return trends.weekly_bill_spikes(load_reportable_rows(spark, tables))


def top_vendors_by_period(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten vendors by billed amount in each fiscal period."""
    return rankings.top_vendors_by_period(
        load_reportable_rows(spark, tables), fiscal_years(spark, tables)
    )


def vendor_concentration(spark: SparkSession, tables: str) -> DataFrame:
    """Rank all vendors by billed amount and assign A, B and C tiers by cumulative share."""
    return rankings.vendor_concentration(load_reportable_rows(spark, tables))


def approx_distinct_vendors(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct vendor and document counts per week and quarter from stored sketches."""
    store = jobs.store_weekly_sketches(
        load_raw_ledger(spark, tables), resolve_output_folder(spark, output)
    )
    return sketches.estimate_trailing_distinct(store.read("weekly_sketches"))


def approx_amount_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate transaction amount quantiles per fiscal year and class."""
    return sketches.estimate_amount_quantiles(
        load_reportable_rows(spark, tables), fiscal_years(spark, tables)
    )


def heavy_hitter_vendors(spark: SparkSession, tables: str) -> DataFrame:
    """Find the vendors that account for at least one percent of the ledger's rows."""
    return sketches.heavy_hitter_vendors(load_raw_ledger(spark, tables))
