"""Jobs that process a single raw ledger table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.measures import MEASURES, SUMMARY_HEADINGS, sum_where
from ledgerloom.operators import quality, sketches, summary, trends
from ledgerloom.operators.calendar import build_fiscal_weeks
from ledgerloom.operators.ledger import filter_ledger, reportable_rows, typed_ledger
from ledgerloom.scaling.staging import materialize
from ledgerloom.settings import DEFAULT_SEGMENT, Segment
from ledgerloom.sources.csv_files import write_csv
from ledgerloom.sources.store import Store
from ledgerloom.sources.workbooks import write_workbooks
from ledgerloom.sources.xlsx import MAX_ROWS

_WEEK_KEYS = ["fiscal_year", "fiscal_week"]


def export_filtered_ledger(
    ledger: DataFrame, output: str, segment: Segment = DEFAULT_SEGMENT
) -> Store:
    """Export the segment's rows as CSV files to `Store.folder("filtered_ledger")`.

    Reruns replace the entire export atomically, after all files have been written.
    """
    store = Store(ledger.sparkSession, output)
    with store.commit() as run:
        write_csv(filter_ledger(ledger, segment), run.replace_folder("filtered_ledger"))
    return store


def quarantine_rows(
    ledger: DataFrame, output: str, segment: Segment = DEFAULT_SEGMENT
) -> Store:
    """Split a ledger into `quarantine` and `clean`, and count rejections in `reason_counts`."""
    validated_df = quality.with_rejection_reasons(ledger, segment)
    store = Store(ledger.sparkSession, output)
    with store.commit() as run:
        run.replace("clean", validated_df.where("size(reasons) = 0").drop("reasons"))
        quarantined_df = run.replace(
            "quarantine", validated_df.where("size(reasons) > 0")
        )
        run.replace("reason_counts", quality.count_rejection_reasons(quarantined_df))
    return store


def backfill_weekly_totals(
    ledger: DataFrame,
    fiscal_years: DataFrame,
    output: str,
    weeks: Collection[tuple[int, int]] | None = None,
    only_missing: bool = False,
    segment: Segment = DEFAULT_SEGMENT,
) -> Store:
    """Write each fiscal week's vendor summary to `weekly_totals`, partitioned by week.

    If `weeks` is given as (year, week) pairs, only those partitions are overwritten, even if the
    new result is empty. `only_missing` skips weeks that are already stored. `coverage` counts the
    reportable rows that fall outside the fiscal calendar.
    """
    spark = ledger.sparkSession
    reportable_df = reportable_rows(typed_ledger(ledger), segment)
    totals_df = materialize(trends.vendor_weekly_totals(reportable_df, fiscal_years))
    coverage_df = totals_df.selectExpr(
        "coalesce(sum(row_count), 0) AS reportable_rows",
        f"{sum_where('fiscal_year IS NULL', 'row_count')} AS rows_without_fiscal_year",
    )
    week_filter = F.col("fiscal_year").isNotNull()
    if weeks is not None:
        week_filter = F.expr("fiscal_year * 100 + fiscal_week").isin(
            [y * 100 + w for y, w in weeks]
        )
    updates_df = totals_df.where(week_filter).drop("row_count")
    weeks_to_clear_df = build_fiscal_weeks(fiscal_years).where(week_filter)
    store = Store(spark, output)
    if only_missing and store.has("weekly_totals"):
        existing_weeks_df = store.read("weekly_totals").select(*_WEEK_KEYS).distinct()
        updates_df = updates_df.join(existing_weeks_df, _WEEK_KEYS, "left_anti")
        weeks_to_clear_df = None
    repartitioned_df = updates_df.repartitionByRange(
        spark.sparkContext.defaultParallelism, *_WEEK_KEYS, "vendor"
    )
    with store.commit() as run:
        run.upsert(
            "weekly_totals",
            repartitioned_df,
            _WEEK_KEYS,
            clear=weeks_to_clear_df,
            partition_by=_WEEK_KEYS,
        )
        run.replace("coverage", coverage_df)
    return store


def export_summary_workbooks(
    ledger: DataFrame,
    fiscal_years: DataFrame,
    output: str,
    segment: Segment = DEFAULT_SEGMENT,
    max_rows: int = MAX_ROWS,
) -> Store:
    """Export each fiscal week's summary, rounded to cents, to a file such as `FY2025_W29.xlsx`.

    Files are written to `Store.folder("workbooks")` and replaced atomically on rerun. Raises
    SheetTooLongError without committing if a week's vendor count exceeds the sheet row limit.
    """
    reportable_df = reportable_rows(typed_ledger(ledger), segment)
    totals_df = trends.vendor_weekly_totals(reportable_df, fiscal_years)
    sheet_rows_df = totals_df.where("fiscal_year IS NOT NULL").selectExpr(
        "format_string('FY%d_W%02d.xlsx', fiscal_year, fiscal_week) AS file_name",
        "week_label AS sheet_name",
        "vendor",
        *[f"round({measure}, 2) AS {measure}" for measure in MEASURES],
    )
    store = Store(ledger.sparkSession, output)
    with store.commit() as run:
        write_workbooks(
            sheet_rows_df, run.replace_folder("workbooks"), SUMMARY_HEADINGS, max_rows
        )
    return store


def process_summary_requests(
    ledger: DataFrame, requests: DataFrame, output: str
) -> Store:
    """Write summaries for valid requests to `totals`, and invalid requests to `refused`."""
    validated_df = summary.validate_requests(requests)
    rejected_df = validated_df.where("refusal IS NOT NULL").selectExpr(
        "request_id", "start_text", "end_text", "refusal AS reason"
    )
    store = Store(ledger.sparkSession, output)
    with store.commit() as run:
        run.replace(
            "totals", summary.requested_range_totals(typed_ledger(ledger), validated_df)
        )
        run.replace("refused", rejected_df)
    return store


def store_weekly_sketches(
    ledger: DataFrame, output: str, segment: Segment = DEFAULT_SEGMENT
) -> Store:
    """Upsert `weekly_sketches`, used for distinct counts over any weeks without a ledger scan.

    Sketches for weeks present in the ledger are replaced; other weeks are unchanged.
    """
    sketches_df = sketches.weekly_sketches(
        reportable_rows(typed_ledger(ledger), segment)
    )
    store = Store(ledger.sparkSession, output)
    with store.commit() as run:
        run.upsert("weekly_sketches", sketches_df, ["week_start"])
    return store
