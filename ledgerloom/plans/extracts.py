"""Queries over all branches' drop folders, whose files are stored in the `extract_files` table.

The underlying jobs and functions also accept a filesystem root folder in place of the table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.dates import DATE_FORMS
from ledgerloom.functions.measures import SUMMARY_HEADINGS
from ledgerloom.jobs import extracts as jobs
from ledgerloom.operators import extracts as ops
from ledgerloom.plans.inputs import REPORT_WEEK, files, resolve_output_folder
from ledgerloom.settings import DateRange
from ledgerloom.sources import extracts
from ledgerloom.sources.files import FileSource, FileTable
from ledgerloom.sources.store import Store
from ledgerloom.sources.tables import read_table


def _get_extract_source(spark: SparkSession, tables: str) -> FileSource:
    return files(spark, tables, "extract_files")


def _run_weekly_report(
    spark: SparkSession, tables: str, days: DateRange, output: str | None
) -> Store:
    """Run the weekly job, using the latest file in `workbook_files` as the report workbook."""
    workbook_files = read_table(spark, tables, "workbook_files")
    latest_path = workbook_files.selectExpr(
        "max(struct(modified_at, file_path)).file_path"
    ).first()[0]
    workbook = FileTable(workbook_files.where(workbook_files.file_path == latest_path))
    source = _get_extract_source(spark, tables)
    return jobs.run_weekly_report(
        spark, source, workbook, resolve_output_folder(spark, output), days
    )


def weekly_report_run(
    spark: SparkSession,
    tables: str,
    days: DateRange = REPORT_WEEK,
    output: str | None = None,
) -> DataFrame:
    """Run the weekly job and return its log: extract used, row counts, totals, preview, sheets."""
    return _run_weekly_report(spark, tables, days, output).read("runs")


def weekly_vendor_summary(
    spark: SparkSession,
    tables: str,
    days: DateRange = REPORT_WEEK,
    output: str | None = None,
) -> DataFrame:
    """Run the weekly job from raw files and return each folder's final vendor summary."""
    summaries = _run_weekly_report(spark, tables, days, output).read("summaries")
    return summaries.drop("file_name").withColumnsRenamed(SUMMARY_HEADINGS)


def weekly_summary_by_folder(
    spark: SparkSession,
    tables: str,
    days: DateRange = REPORT_WEEK,
    output: str | None = None,
) -> DataFrame:
    """Compute each folder's weekly vendor summary from its latest extract."""
    source = _get_extract_source(spark, tables)
    store = jobs.summarize_folders(
        spark, source, resolve_output_folder(spark, output), days
    )
    return store.read("summaries")


def ingest_extract_archive(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Ingest all valid extracts, including historical ones, into a typed archive and return it."""
    store = jobs.ingest_archive(
        spark, _get_extract_source(spark, tables), resolve_output_folder(spark, output)
    )
    return store.read("archive").drop("snapshot_day")


def load_latest_extract(spark: SparkSession, tables: str) -> DataFrame:
    """Load the records of each folder's latest extract as strings, with the source file path."""
    return extracts.load_latest_extracts(_get_extract_source(spark, tables))


def scan_extract(spark: SparkSession, tables: str) -> DataFrame:
    """Load the records of every readable extract as strings."""
    return extracts.load_extracts(_get_extract_source(spark, tables))


def extract_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Audit each extract for missing columns, records with extra fields and schema drift."""
    return extracts.audit_extracts(_get_extract_source(spark, tables))


def extract_date_forms(
    spark: SparkSession,
    tables: str,
    days: DateRange = REPORT_WEEK,
    forms: Mapping[str, Sequence[str]] = DATE_FORMS,
) -> DataFrame:
    """Report the rows and amounts the summary would silently drop, by extract and date format."""
    return ops.summarize_date_formats(_get_extract_source(spark, tables), days, forms)


def snapshot_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """List the extracts in all folders, ranked by the timestamp in their file names."""
    return extracts.snapshot_catalog(_get_extract_source(spark, tables).listing())


def latest_snapshot(
    spark: SparkSession, tables: str, days: DateRange = REPORT_WEEK
) -> DataFrame:
    """Return each folder's latest extract with a staleness flag, or the reason none is usable."""
    return extracts.get_latest_extracts(
        _get_extract_source(spark, tables).listing()
    ).selectExpr(
        "folder",
        "status",
        "file_name",
        "snapshot_ts",
        f"date(snapshot_ts) <= DATE '{days.end}' AS is_stale",
        "extract_count",
    )


def snapshot_timestamp(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the timestamp in each file name, giving null for non-extracts or invalid timestamps."""
    listing = _get_extract_source(spark, tables).listing()
    return extracts.with_file_columns(listing).select("file_path", "snapshot_ts")
