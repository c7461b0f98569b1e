"""Jobs that process the landing folders where branches deliver their extracts."""

from __future__ import annotations

from dataclasses import dataclass
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import functions as L
from ledgerloom.functions.columns import aggregate
from ledgerloom.functions.measures import MEASURES
from ledgerloom.functions.rules import STANDARD_RULES, Rule
from ledgerloom.operators.extracts import summarize_extracts
from ledgerloom.operators.ledger import is_kept, typed_ledger
from ledgerloom.operators.quality import row_counts
from ledgerloom.operators.summary import compute_segment_totals
from ledgerloom.scaling.joins import lookup_join
from ledgerloom.scaling.staging import materialize
from ledgerloom.settings import (
    DEFAULT_SEGMENT,
    FILE_HEADERS,
    FIELD_TO_HEADER,
    DateRange,
    Segment,
)
from ledgerloom.sources import extracts
from ledgerloom.sources.delimited import read_records
from ledgerloom.sources.files import (
    FILES_PER_READ,
    FileSourceLike,
    FileSource,
    FileTree,
    as_file_source,
)
from ledgerloom.sources.store import Run, Store
from ledgerloom.sources.workbooks import decode_workbooks, load_workbook

PREVIEW_LINES = 5


@dataclass(frozen=True)
class WeeklySummary:
    """Result of the weekly job for one folder. The DataFrames are lazily evaluated."""

    extract_path: str
    column_count: int
    row_counts: DataFrame
    totals: DataFrame
    sheets: DataFrame | None


def summarize_week(
    spark: SparkSession,
    folder: str | PathLike,
    date_range: DateRange,
    segment: Segment = DEFAULT_SEGMENT,
    workbook: str | PathLike | None = None,
    rules: tuple[Rule, ...] = STANDARD_RULES,
    date_formats: tuple[str, ...] = (),
) -> WeeklySummary:
    """Run the weekly job for one folder: load the latest extract, filter and aggregate by vendor.

    If a report `workbook` is given, also validate it and list its sheets, flagging the selected
    one. Raises an error if the folder, extract or workbook is invalid.
    """
    ledger, path = extracts.load_latest_extract(spark, folder)
    totals_df = compute_segment_totals(
        ledger, date_range, segment, FILE_HEADERS, rules, date_formats
    )
    typed_df = typed_ledger(ledger, FILE_HEADERS, rules, date_formats)
    counts_df = row_counts(typed_df, date_range, segment, FILE_HEADERS)
    sheets_df = None if workbook is None else load_workbook(spark, workbook)[0]
    return WeeklySummary(path, len(ledger.columns), counts_df, totals_df, sheets_df)


def summarize_folders(
    spark: SparkSession,
    root: FileSourceLike,
    output: str,
    date_range: DateRange,
    segment: Segment = DEFAULT_SEGMENT,
    rules: tuple[Rule, ...] = STANDARD_RULES,
    date_formats: tuple[str, ...] = (),
) -> Store:
    """Compute vendor summaries for all folders under `root`, isolating failures per folder.

    Writes `summaries`, plus `failures` with the reason for each folder that could not be
    summarized. Reruns upsert both tables by folder, leaving rows for other folders unchanged.
    """
    folders_df, summaries_df = _summarize_latest_extracts(
        spark, root, date_range, segment, rules, date_formats
    )
    failures_df = folders_df.selectExpr(
        "folder", "file_name", "if(status = 'ok', state, status) AS reason"
    ).where("reason != 'sound'")
    store = Store(spark, output)
    with store.commit() as run:
        run.upsert("summaries", summaries_df, ["folder"], clear=folders_df)
        run.upsert("failures", failures_df, ["folder"], clear=folders_df)
    return store


def run_weekly_report(
    spark: SparkSession,
    root: FileSourceLike,
    workbook: FileSource | str | PathLike | None,
    output: str,
    date_range: DateRange,
    segment: Segment = DEFAULT_SEGMENT,
    rules: tuple[Rule, ...] = STANDARD_RULES,
    date_formats: tuple[str, ...] = (),
) -> Store:
    """Run the full weekly job for every folder under `root` and record run metadata.

    Writes each folder's vendor totals to `summaries` and their first rows to `previews`. `runs`
    records the selected extract, its row counts and totals, and the sheets of the shared report
    `workbook`. Extract and workbook errors are recorded in `runs` and do not fail the job. Reruns
    upsert by folder.
    """
    folders_df, summaries_df = _summarize_latest_extracts(
        spark, root, date_range, segment, rules, date_formats
    )
    metric_exprs = {
        "raw_rows": "record_count",
        "raw_columns": "size(header)",
        **{
            name: name
            for name in ("kept_rows", "undated_rows", "vendor_count", *MEASURES)
        },
        "preview": "coalesce(preview, array())",
    }
    ranked_df = summaries_df.selectExpr(
        "*", "row_number() OVER (PARTITION BY folder ORDER BY vendor) AS line_no"
    )
    store = Store(spark, output)
    with store.commit() as run:
        run.upsert("summaries", summaries_df, ["folder"], clear=folders_df)
        first_rows_df = ranked_df.where(f"line_no <= {PREVIEW_LINES}")
        previews_df = run.upsert(
            "previews", first_rows_df, ["folder"], clear=folders_df
        )
        vendor_names_df = aggregate(
            previews_df, ["folder"], "sort_array(collect_list(vendor)) AS preview"
        )
        runs_df = folders_df.join(vendor_names_df, "folder", "left").selectExpr(
            "folder",
            "coalesce(state, status) AS status",
            "file_name",
            *(
                f"if(state = 'sound', {expr}, NULL) AS {name}"
                for name, expr in metric_exprs.items()
            ),
        )
        run.upsert(
            "runs", runs_df.withColumns(_describe_workbook(spark, workbook)), ["folder"]
        )
    return store


def _summarize_latest_extracts(
    spark: SparkSession, root: FileSourceLike, date_range: DateRange, *summary_args
) -> tuple[DataFrame, DataFrame]:
    """Return each folder's `status` with its latest extract's metadata, and the vendor summaries."""
    source = as_file_source(spark, root)
    folders_df = materialize(extracts.get_latest_extracts(source.listing()))
    latest_source = source.only(folders_df.where("file_path IS NOT NULL"))
    files_df, totals_df = summarize_extracts(latest_source, date_range, *summary_args)
    summaries_df = extracts.with_file_columns(totals_df).select(
        "folder", "vendor", "file_name", *MEASURES
    )
    return (
        folders_df.select("folder", "status").join(files_df, "folder", "left"),
        summaries_df,
    )


def _describe_workbook(
    spark: SparkSession, workbook: FileSource | str | PathLike | None
) -> dict[str, Column]:
    metadata = {}
    try:
        if workbook is not None:
            is_source = isinstance(workbook, FileSource)
            source = workbook if is_source else FileTree.of_file(spark, workbook)
            for row in decode_workbooks(source, "none").coalesce(1).take(1):
                metadata = row.asDict() | (
                    {} if is_source else {"file_path": str(workbook)}
                )
    except FileNotFoundError:
        metadata = {"file_path": str(workbook), "status": "absent"}
    sheet_names = metadata.get("sheet_names")
    return {
        "workbook_path": F.lit(metadata.get("file_path")).cast("string"),
        "workbook_status": F.lit(metadata.get("status")).cast("string"),
        "sheet_names": F.lit(sheet_names).cast("array<string>"),
        "picked_sheet": F.lit(
            sheet_names[metadata["picked_index"] - 1] if sheet_names else None
        ).cast("string"),
    }


def aggregate_extracts(
    spark: SparkSession,
    root: FileSourceLike,
    output: str,
    date_range: DateRange | None = None,
    segment: Segment = DEFAULT_SEGMENT,
    rules: tuple[Rule, ...] = STANDARD_RULES,
    date_formats: tuple[str, ...] = (),
) -> Store:
    """Write vendor `totals` for every extract under `root`, optionally limited to `date_range`.

    Older extracts are included. Each file is validated independently and accepted or rejected as
    a whole. `rejected` lists invalid files with their `reason` and, for an `unclosed_quote`, the
    `quote_line` to fix.
    """
    source = extracts.filter_extract_files(as_file_source(spark, root))
    files_df, totals_df = summarize_extracts(
        source, date_range, segment, rules, date_formats
    )
    rejected_df = files_df.where("state != 'sound'").selectExpr(
        "file_path", "state reason", "quote_line"
    )
    store = Store(spark, output)
    with store.commit() as run:
        run.replace("totals", totals_df)
        run.replace("rejected", rejected_df)
    return store


def ingest_archive(
    spark: SparkSession,
    root: FileSourceLike,
    output: str,
    files_per_commit: int = FILES_PER_READ,
    rules: tuple[Rule, ...] = STANDARD_RULES,
    date_formats: tuple[str, ...] = (),
) -> Store:
    """Incrementally ingest extracts under `root` into a typed archive, exactly once across runs.

    Writes `archive`, partitioned by `snapshot_day`; `files`, a log of all processed extracts; and
    `quarantine`, the rejected files with their reasons. Files are committed oldest first in batches
    of `files_per_commit`, so an interrupted run resumes from the last commit. A rejected file is
    retried if it was unreadable or its size has changed, e.g. because it was read mid-copy.
    """
    source = extracts.filter_extract_files(as_file_source(spark, root))
    store = Store(spark, output)
    if store.has("files"):
        pending_df = materialize(
            _filter_unprocessed_files(source.listing(), store.read("files"))
        )
        if pending_df.isEmpty():
            return store
        source = source.only(pending_df)
    snapshot_ts = L.snapshot_timestamp(L.file_name_of("file_path"))
    for batch in source.batches(files_per_commit, [snapshot_ts]):
        with store.commit() as run:
            _ingest_batch(batch, run, rules, date_formats)
    return store


def _filter_unprocessed_files(
    files_df: DataFrame, processed_df: DataFrame
) -> DataFrame:
    not_ingested_df = files_df.join(
        processed_df.where("reason IS NULL"), "file_path", "left_anti"
    )
    rejected_df = processed_df.where("reason != 'unreadable'")
    return not_ingested_df.join(rejected_df, ["file_path", "size_bytes"], "left_anti")


def _ingest_batch(
    batch: FileSource, run: Run, rules: tuple[Rule, ...], date_formats: tuple[str, ...]
) -> None:
    raw_df = read_records(batch, FIELD_TO_HEADER, stored=True)
    file_states_df = extracts.compute_file_states(extracts.count_records(raw_df)).join(
        batch.listing(), "file_path"
    )
    file_log_df = file_states_df.selectExpr(
        "file_path",
        "snapshot_ts",
        "size_bytes",
        "record_count",
        f"{extracts.REJECTION_REASON_SQL} AS reason",
    )
    processed_df = run.append("files", file_log_df)
    rejected_df = processed_df.where("reason IS NOT NULL")
    accepted_df = processed_df.where("reason IS NULL").select(
        "file_path", L.folder_of("file_path").alias("folder"), "snapshot_ts"
    )
    records_df = lookup_join(raw_df.where("is_record"), accepted_df, ["file_path"])
    typed_df = typed_ledger(records_df, rules=rules, date_formats=date_formats).select(
        "*", is_kept()
    )
    archive_df = typed_df.selectExpr(
        "folder",
        "snapshot_ts",
        "txn_day",
        "amount_value",
        "account_code",
        "canonical_type",
        "class_name",
        "vendor",
        "is_kept",
        "date(snapshot_ts) AS snapshot_day",
    )
    run.append("archive", archive_df, partition_by=["snapshot_day"])
    run.upsert("quarantine", rejected_df, ["file_path"], clear=processed_df)
