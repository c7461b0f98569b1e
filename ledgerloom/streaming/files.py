"""Streaming jobs that ingest files as they arrive.

`files` is a folder to watch, or a streaming DataFrame with `file_path` and `file_bytes`. Each path
is ingested once. When watching a folder, a file that could not be opened is retried on every poll.
Any other rejected file is retried when its size changes, e.g. if it was read mid-copy.
"""

from __future__ import annotations

from collections.abc import Callable
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.columns import aggregate
from ledgerloom.functions.filenames import EXTRACT_NAME_PATTERN
from ledgerloom.functions.measures import MEASURES
from ledgerloom.functions.rules import STANDARD_RULES, Rule
from ledgerloom.operators.extracts import summarize_extracts
from ledgerloom.operators.workbooks import intake_log
from ledgerloom.scaling.staging import materialize
from ledgerloom.settings import DEFAULT_SEGMENT, DateRange, Segment
from ledgerloom.sources.extracts import (
    FILE_COLUMNS,
    REJECTION_REASON_SQL,
    filter_extract_files,
)
from ledgerloom.sources.files import FILES_PER_READ, FileSource, FileTable, FileTree
from ledgerloom.sources.store import Run, Store
from ledgerloom.sources.workbooks import (
    WORKBOOK_PATTERN,
    get_cells,
    decode_workbooks,
    get_file_statuses,
)
from ledgerloom.streaming.runner import start_polling, start_stream

_PATH_KEY = ["file_path"]

# File size at rejection. NULL for failures unrelated to the content, so those are always retried.
_REJECTED_SIZE_EXPR = (
    "if(reason IN ('unreadable', 'locked', 'absent'), NULL, size_bytes) AS refused_size"
)


def _start_file_watcher(
    spark: SparkSession,
    files: DataFrame | str | PathLike,
    pattern: str,
    output: str,
    log_table: str,
    process_files: Callable[[FileSource, Run], DataFrame],
    interval: str | None,
) -> StreamingQuery:
    """Call `process_files` on batches of files not yet in `log_table`, with one commit per batch.

    `process_files` returns the `file_path` and `reason` of rejected files, and must overwrite its
    previous output for a retried file. A folder is listed once per poll, regardless of the number
    of batches. Spark's file stream source is not used because it skips empty and hidden files.
    """

    def get_pending_files(source: FileSource, store: Store) -> FileSource:
        if not store.has(log_table):
            return source
        pending_df = source.listing().join(
            store.read(log_table), _PATH_KEY, "left_anti"
        )
        if store.has("retries"):
            rejected_df = source.listing().join(store.read("retries"), _PATH_KEY)
            retryable_df = rejected_df.where("size_bytes = refused_size IS NOT TRUE")
            pending_df = pending_df.union(
                retryable_df.select(pending_df.columns)
            ).distinct()
        return source.only(materialize(pending_df))

    def process_batch(batch_df: DataFrame, run: Run) -> None:
        process_files(get_pending_files(FileTable(batch_df), run.store), run)

    if isinstance(files, DataFrame):
        return start_stream(files, output, process_batch, interval)
    store = Store(spark, output)
    root = FileTree(spark, files).root

    def poll() -> None:
        pending_files = get_pending_files(FileTree(spark, root, pattern), store)
        if not store.has(log_table) or not pending_files.listing().isEmpty():
            for batch in pending_files.batches(FILES_PER_READ):
                with store.commit() as run:
                    rejected_df = process_files(batch, run).join(
                        batch.listing(), _PATH_KEY
                    )
                    retries_df = rejected_df.selectExpr(
                        "file_path", _REJECTED_SIZE_EXPR
                    )
                    run.upsert("retries", retries_df, _PATH_KEY, clear=batch.listing())

    return start_polling(store, poll, interval)


def _with_parent_folders(files_df: DataFrame) -> DataFrame:
    """Return each file's path and its parent folder's path.

    Processing a file shows that its folder is readable, so stale rows for both can be cleared.
    """
    parent_folder = F.regexp_extract("file_path", "(?s)^.*/", 0)
    return files_df.select(
        F.explode(F.array("file_path", parent_folder)).alias("file_path")
    )


def start_folder_summaries(
    spark: SparkSession,
    files: DataFrame | str | PathLike,
    output: str,
    days: DateRange,
    segment: Segment = DEFAULT_SEGMENT,
    interval: str | None = None,
    rules: tuple[Rule, ...] = STANDARD_RULES,
    date_formats: tuple[str, ...] = (),
) -> StreamingQuery:
    """Maintain the `folders` table: each folder's totals for `days`, from its latest valid extract.

    `extracts` holds per-extract totals, and `quarantine` holds rejected extracts with the reason.
    `is_behind` is true if a folder has no valid extract, or has a newer one that was rejected.
    """

    def summarize_files(source: FileSource, run: Run) -> DataFrame:
        summary = summarize_extracts(
            filter_extract_files(source), days, segment, rules, date_formats
        )
        file_totals_df = summary.files.selectExpr(
            *FILE_COLUMNS,
            f"{REJECTION_REASON_SQL} AS reason",
            "record_count",
            *MEASURES,
        )
        processed_paths_df = _with_parent_folders(file_totals_df)
        upserted_df = run.upsert(
            "extracts", file_totals_df, _PATH_KEY, clear=processed_paths_df
        )
        folder_extracts_df = run.read("extracts").join(
            upserted_df, "folder", "left_semi"
        )
        run.upsert("folders", _aggregate_by_folder(folder_extracts_df), ["folder"])
        rejected_df = upserted_df.where("reason IS NOT NULL").select(
            "file_path", "reason"
        )
        return run.upsert(
            "quarantine", rejected_df, _PATH_KEY, clear=processed_paths_df
        )

    return _start_file_watcher(
        spark,
        files,
        EXTRACT_NAME_PATTERN,
        output,
        "extracts",
        summarize_files,
        interval,
    )


def _aggregate_by_folder(extracts_df: DataFrame) -> DataFrame:
    extract_struct = (
        f"struct(snapshot_ts, file_name, record_count, {', '.join(MEASURES)})"
    )
    return aggregate(
        extracts_df,
        ["folder"],
        f"max({extract_struct}) FILTER (WHERE reason IS NULL) AS usable",
        "max(snapshot_ts) AS newest",
        "count(reason) AS rejected_files",
    ).selectExpr(
        "folder",
        "usable.file_name",
        "coalesce(newest > usable.snapshot_ts, true) AS is_behind",
        "rejected_files",
        *[f"usable.{name}" for name in ("record_count", *MEASURES)],
    )


def start_workbook_intake(
    spark: SparkSession,
    files: DataFrame | str | PathLike,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Validate each new workbook once, and append the cells of its selected sheet to `cells`.

    Every file is recorded in `intake_log`. Invalid files also go to `quarantine` with the reason.
    """

    def ingest_workbooks(source: FileSource, run: Run) -> DataFrame:
        decoded = decode_workbooks(source, "picked", stored=True)
        run.append("cells", get_cells(decoded))
        processed_paths_df = _with_parent_folders(get_file_statuses(decoded))
        run.upsert(
            "intake_log", intake_log(decoded), _PATH_KEY, clear=processed_paths_df
        )
        invalid_df = get_file_statuses(decoded).where("status != 'ok'")
        quarantined_df = run.upsert(
            "quarantine", invalid_df, _PATH_KEY, clear=processed_paths_df
        )
        return quarantined_df.selectExpr("file_path", "status AS reason")

    return _start_file_watcher(
        spark, files, WORKBOOK_PATTERN, output, "intake_log", ingest_workbooks, interval
    )
