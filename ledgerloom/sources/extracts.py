"""List, validate and load ledger extracts: caret-delimited text files with timestamped names."""

from __future__ import annotations

from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import functions as L
from ledgerloom.functions.columns import aggregate, evaluate_once
from ledgerloom.scaling.joins import lookup_join
from ledgerloom.scaling.running import (
    KeyedWindows,
    preceding_max,
    apply_per_key,
    row_number,
)
from ledgerloom.scaling.staging import materialize
from ledgerloom.settings import FILE_HEADERS, FIELD_TO_HEADER
from ledgerloom.sources.delimited import read_records
from ledgerloom.sources.files import FileSource, FileTree

ALL_HEADERS = {**FIELD_TO_HEADER, "doc_number": "Document Number", "memo": "Memo"}
FILE_COLUMNS = ("file_path", "folder", "file_name", "snapshot_ts")

# Partial aggregates that `compute_file_states` requires for each group of a file's rows.
FILE_AGGREGATES = (
    "count_if(is_record) AS record_count",
    "count_if(is_overlong) AS overlong_records",
    "count_if(is_oversized) AS oversized_records",
    "max(quote_line) AS quote_line",
    "every(is_utf8) AS is_utf8",
)

# Why a file from `compute_file_states` is rejected as a snapshot, or null if it is valid.
REJECTION_REASON_SQL = (
    "if(snapshot_ts IS NULL AND file_name != '', 'bad_stamp', nullif(state, 'sound'))"
)


class InvalidTimestampError(ValueError):
    """An extract's name has an invalid timestamp, so its folder's latest extract is undefined."""


class UnreadableExtractError(ValueError):
    """An extract isn't UTF-8, has no header, or has an unclosed quote or a record too long."""


def with_file_columns(files: DataFrame) -> DataFrame:
    """Add `folder`, `file_name` and `snapshot_ts` columns parsed from `file_path`."""
    df = files.withColumns(
        {"folder": L.folder_of("file_path"), "file_name": L.file_name_of("file_path")}
    )
    return df.withColumn("snapshot_ts", L.snapshot_timestamp("file_name"))


def list_extracts(listing: DataFrame) -> DataFrame:
    """Return the listed files that match the extract name pattern. Invalid timestamps are null."""
    extracts = with_file_columns(listing).where(L.is_extract("file_name"))
    return extracts.select(*FILE_COLUMNS, "size_bytes")


def filter_extract_files(source: FileSource) -> FileSource:
    """Filter a source to extract files, plus any `FileTree` folders that couldn't be listed."""
    name = L.file_name_of("file_path")
    return source.where(
        L.is_extract(name) | (name == "") & isinstance(source, FileTree)
    )


def snapshot_catalog(listing: DataFrame) -> DataFrame:
    """Return the extracts with a `recency` rank per folder, where 1 is the latest timestamp."""

    def rank_by_recency(files: DataFrame, windows: KeyedWindows) -> DataFrame:
        return windows.running(
            files, [F.desc_nulls_last("snapshot_ts")], recency=row_number()
        )

    catalog = apply_per_key(list_extracts(listing), ["folder"], rank_by_recency)
    return catalog.withColumn(
        "recency", F.expr("if(snapshot_ts IS NULL, NULL, int(recency))")
    )


def get_latest_extracts(listing: DataFrame) -> DataFrame:
    """Return each folder's latest extract by file name timestamp, never by modification time.

    `status` is `unreadable` (the folder can't be listed), `no_extract`, `bad_stamp` (any timestamp
    in the folder is invalid), `zero_bytes` or `ok`. The file columns are null for the first three.
    """
    files = with_file_columns(listing).withColumn(
        "is_extract", L.is_extract("file_name")
    )
    folders = aggregate(
        files,
        ["folder"],
        "count_if(is_extract) AS extract_count",
        "any(file_name = '' AND size_bytes IS NULL) AS is_unlisted",
        """CASE WHEN count_if(is_extract) = count(snapshot_ts)
                THEN max_by(struct(file_path, file_name, snapshot_ts, size_bytes), snapshot_ts)
           END AS newest""",
    )
    return folders.selectExpr(
        "folder",
        """CASE WHEN is_unlisted THEN 'unreadable' WHEN extract_count = 0 THEN 'no_extract'
                WHEN newest IS NULL THEN 'bad_stamp' WHEN newest.size_bytes = 0 THEN 'zero_bytes'
                ELSE 'ok' END AS status""",
        "newest.*",
        "extract_count",
    )


def compute_file_states(file_stats: DataFrame, *extra_aggregates: str) -> DataFrame:
    """Roll up stats grouped by `file_path`, `header` and any other keys into one row per file.

    Each row has the file columns, the `FILE_AGGREGATES`, any `extra_aggregates`, `absent_headers`
    and a `state`: `unreadable`, `not_utf8`, `unclosed_quote`, `oversized`, `empty`, `overlong`,
    `incomplete` or `sound`.
    """
    files = aggregate(
        file_stats,
        ["file_path"],
        "max(header) AS header",
        "sum(record_count) AS record_count",
        "sum(overlong_records) AS overlong_records",
        "sum(oversized_records) AS oversized_records",
        "max(quote_line) AS quote_line",
        "every(is_utf8) AS is_utf8",
        *extra_aggregates,
    )
    missing_headers = f"array_except(array{tuple(sorted(FILE_HEADERS.names))}, header)"
    return with_file_columns(files).selectExpr(
        "*",
        f"{missing_headers} AS absent_headers",
        f"""CASE WHEN header IS NULL THEN 'unreadable' WHEN NOT is_utf8 THEN 'not_utf8'
                 WHEN quote_line > 0 THEN 'unclosed_quote'
                 WHEN oversized_records > 0 THEN 'oversized'
                 WHEN size(header) = 0 THEN 'empty' WHEN overlong_records > 0 THEN 'overlong'
                 WHEN size({missing_headers}) > 0 THEN 'incomplete' ELSE 'sound' END AS state""",
    )


def count_records(rows: DataFrame) -> DataFrame:
    """Aggregate the output of `read_records` into the stats that `compute_file_states` needs."""
    return aggregate(rows, ["file_path", "header"], *FILE_AGGREGATES)


def exclude_files(rows: DataFrame, excluded_files: DataFrame) -> DataFrame:
    """Drop rows whose `file_path` is in `excluded_files`. Both inputs should be materialized."""
    return lookup_join(
        rows, excluded_files.select("file_path"), ["file_path"], "left_anti"
    )


def audit_extracts(source: FileSource) -> DataFrame:
    """Report each extract's structure and whether its header changed from the previous extract."""

    def with_previous_layout(files: DataFrame, windows: KeyedWindows) -> DataFrame:
        return windows.running(files, ["snapshot_ts"], before=preceding_max("layout"))

    layout = "if(size(header) > 0 AND snapshot_ts IS NOT NULL, struct(snapshot_ts, header), NULL)"
    file_stats = read_records(
        filter_extract_files(source), FIELD_TO_HEADER, count_records
    )
    states = compute_file_states(file_stats).selectExpr("*", f"{layout} AS layout")
    return apply_per_key(states, ["folder"], with_previous_layout).selectExpr(
        "file_path",
        "state",
        "array_size(header) AS column_count",
        "record_count",
        "overlong_records",
        "absent_headers",
        "layout.header != before.header AS layout_changed",
    )


def load_extracts(source: FileSource) -> DataFrame:
    """Load the records of every `sound` or `incomplete` extract in a source as string columns."""
    rows = read_records(filter_extract_files(source), ALL_HEADERS, stored=True)
    malformed = rows.where("is_overlong OR is_oversized OR quote_line IS NOT NULL")
    return exclude_files(rows.where("is_record"), malformed).select(
        "file_path", *ALL_HEADERS
    )


def load_latest_extracts(source: FileSource) -> DataFrame:
    """Load each folder's latest extract, with no fallback to an older file if it is invalid."""
    latest = materialize(get_latest_extracts(source.listing()).where("status = 'ok'"))
    return load_extracts(source.only(latest))


def scan_extract(spark: SparkSession, path: str | PathLike) -> DataFrame:
    """Read all columns of a single file as strings, named after the file's own headers.

    Raises FileNotFoundError, PermissionError or UnreadableExtractError.
    """
    rows = read_records(FileTree.of_file(spark, path), None)
    file = compute_file_states(count_records(rows)).first()
    if file.state == "unreadable":
        raise PermissionError(f"{path} is locked, or can't be read to its end")
    error_messages = {
        "not_utf8": "is not UTF-8 text; export it again in that encoding",
        "unclosed_quote": f"has a quote that opens on line {file.quote_line} and never closes",
        "oversized": "has a record too large to be one; look for stray quotes or odd line ends",
        "empty": "has no header",
        "overlong": f"has {file.overlong_records} record(s) with more fields than its header",
    }
    if file.state in error_messages:
        raise UnreadableExtractError(f"{path} {error_messages[file.state]}")
    values = evaluate_once(
        F.transform("values", lambda value: L.null_if_missing(value))
    )
    records = rows.where("is_record").select(values.alias("values"))
    field_exprs = (f"get(values, {index})" for index in range(len(file.header)))
    return records.selectExpr(*field_exprs).toDF(*_sanitize_column_names(file.header))


def load_latest_extract(
    spark: SparkSession, folder: str | PathLike
) -> tuple[DataFrame, str]:
    """Read the latest extract directly in `folder` with `scan_extract`; return it and its path.

    Raises FileNotFoundError if there is no extract, PermissionError, InvalidTimestampError or
    UnreadableExtractError.
    """
    source = FileTree(spark, folder, recursive=False)
    latest = get_latest_extracts(source.listing()).where("folder = ''").first()
    if latest is None or latest.status == "no_extract":
        raise FileNotFoundError(f"{folder} holds no extract")
    if latest.status == "unreadable":
        raise PermissionError(f"{folder} can't be listed")
    if latest.status == "bad_stamp":
        raise InvalidTimestampError(
            f"an extract in {folder} is named for an impossible time"
        )
    path = source.root + latest.file_name
    return scan_extract(spark, path), path


def _sanitize_column_names(header: list[str]) -> list[str]:
    """Return unique column names, filling in blank headers and suffixing duplicates."""
    names: list[str] = []
    for index, text in enumerate(header):
        name = base_name = text or f"Unnamed: {index}"
        suffix = 0
        while name in names:
            suffix += 1
            name = f"{base_name}.{suffix}"
        names.append(name)
    return names
