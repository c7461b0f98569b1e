"""Read Excel workbooks into DataFrames of files, sheets and cells, and write DataFrames back.

Zip archives aren't splittable, so files are the unit of parallelism. Each file is decoded once, as
a stream of sheet rows. Sheets that a job doesn't request are only validated.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from hashlib import sha256
from itertools import chain, groupby
from os import PathLike
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom import functions as L
from ledgerloom.functions.columns import aggregate, fence, remembered
from ledgerloom.scaling.staging import materialize, register_module_by_value
from ledgerloom.sources.files import FileSource, FileTree
from ledgerloom.sources.folders import FILE_NOT_FOUND_MESSAGE
from ledgerloom.sources.xlsx import MAX_ROWS, open_workbook, write_workbook
from ledgerloom.sources.xlsx_edit import with_columns

register_module_by_value(__name__)

# The sheet that contains the ledger lines, if present in the workbook.
RESULTS_SHEET = "APAnalysisReportByWeekResults"

WORKBOOK_PATTERN = r"(?i)\.xls[xm]\z"

_CELLS_PER_BATCH = 100_000

_TEXT, _NUMBER = pa.string(), pa.int32()
_CELL_TYPE = pa.struct(
    {"col_index": _NUMBER, "cell_type": _TEXT, "cell_text": _TEXT, "formula": _TEXT}
)
_CONTEXT_SCHEMA = pa.schema(
    {
        "file_path": _TEXT,
        "status": _TEXT,
        "detail": _TEXT,
        "size_bytes": pa.int64(),
        "sha256": _TEXT,
        "sheet_names": pa.list_(_TEXT),
        "active_index": _NUMBER,
        "picked_index": _NUMBER,
        "sheet_index": _NUMBER,
        "sheet_name": _TEXT,
        "header": pa.list_(_TEXT),
    }
)
_DECODED_SCHEMA = pa.schema(
    [*_CONTEXT_SCHEMA, ("row_index", _NUMBER), ("cells", pa.list_(_CELL_TYPE))]
)

Scope = Literal["all", "picked", "headers", "none"]


class NotAZipError(ValueError):
    """The file is not an .xlsx workbook: it is plain text, empty, truncated or a legacy format."""


class CorruptWorkbookError(ValueError):
    """The file is a zip archive, but one of its parts is corrupt or missing."""


class SheetTooLongError(ValueError):
    """The data exceeds a sheet's row limit."""


def decode_workbooks(
    source: FileSource,
    scope: Scope = "all",
    preferred_sheet: str = RESULTS_SHEET,
    stored: bool = False,
) -> DataFrame:
    """Decode workbooks into one row per file (null `row_index`) and one per sheet row in `scope`.

    `scope` selects `all` sheets, the `picked` sheet (`preferred_sheet`, else the active one), the
    `headers` in row 1 of every sheet, or `none`. Each sheet row has its `cells`, plus its sheet's
    row 1 as `header`. Bad files are reported in `status` and never raise. The functions below
    flatten the result into simpler DataFrames.
    """
    decode = partial(_decode_batches, scope, preferred_sheet)
    return source.read(
        lambda files_df: files_df.mapInArrow(
            decode, from_arrow_schema(_DECODED_SCHEMA)
        ),
        stored,
    )


def get_file_statuses(decoded_df: DataFrame) -> DataFrame:
    """Return each file's `status`, with the reason in `detail`.

    The status is `locked` (exists but is unreadable), `absent`, `not_zip`, `corrupt` or `ok`.
    """
    return decoded_df.where("row_index IS NULL").selectExpr(
        "file_path",
        "status",
        "size_bytes",
        "array_size(sheet_names) AS sheet_count",
        "detail",
    )


def get_sheets(decoded_df: DataFrame) -> DataFrame:
    """Return the sheets of each valid workbook in tab order, including hidden and empty ones."""
    return (
        decoded_df.where("row_index IS NULL")
        .selectExpr("*", "posexplode(sheet_names) AS (tab, name)")
        .selectExpr(
            "file_path",
            "tab + 1 AS sheet_index",
            "name AS sheet_name",
            "tab + 1 = active_index AS is_active",
            "tab + 1 = picked_index AS is_picked",
        )
    )


def select_sheet(sheets_df: DataFrame, name: str = RESULTS_SHEET) -> DataFrame:
    """Select one sheet per workbook: an exact match on `name`, else the active sheet."""
    flagged_df = sheets_df.withColumn("is_named", F.col("sheet_name") == name)
    sheet_struct = "struct(sheet_index, sheet_name, is_named)"
    return aggregate(
        flagged_df,
        ["file_path"],
        f"max_by({sheet_struct}, struct(is_named, is_active)) AS choice",
    ).select("file_path", "choice.*")


def get_cells(decoded_df: DataFrame, data_only: bool = True) -> DataFrame:
    """Return each cell's type and text.

    Formula cells contain their cached result, or the formula itself if `data_only` is False.
    """
    value_exprs = ["cell_type", "cell_text"]
    if not data_only:
        value_exprs = [
            "if(formula IS NULL, cell_type, 'formula') AS cell_type",
            "coalesce(formula, cell_text) AS cell_text",
        ]
    return decoded_df.selectExpr("*", "inline(cells)").selectExpr(
        "file_path", "sheet_name", "row_index", "col_index", *value_exprs
    )


def get_formulas(decoded_df: DataFrame) -> DataFrame:
    """Return each formula with its cached result. Formulas are not recalculated."""
    return (
        decoded_df.selectExpr("*", "inline(cells)")
        .where("formula IS NOT NULL")
        .selectExpr(
            "file_path",
            "sheet_name",
            "row_index",
            "col_index",
            "formula",
            "cell_type AS saved_type",
            "cell_text AS saved_text",
        )
    )


@remembered
def _get_field_by_header(header: str) -> Column:
    position = F.array_position(
        "cells.col_index", F.array_position("header", header).cast("int")
    )
    return F.get("cells.cell_text", (position - 1).cast("int"))


def get_missing_headers(headers: Sequence[str]) -> Column:
    """Return the `headers` missing from a decoded row's sheet, sorted by code point."""
    return F.array_except(F.lit(sorted(headers)), F.coalesce("header", F.array()))


def get_records(decoded_df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Return the rows below the header as string records, from sheets that have all `headers`.

    `headers` maps output column names to sheet headers. For duplicate headers the leftmost is used.
    """
    has_all_headers = F.size(get_missing_headers(list(headers.values()))) == 0
    return (
        decoded_df.where("row_index > 1")
        .where(has_all_headers)
        .withColumns(
            {name: _get_field_by_header(header) for name, header in headers.items()}
        )
        .withColumns({name: L.null_if_missing(name) for name in headers})
        .select("file_path", *headers)
        .transform(fence, headers)
    )


def load_workbook(
    spark: SparkSession, path: str | PathLike, data_only: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Load a single workbook and return its sheets and cells.

    Raises FileNotFoundError, PermissionError if it is locked, NotAZipError or CorruptWorkbookError.
    """
    source = FileTree.of_file(spark, path)
    decoded_df = decode_workbooks(source)
    decoded_df = decoded_df.withColumn(
        "file_path", F.concat(F.lit(source.root), "file_path")
    )
    status_row = get_file_statuses(decoded_df).first()
    if status_row.status == "locked":
        raise PermissionError(
            f"{path} is locked; close it wherever it is open ({status_row.detail})"
        )
    if status_row.status == "absent":
        raise FileNotFoundError(f"no such file: {path}")
    if status_row.status == "not_zip":
        raise NotAZipError(
            f"{path} is not an .xlsx file; open it and save it again as one"
        )
    if status_row.status == "corrupt":
        raise CorruptWorkbookError(f"{path} is damaged: {status_row.detail}")
    return get_sheets(decoded_df), get_cells(decoded_df, data_only)


def write_workbooks(
    df: DataFrame, folder: str, headings: Mapping[str, str], max_rows: int = MAX_ROWS
) -> None:
    """Write one workbook per `file_name` in `df`, each with a single sheet named `sheet_name`.

    The sheet contains the columns in `headings`, sorted by the first. Nothing is written if any
    sheet would exceed `max_rows`, which also limits the rows a task receives per file.
    """
    df = materialize(df.select("file_name", "sheet_name", *headings))
    row_counts_df = aggregate(df, ["file_name"], "count(*) AS n")
    if oversized := row_counts_df.where(f"n >= {max_rows}").first():
        raise SheetTooLongError(
            f"{oversized.file_name} needs {oversized.n} rows and a header; a sheet has {max_rows}"
        )
    sorted_df = df.repartition("file_name").sortWithinPartitions(
        "file_name", next(iter(headings))
    )
    encode = partial(_encode_batches, list(headings.values()))
    save_workbooks(
        sorted_df.mapInArrow(encode, "file_path string, file_bytes binary"), folder
    )


def add_columns(files_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Add cells to workbooks and return the `file_path` and new `file_bytes` of each edited file.

    Each cell has `file_path`, `sheet_index`, `row_index`, `col_index`, and either `text` or
    `number`. A sheet's new cells must all be in one column and in rows that already exist.
    """
    sheet_edits_df = aggregate(
        cells_df.repartition("file_path"),
        ["file_path", "sheet_index", "col_index"],
        "collect_list(struct(row_index, text, number)) AS cells",
    )
    file_edits_df = aggregate(
        sheet_edits_df,
        ["file_path"],
        "collect_list(struct(sheet_index, col_index, cells)) AS sheets",
    )
    joined_df = files_df.select("file_path", "file_bytes").join(
        file_edits_df.hint("merge"), "file_path"
    )
    return joined_df.mapInArrow(_edit_batches, "file_path string, file_bytes binary")


def saved_path(path_col: str = "file_path") -> Column:
    """Return the relative path used by `save_workbooks`, escaped to prevent path traversal."""
    escaped = F.expr(f"replace(replace({path_col}, '%', '%25'), ':', '%3A')")
    return F.regexp_replace(escaped, r"(?<![^/])(\.{0,2})(?![^/])", "%$1")


def save_workbooks(files_df: DataFrame, folder: str) -> None:
    """Save each workbook atomically to its `saved_path` in a new folder.

    Raises OSError if any write fails.
    """
    tree = FileTree.made_at(files_df.sparkSession, folder)
    if failure := tree.save(files_df.withColumn("file_path", saved_path())).first():
        raise OSError(
            f"{failure.file_path} can't be saved in {folder}: {failure.write_error}"
        )


def _iter_sheet_rows(
    scope: Scope, preferred: str, path: str, data: bytes | None, read_error: str | None
) -> Iterator[tuple]:
    """Yield `(context, row_index, cells)` for the file-level row, then for each sheet row."""
    status, detail, workbook = open_workbook(data)
    if read_error not in (None, FILE_NOT_FOUND_MESSAGE):
        status, detail = "locked", read_error
    size = None if data is None else len(data)
    file_context = {
        "file_path": path,
        "status": status,
        "detail": detail,
        "size_bytes": size,
    }
    sheet_names = workbook.sheet_names if workbook else []
    if workbook:
        picked_index = (
            sheet_names.index(preferred) + 1
            if preferred in sheet_names
            else workbook.active_index
        )
        file_context.update(
            sheet_names=sheet_names,
            active_index=workbook.active_index,
            picked_index=picked_index,
        )
    yield file_context | {
        "sha256": None if data is None else sha256(data).hexdigest()
    }, None, None
    for sheet_index, sheet_name in enumerate(sheet_names, 1):
        if scope == "none" or scope == "picked" and sheet_index != picked_index:
            continue
        sheet_context = {
            **file_context,
            "sheet_index": sheet_index,
            "sheet_name": sheet_name,
        }
        for row_index, cells in workbook.rows(sheet_index):
            if row_index == 1:
                header_by_col = {
                    col_index: text
                    for col_index, _, text, _ in cells
                    if text is not None
                }
                sheet_context["header"] = [
                    header_by_col.get(i + 1)
                    for i in range(max(header_by_col, default=0))
                ]
            elif scope == "headers":
                break
            yield sheet_context, row_index, cells


def _decode_batches(
    scope: Scope, preferred: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for file_row in zip(*batch.columns)
        for row in _iter_sheet_rows(
            scope, preferred, *(value.as_py() for value in file_row)
        )
    )
    while True:
        contexts = []
        context_indices = []
        row_indices = []
        row_cells = []
        buffered_cells = 0
        for context, row_index, cells in rows:
            if not contexts or contexts[-1] is not context:
                contexts.append(context)
            context_indices.append(len(contexts) - 1)
            row_indices.append(row_index)
            row_cells.append(cells)
            buffered_cells += 1 + len(cells or ()) + len(context.get("header", ()))
            if buffered_cells >= _CELLS_PER_BATCH:
                break
        if not context_indices:
            return
        # Convert each sheet's context once and let Arrow replicate it for each row.
        context_batch = pa.RecordBatch.from_pylist(contexts, _CONTEXT_SCHEMA).take(
            context_indices
        )
        yield pa.record_batch(
            [*context_batch.columns, row_indices, row_cells], _DECODED_SCHEMA
        )


def _encode_batches(
    headings: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for (file_name, sheet_name), sheet_rows in groupby(rows, key=lambda row: row[:2]):
        buffer = io.BytesIO()
        write_workbook(
            buffer, sheet_name, chain([headings], (row[2:] for row in sheet_rows))
        )
        yield pa.record_batch(
            {"file_path": [file_name], "file_bytes": [buffer.getvalue()]}
        )


def _edit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, data, sheet_edits in (
        file_row for batch in batches for file_row in zip(*batch.columns)
    ):
        columns_by_sheet = {
            sheet_index: (
                col_index,
                {cell["row_index"]: cell["text"] or cell["number"] for cell in cells},
            )
            for sheet_index, col_index, cells in map(dict.values, sheet_edits.as_py())
        }
        edited_bytes = with_columns(data.as_py(), columns_by_sheet)
        yield pa.record_batch(
            {"file_path": [path.as_py()], "file_bytes": [edited_bytes]}
        )
