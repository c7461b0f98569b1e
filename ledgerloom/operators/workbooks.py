"""Operators for ledger lines and listings stored in workbooks, as output by `decode_workbooks`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import functions as L
from ledgerloom.functions.columns import aggregate, evaluate_once
from ledgerloom.functions.measures import IS_CLASSIFIED, measure_total_exprs, sum_where
from ledgerloom.operators.calendar import with_fiscal_week
from ledgerloom.operators.ledger import reportable_rows, typed_ledger
from ledgerloom.operators.listings import with_next_week
from ledgerloom.scaling.joins import is_broadcastable, salted_join
from ledgerloom.scaling.staging import materialize
from ledgerloom.settings import DEFAULT_SEGMENT, FILE_HEADERS, FIELD_TO_HEADER, Segment
from ledgerloom.sources.workbooks import get_missing_headers, get_records
from ledgerloom.sources.xlsx import MAX_COLUMNS


def workbook_vendor_totals(
    sheet_rows: DataFrame, segment: Segment = DEFAULT_SEGMENT
) -> DataFrame:
    """Parse each workbook's selected sheet as a ledger and total it by vendor over all dates."""
    rows = reportable_rows(
        typed_ledger(get_records(sheet_rows, FIELD_TO_HEADER)), segment
    )
    return aggregate(
        rows, ["file_path", "vendor"], "count(*) AS row_count", *measure_total_exprs()
    )


def find_skipped_workbooks(sheet_rows: DataFrame) -> DataFrame:
    """Return workbooks that can't be read as a ledger, with their status and missing headers."""
    file_headers = aggregate(
        sheet_rows.where("row_index IS NULL OR row_index = 1"),
        ["file_path", "status"],
        "max(header) AS header",
    )
    missing = F.when(F.col("status") == "ok", get_missing_headers(FILE_HEADERS.names))
    return file_headers.select(
        "file_path", "status", missing.alias("absent_headers")
    ).where("status != 'ok' OR size(absent_headers) > 0")


def reconcile_with_ledger(sheet_rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return documents whose line count or total amount in a workbook differs from the ledger."""
    records = get_records(
        sheet_rows, {"doc_number": "Document Number", "amount": FILE_HEADERS.amount}
    )
    sheet_totals = aggregate(
        records.where("doc_number IS NOT NULL"),
        ["file_path", "doc_number"],
        "count(*) AS sheet_lines",
        F.sum(L.parse_amount_or_zero("amount")).alias("sheet_amount"),
    ).transform(materialize)
    ledger_lines = ledger.select("line_id", "doc_number", "amount")
    if is_broadcastable(sheet_totals):
        # Workbooks usually reference a small part of the ledger, so filter it before the shuffle.
        ledger_lines = ledger_lines.join(
            F.broadcast(sheet_totals), "doc_number", "left_semi"
        )
    ledger_totals = aggregate(
        ledger_lines.distinct(),
        ["doc_number"],
        "count(*) AS lines",
        F.sum(L.parse_amount_or_zero("amount")).alias("amount"),
    )
    return (
        salted_join(sheet_totals, ledger_totals, ["doc_number"], "left")
        .selectExpr(
            "file_path",
            "doc_number",
            """CASE WHEN lines IS NULL THEN 'not_in_ledger'
                    WHEN lines != sheet_lines THEN 'lines_differ'
                    WHEN amount != sheet_amount THEN 'amount_differs' END AS finding""",
            "sheet_lines",
            "coalesce(lines, 0) AS ledger_lines",
            "sheet_amount",
            "coalesce(amount, 0) AS ledger_amount",
        )
        .where("finding IS NOT NULL")
    )


def workbook_next_week(decoded_rows: DataFrame, is_53_week: bool = False) -> DataFrame:
    """Return the next header and its column index for each sheet with week headers in row 1."""
    listings = decoded_rows.where("row_index = 1").selectExpr(
        "file_path", "sheet_name", "header AS headers", f"{is_53_week} AS is_53_week"
    )
    return (
        with_next_week(listings)
        .where("latest_week IS NOT NULL")
        .selectExpr(
            "file_path",
            "sheet_name",
            "latest_week",
            "next_label AS new_header",
            "if(status = 'ok', size(headers) + 1, NULL) AS new_col_index",
        )
    )


def plan_listing_updates(
    decoded_rows: DataFrame, is_53_week: bool = False
) -> DataFrame:
    """Return `next_week`, `new_header` and `col_index` for each sheet with week headers.

    The new column follows the last used column in the sheet. `reason` is `year_end` or `no_room`
    if the column can't be added, and null otherwise.
    """
    sheets = aggregate(
        decoded_rows.where("row_index IS NOT NULL"),
        ["file_path", "sheet_index", "sheet_name"],
        "max(header) FILTER (WHERE row_index = 1) AS headers",
        "max(array_max(cells.col_index)) + 1 AS col_index",
        f"{is_53_week} AS is_53_week",
    )
    return (
        with_next_week(sheets)
        .where("latest_week IS NOT NULL")
        .selectExpr(
            "file_path",
            "sheet_index",
            "sheet_name",
            "col_index",
            "next_week",
            "next_label AS new_header",
            f"if(col_index > {MAX_COLUMNS}, 'no_room', nullif(status, 'ok')) AS reason",
        )
    )


def build_next_week_cells(
    decoded_rows: DataFrame,
    listings: DataFrame,
    reportable: DataFrame,
    calendar: DataFrame,
    year: int,
) -> DataFrame:
    """Build the cells of each listing's new column, with the header in `text`, values in `number`.

    A row with a vendor name in column A gets that vendor's net amount for the week, rounded to
    cents. A row labelled `Total` gets the sum of the sheet's vendor rows.
    """
    rows_with_week = with_fiscal_week(
        reportable, calendar.where(F.col("fiscal_year") == year)
    )
    weekly_net_totals = aggregate(
        rows_with_week,
        ["vendor", "fiscal_week AS next_week"],
        f"round({sum_where(IS_CLASSIFIED)}, 2) AS net",
    )
    first_cell_expr = (
        "get(filter(cells, c -> c.col_index = 1 AND c.cell_type = 'text'), 0).cell_text"
    )
    row_labels = decoded_rows.where("row_index > 1").select(
        "file_path",
        "sheet_index",
        "row_index",
        evaluate_once(F.expr(first_cell_expr)).alias("vendor"),
    )
    labelled_rows = row_labels.where(L.null_if_missing("vendor").isNotNull())
    listing_rows = materialize(
        labelled_rows.join(listings, ["file_path", "sheet_index"])
    )
    row_net_expr = "if(vendor = 'Total', 0, coalesce(net, 0))"
    total_expr = f"sum({row_net_expr}) OVER (PARTITION BY file_path, sheet_index)"
    position_cols = ["file_path", "sheet_index", "col_index"]
    value_cells = salted_join(
        listing_rows, weekly_net_totals, ["vendor", "next_week"], "left"
    ).selectExpr(
        *position_cols,
        "row_index",
        f"if(vendor = 'Total', {total_expr}, {row_net_expr}) AS number",
    )
    header_cells = listings.selectExpr(
        *position_cols, "1 AS row_index", "new_header AS text"
    )
    return value_cells.unionByName(header_cells, allowMissingColumns=True)


def intake_log(sheet_rows: DataFrame) -> DataFrame:
    """Return each file's status and, if valid, its selected sheet's name, row and cell counts."""
    return aggregate(
        sheet_rows,
        ["file_path", "status", "get(sheet_names, picked_index - 1) AS sheet_name"],
        "if(status = 'ok', count(row_index), NULL) AS row_count",
        "if(status = 'ok', coalesce(sum(array_size(cells)), 0), NULL) AS cell_count",
    )
