import io
import re
import zipfile
from pathlib import Path

import pytest

from ledgerloom import Store, load_workbook
from ledgerloom.jobs.ledger import export_summary_workbooks
from ledgerloom.jobs.workbooks import load_workbooks, summarize_workbooks
from ledgerloom.operators import workbooks as ops
from ledgerloom.operators.summary import sum_by_vendor
from ledgerloom.sources import workbooks
from ledgerloom.sources.files import FileTable
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.workbooks import RESULTS_SHEET
from ledgerloom.sources.xlsx_edit import with_columns
from tests.spreadsheets import (
    formula,
    members,
    number,
    reference_read_workbook,
    table,
    text,
    make_workbook,
    zip_members,
)
from tests.support import HEADER, assert_rows, make_file_table, make_ledger, write_files

VALID_MEMBERS = members({"Only": {"A1": text("marker")}})


def replace_marker(content: str, prolog: str = "") -> dict[str, str]:
    """Return the valid workbook's ZIP members with the marker text replaced by the given XML."""
    name = next(name for name, xml in VALID_MEMBERS.items() if "marker" in xml)
    return VALID_MEMBERS | {
        name: prolog + VALID_MEMBERS[name].replace("marker", content)
    }


# Synthetic files, each with one deliberate defect.
INVALID_FILES = {
    "gone.xlsx": ("absent", None),
    "text.xlsx": ("not_zip", b"Vendor,Bill"),
    "empty.xlsx": ("not_zip", b""),
    "cut.xlsx": ("not_zip", zip_members(VALID_MEMBERS)[:-30]),
    "checksum.xlsx": (
        "corrupt",
        zip_members(VALID_MEMBERS).replace(b"marker", b"MARKER"),
    ),
    "xml.xlsx": (
        "corrupt",
        zip_members(VALID_MEMBERS | {"docProps/app.xml": "<a><b></a>"}),
    ),
    "no book.xlsx": (
        "corrupt",
        zip_members({k: v for k, v in VALID_MEMBERS.items() if k != "xl/workbook.xml"}),
    ),
    "no sheet.xlsx": (
        "corrupt",
        zip_members({k: v for k, v in VALID_MEMBERS.items() if "sheet1" not in k}),
    ),
    "entity.xlsx": (
        "corrupt",
        zip_members(replace_marker("&nbsp;", '<!DOCTYPE a SYSTEM "a.dtd">')),
    ),
    "link.xlsx": (
        "corrupt",
        zip_members(replace_marker("&b;", '<!DOCTYPE a [<!ENTITY b SYSTEM "b">]>')),
    ),
}


def decode_files(spark, files: dict, scope="all"):
    return workbooks.decode_workbooks(FileTable(make_file_table(spark, files)), scope)


def test_reports_status_for_every_file(spark):
    files = {name: data for name, (_, data) in INVALID_FILES.items()} | {
        "ok.txt": zip_members(VALID_MEMBERS)
    }
    statuses_df = workbooks.get_file_statuses(decode_files(spark, files, "none"))
    expected = [
        (name, status, None if data is None else len(data), None, False)
        for name, (status, data) in INVALID_FILES.items()
    ]
    assert_rows(
        statuses_df.selectExpr("* EXCEPT (detail)", "detail IS NULL"),
        [*expected, ("ok.txt", "ok", len(zip_members(VALID_MEMBERS)), 1, True)],
    )


def test_rejects_non_workbook_office_file(spark):
    relationship = (
        '<Relationship Id="r1" Type="x/officeDocument" Target="word/document.xml"/>'
    )
    parts = {
        "_rels/.rels": f"<Relationships>{relationship}</Relationships>",
        "word/document.xml": "<d/>",
    }
    decoded_df = workbooks.decode_workbooks(
        FileTable(make_file_table(spark, {"a.xlsx": zip_members(parts)}))
    )
    status_row = workbooks.get_file_statuses(decoded_df).first()
    assert (
        status_row.status == "corrupt"
        and "word/document.xml, is no workbook" in status_row.detail
    )


def test_rejects_zip_bomb_before_decompression(spark):
    zip_bomb = io.BytesIO()
    with zipfile.ZipFile(zip_bomb, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in replace_marker("a" * 40 * 2**20).items():
            archive.writestr(name, xml)
    decoded_df = decode_files(
        spark, {"bomb": zip_bomb.getvalue(), "sound": zip_members(VALID_MEMBERS)}
    )
    statuses_df = workbooks.get_file_statuses(decoded_df).selectExpr(
        "status", "detail LIKE '%would unpack%'"
    )
    assert_rows(statuses_df, [("corrupt", True), ("ok", None)])
    assert_rows(
        workbooks.get_cells(decoded_df).select("file_path", "cell_text"),
        [("sound", "marker")],
    )


def test_ignores_out_of_range_cell_references(spark):
    # Synthetic references that exceed the sheet's row and column limits.
    shared_formula_tag = '<f t="shared" si="0">'
    rows = {
        "row": f'<row r="{"9" * 5000}"><c><v>1</v></c></row>',
        "cell": f'<row><c r="A{"9" * 5000}"><v>1</v></c></row>',
        "column": f'<row><c r="ZZZ2">{shared_formula_tag}A1</f></c><c r="{"Z" * 3000}2">{shared_formula_tag}</f></c></row>',
    }
    end_tag = "</sheetData>"
    files = {
        name: zip_members(
            {
                member: xml.replace(end_tag, row + end_tag)
                for member, xml in VALID_MEMBERS.items()
            }
        )
        for name, row in rows.items()
    }
    cells_df = workbooks.get_cells(decode_files(spark, files)).select(
        "file_path", "cell_text"
    )
    assert_rows(cells_df, [(name, "marker") for name in rows])
    edited_files = {
        name: with_columns(data, {1: (2, {1: "new"})}) for name, data in files.items()
    }
    added_cells_df = workbooks.get_cells(decode_files(spark, edited_files)).where(
        "col_index = 2"
    )
    assert_rows(
        added_cells_df.select("file_path", "cell_text"),
        [(name, "new") for name in rows],
    )


def test_decodes_all_cell_types(spark):
    shared_strings = "<si><r><t> two </t></r><r><t>runs</t></r><rPh><t>guide</t></rPh></si><si><t/></si>"
    cases = [
        (' t="s"><v>0</v>', "text", " two runs"),
        (' t="s"><v>1</v>', "text", ""),
        (text("NA"), "text", "NA"),
        (text("a_x000D_b & _x005F_x0041_"), "text", "a\rb & _x0041_"),
        (number("1.50E+3"), "number", "1.50E+3"),
        (number(45888, style=3), "number", "45888"),
        (number(45888, style=1), "date", "2025-08-19 00:00:00"),
        (number(45888.9999999, style=2), "date", "2025-08-20 00:00:00"),
        (number(59, style=1), "date", "1900-02-28 00:00:00"),
        (number("1e30", style=1), "number", "1e30"),
        (' t="d"><v>2025-08-19T10:00:00.6Z</v>', "date", "2025-08-19 10:00:01"),
        (' t="b"><v>0</v>', "boolean", "false"),
        (' t="e"><v>#REF!</v>', "error", "#REF!"),
        (formula("1+1", 3), "number", "3"),
        (formula("1+1"), None, None),
    ]
    cells = {f"AB{2 * row}": xml for row, (xml, _, _) in enumerate(cases, 1)} | {
        "A3": ' s="1">'
    }
    files = {
        "a": make_workbook({"S": cells}, shared=shared_strings),
        "b": make_workbook({"S": {"C7": number(1.5, style=1)}}, is_1904=True),
    }
    expected = [("a", "S", 2 * row, 28, *case[1:]) for row, case in enumerate(cases, 1)]
    assert_rows(
        workbooks.get_cells(decode_files(spark, files)),
        [*expected, ("b", "S", 7, 3, "date", "1904-01-02 12:00:00")],
    )


def test_parses_large_sheet_incrementally(spark):
    sheet = {f"A{row}": text(str(row)) for row in range(1, 70_001)}
    cells_df = workbooks.get_cells(
        decode_files(spark, {"a": make_workbook({"S": sheet})})
    )
    assert cells_df.where("cell_text = string(row_index)").distinct().count() == 70_000


def test_shared_formula_references_are_shifted_per_cell(spark):
    base_formula = "LOG10(Z1)+$A1+A$1+'Q1'!B2+SUM(C:C)&amp;\"A1\""
    cells = {
        "B2": f'><f t="shared" si="0">{base_formula}</f>',
        "C4": '><f t="shared" si="0"/><v>1</v>',
    }
    formulas_df = workbooks.get_formulas(
        decode_files(spark, {"a": make_workbook({"S": cells})})
    )
    assert_rows(
        formulas_df.where("row_index = 4").select("formula", "saved_text"),
        [("=LOG10(AA3)+$A3+B$1+'Q1'!C4+SUM(D:D)&\"A1\"", "1")],
    )


def test_named_sheet_takes_precedence_over_active_sheet(spark):
    files = {
        "named": make_workbook({"A": {}, RESULTS_SHEET: {}, "C": {}}, active=2),
        "active": make_workbook({RESULTS_SHEET.lower(): {}, "B & é": {}}, active=1),
        "unmarked": make_workbook({"A": {}, "B": {}}),
        "beyond": make_workbook({"A": {}, "B": {}}, active=9),
    }
    sheets_df = workbooks.get_sheets(decode_files(spark, files, "none"))
    expected = [
        ("named", RESULTS_SHEET),
        ("active", "B & é"),
        ("unmarked", "A"),
        ("beyond", "A"),
    ]
    assert_rows(
        sheets_df.where("is_picked").select("file_path", "sheet_name"), expected
    )
    assert_rows(
        workbooks.select_sheet(sheets_df).select("file_path", "sheet_name"), expected
    )


def test_load_workbook_returns_cells_or_raises_specific_error(spark, tmp_path):
    files = {name: data for name, (_, data) in INVALID_FILES.items()}
    write_files(
        tmp_path, files | {"sum.xlsx": make_workbook({"S": {"A1": formula("1+1", 2)}})}
    )
    assert load_workbook(spark, tmp_path / "sum.xlsx")[1].first().cell_text == "2"
    assert (
        load_workbook(spark, tmp_path / "sum.xlsx", False)[1].first().cell_text
        == "=1+1"
    )
    (tmp_path / "will not open.xlsx").mkdir()
    expected_errors = {
        "gone.xlsx": FileNotFoundError,
        "will not open.xlsx": PermissionError,
        "text.xlsx": workbooks.NotAZipError,
        "empty.xlsx": workbooks.NotAZipError,
        "checksum.xlsx": workbooks.CorruptWorkbookError,
    }
    for name, error_type in expected_errors.items():
        with pytest.raises(error_type):
            load_workbook(spark, tmp_path / name)


def test_loads_workbooks_from_disk_and_reports_invalid_files(spark, tmp_path, output):
    files = {name: data for name, (_, data) in INVALID_FILES.items()}
    root = write_files(
        tmp_path / "books",
        files | {"sub/ok.XLSX": zip_members(VALID_MEMBERS), "a.txt": b"x"},
    )
    store = load_workbooks(spark, root, output)
    assert_rows(store.read("cells"), [("sub/ok.XLSX", "Only", 1, 1, "text", "marker")])
    expected_invalid = [
        (name, status)
        for name, (status, data) in INVALID_FILES.items()
        if data is not None
    ]
    assert_rows(
        store.read("bad_workbooks").select("file_path", "status"), expected_invalid
    )


def test_summarizes_sheet_as_ledger(spark, output):
    header = [*reversed(HEADER.split("^")), "Amount"]
    base_row = ["Home Services", "Merch", "Acme", "Bill", "21110"]
    sheet = table(
        header,
        [*base_row, "(1)", "8/19/2025", "7"],
        [*base_row, None, "8/19/2025", "7"],
        base_row,
    )
    typed_cells = {"F4": number(10), "G4": number(45888, style=1)}
    files = {
        "ok": make_workbook({"Other": {}, RESULTS_SHEET: sheet | typed_cells}),
        "narrow": make_workbook({"S": table(header[2:]), "Full": sheet}),
        "blank": make_workbook({"S": {}}),
        "gone": None,
    }
    store = summarize_workbooks(spark, make_file_table(spark, files), output)
    assert_rows(store.read("totals"), [("ok", "Acme", 2, 0, 0, 9, 0)])
    assert_rows(
        store.read("skipped"),
        [
            ("narrow", "ok", ["Category", "merchType"]),
            ("blank", "ok", sorted(HEADER.split("^"))),
            ("gone", "absent", None),
        ],
    )


def test_reconciliation_reports_mismatches_with_ledger(spark):
    sheet_rows = [
        ["same", "5"],
        ["same", "tbd"],
        ["fewer", "5"],
        ["sum", "6"],
        ["new", None],
        ["NA", "1"],
    ]
    files = {
        "a": make_workbook({"S": table(["Document Number", "Amount"], *sheet_rows)})
    }
    ledger_rows = [
        ("same", "5"),
        ("same", None),
        ("fewer", "2"),
        ("fewer", "3"),
        ("sum", "5"),
        ("NA", "9"),
    ]
    ledger_df = make_ledger(
        spark, *[{"doc_number": doc, "amount": amount} for doc, amount in ledger_rows]
    )
    assert_rows(
        ops.reconcile_with_ledger(
            decode_files(spark, files, "picked"), ledger_df.union(ledger_df)
        ),
        [
            ("a", "fewer", "lines_differ", 1, 2, 5, 5),
            ("a", "sum", "amount_differs", 1, 1, 6, 5),
            ("a", "new", "not_in_ledger", 1, 0, 0, 0),
        ],
    )


def test_derives_next_week_from_sheet_headers(spark):
    sheets = {
        "open": table(["Vendor", "Period 9- Week 4", "Period 1- Week 2", None, "Notes"])
        | {"H1": formula("1")},
        "full": table(["Period 12- Week 52"]),
        "lower": table([], ["Period 1- Week 1"]),
    }
    assert_rows(
        ops.workbook_next_week(
            decode_files(spark, {"a": make_workbook(sheets)}, "headers")
        ),
        [("a", "open", 4, "Period 2- Week 5", 6), ("a", "full", 52, None, None)],
    )


def test_export_is_replaced_atomically(spark, tables, output):
    fiscal_years_df = read_table(spark, tables, "fiscal_years")

    def list_exported_files() -> list[str]:
        folder = Path(Store(spark, output).folder("workbooks").removeprefix("file:"))
        return sorted(path.name for path in folder.iterdir())

    export_summary_workbooks(
        make_ledger(spark, {}, {"txn_date": "2/1/2024"}), fiscal_years_df, output
    )
    assert list_exported_files() == ["FY2023_W53.xlsx", "FY2025_W29.xlsx"]
    with pytest.raises(workbooks.SheetTooLongError, match="FY2025_W29"):
        export_summary_workbooks(
            make_ledger(spark, {}, {"vendor_name": "B"}),
            fiscal_years_df,
            output,
            max_rows=2,
        )
    assert list_exported_files() == ["FY2023_W53.xlsx", "FY2025_W29.xlsx"]

    store = export_summary_workbooks(
        make_ledger(spark, {"amount": "(1.005)"}), fiscal_years_df, output, max_rows=2
    )
    assert list_exported_files() == ["FY2025_W29.xlsx"]
    workbook_bytes = Path(
        store.folder("workbooks").removeprefix("file:"), "FY2025_W29.xlsx"
    ).read_bytes()
    cells = reference_read_workbook(workbook_bytes)["Period 7- Week 29"]
    expected_headers = ["Vendor", "Accrued Purchases", "Adjustments", "Bill", "Payment"]
    assert [cells[1, n][1] for n in range(1, 6)] == expected_headers
    assert cells[2, 4] == ("number", "-1.01", None)
