"""End-to-end tests for the weekly job and report workbook updates. All files are synthetic."""

import io
import json
import re
import zipfile
from datetime import date
from pathlib import Path

import pytest

from ledgerloom import Rule, run_weekly_report
from ledgerloom.jobs.workbooks import update_report_workbooks
from ledgerloom.operators.extracts import summarize_date_formats
from ledgerloom.plans import listings
from ledgerloom.sources.files import FileTable
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.xlsx import open_workbook
from ledgerloom.sources.xlsx_edit import with_columns
from tests.spreadsheets import (
    formula,
    members,
    number,
    reference_read_workbook,
    table,
    make_workbook,
    zip_members,
)
from tests.support import (
    HEADER,
    WEEK,
    assert_rows,
    make_extract,
    extract_name,
    make_file_table,
    make_ledger,
    unreadable,
    write_files,
)

EXTRACT_NAME = extract_name("20250825_060000")
WORKBOOK_BYTES = make_workbook({"A": {}, "B": {}}, active=1)


def make_extract_with_dates(*dates: str) -> bytes:
    lines = [f"{raw_date}^10^21110^Bill^Acme^Merch^Home Services" for raw_date in dates]
    return "\n".join([HEADER, *lines]).encode()


def test_run_records_are_written_and_upserted_on_rerun(spark, tmp_path, output):
    extra_lines = b"\nsoon^5^21110^Bill^A^Merch^Home Services\n8/19/2025^0\n"
    extra_lines += make_extract_with_dates("1/1/2025").removeprefix(HEADER.encode())
    files = {
        f"full/{EXTRACT_NAME}": make_extract(f=1, E=2, D=3, C=4, B=5, A=6)
        + extra_lines,
        f"quiet/{EXTRACT_NAME}": make_extract_with_dates("1/1/2025"),
        f"zero/{EXTRACT_NAME}": b"",
        "none/report.xlsx": WORKBOOK_BYTES,
        **unreadable(f"bad/{EXTRACT_NAME}", make_extract(A=1)),
        **unreadable("none/locked.xlsx", WORKBOOK_BYTES),
    }
    root = write_files(tmp_path / "drop", files)
    store = run_weekly_report(spark, root, f"{root}/none/report.xlsx", output, WEEK)
    workbook_fields = (f"{root}/none/report.xlsx", "ok", ["A", "B"], "B")
    null_metrics = [None] * 10
    assert_rows(
        store.read("runs"),
        [
            (
                "full",
                "sound",
                EXTRACT_NAME,
                9,
                7,
                8,
                1,
                6,
                0,
                0,
                21,
                0,
                list("ABCDE"),
                *workbook_fields,
            ),
            (
                "quiet",
                "sound",
                EXTRACT_NAME,
                1,
                7,
                1,
                0,
                0,
                0,
                0,
                0,
                0,
                [],
                *workbook_fields,
            ),
            ("zero", "empty", EXTRACT_NAME, *null_metrics, *workbook_fields),
            ("none", "no_extract", None, *null_metrics, *workbook_fields),
            ("bad", "unreadable", EXTRACT_NAME, *null_metrics, *workbook_fields),
        ],
    )
    assert store.read("summaries").count() == 6 and store.read("previews").count() == 5

    rerun_files_df = make_file_table(spark, {f"full/{EXTRACT_NAME}": make_extract(Z=7)})
    for name, status in [("locked", "locked"), ("gone/gone", "absent")]:
        run_weekly_report(
            spark, rerun_files_df, f"{root}/none/{name}.xlsx", output, WEEK
        )
        run_record_df = store.read("runs").where("folder = 'full'")
        assert_rows(
            run_record_df.select("bill", "workbook_status", "sheet_names"),
            [(7, status, None)],
        )
    assert store.read("runs").count() == 5
    assert_rows(store.read("previews").select("vendor", "line_no"), [("Z", 1)])


def test_summarizes_date_formats(spark):
    valid_dates = [
        "8/19/2025",
        " 8/19/2025 2:30 pm",
        "08/25/2025 12:00:59 AM",
        "2025-8-19T0:00",
    ]
    valid_dates += ["8/19/25", "1/2/99", "19/8/2025", "2.1.2025", "NA"]
    invalid_dates = [
        "8/19/2025 13:00 PM",
        "8/19/2025 0:30 AM",
        "2025-08-19t10:00",
        "2025-08-19T24:00",
    ]
    invalid_dates += ["2/30/25", "19/8.2025", "019/8/2025", "1.1.0000", " "]
    files = {
        EXTRACT_NAME: make_extract_with_dates(*valid_dates, *invalid_dates),
        f"overlong/{EXTRACT_NAME}": make_extract_with_dates("8/19/25") + b"^x",
    }
    day = date(2025, 8, 19)
    assert_rows(
        summarize_date_formats(FileTable(make_file_table(spark, files)), WEEK),
        [
            (EXTRACT_NAME, "usual", 1, day, day, 10),
            (EXTRACT_NAME, "am_pm", 2, day, date(2025, 8, 25), 10),
            (EXTRACT_NAME, "iso_t", 1, day, day, 10),
            (EXTRACT_NAME, "short_year", 2, day, date(2099, 1, 2), 10),
            (EXTRACT_NAME, "day_first", 2, date(2025, 1, 2), day, 10),
            (EXTRACT_NAME, "missing", 1, None, None, 0),
            (EXTRACT_NAME, "unreadable", 9, None, None, 0),
        ],
    )


def test_appends_final_week_of_53_week_fiscal_year(spark, tables):
    listing_df = listings.append_filled_column(
        spark, tables, year=2023, through_week=52
    )
    assert listing_df.columns[-1] == "Period 12- Week 53"


def test_updates_report_workbooks_from_disk(spark, tables, tmp_path, output):
    vendor_rows = [["Acme"], ["Total"], ["NA"], ["Nobody"], ["Acme"]]
    listing_sheet = table(["Vendor", "Period 7- Week 28"], *vendor_rows) | {
        "A9": number(1),
        "D9": formula("1"),
    }
    year_end_sheet = table(["Vendor", "Period 12- Week 52"], ["Acme"])
    files = {
        "sub/_50%.xlsx": make_workbook({"L": listing_sheet, "F": year_end_sheet}),
        "plain.xlsx": WORKBOOK_BYTES,
    }
    files |= {"x.xlsx": b"x", **unreadable("locked.xlsx", WORKBOOK_BYTES)}
    root = write_files(tmp_path / "books", files)
    excluded_lines = {"txn_date": "8/25/2025"}, {"vendor_name": "Total"}
    ledger_df = make_ledger(spark, {"amount": "(1.005)"}, *excluded_lines)
    for _ in range(2):
        fiscal_years_df = read_table(spark, tables, "fiscal_years")
        store = update_report_workbooks(root, ledger_df, fiscal_years_df, output, 2025)

    (updated,) = store.read("updated").collect()
    folder = Path(store.folder("workbooks").removeprefix("file:"))
    assert [path for path in folder.rglob("*") if path.is_file()] == [
        folder / updated.saved_path
    ]
    expected = reference_read_workbook(files[updated.file_path])
    amounts_by_row = {2: "-1.01", 3: "-2.02", 5: "0.00", 6: "-1.01"}
    expected["L"] |= {
        (row, 5): ("number", amount, None) for row, amount in amounts_by_row.items()
    }
    expected["L"][1, 5] = ("text", "Period 7- Week 29", None)
    assert (
        reference_read_workbook((folder / updated.saved_path).read_bytes()) == expected
    )
    assert Path(root, updated.file_path).read_bytes() == files[updated.file_path]
    assert_rows(store.read("refused"), [("sub/_50%.xlsx", "F", "year_end")])
    skip_reasons = {
        "plain.xlsx": "nothing_to_update",
        "x.xlsx": "not_zip",
        "locked.xlsx": "locked",
    }
    assert_rows(store.read("skipped").drop("detail"), skip_reasons.items())


def test_new_cells_replace_empty_cells_with_any_namespace_prefix():
    sheet_xml = """<x:worksheet xmlns:x="urn:x"><x:dimension ref="A1:A3"/><x:sheetData>
        <x:row r="1"><x:c r="A1"><x:v>1</x:v></x:c><x:c r="B1" s="3"/><x:c r="D1" s="1"/></x:row>
        <x:row><x:c><x:v>2</x:v></x:c><x:c s="1"></x:c></x:row>
        <x:row r="3"><x:c r="A3"><x:v>3</x:v></x:c><x:c r="C3"/></x:row>
        </x:sheetData></x:worksheet>"""
    original = zip_members(members({"S": {}}) | {"xl/worksheets/sheet1.xml": sheet_xml})
    edited = with_columns(original, {1: (2, {1: "a<b", 2: 5, 3: 6})})
    cells = [
        cell[1:3] for _, row in open_workbook(edited)[2].rows(1) for cell in row[1:]
    ]
    assert cells == [("text", "a<b"), ("number", "5"), ("number", "6")]
    edited_xml = (
        zipfile.ZipFile(io.BytesIO(edited)).read("xl/worksheets/sheet1.xml").decode()
    )
    assert re.findall(r'r="([A-Z]\d)"', edited_xml) == [
        "A1",
        "B1",
        "D1",
        "B2",
        "A3",
        "B3",
        "C3",
    ]
    assert 'ref="A1:B3"' in edited_xml and '<x:c s="3" r="B1"' in edited_xml
