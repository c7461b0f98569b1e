from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ledgerloom import (
    FILE_HEADERS,
    DateRange,
    LedgerColumns,
    Segment,
    filter_ledger,
    scan_extract,
    summarize_week,
    vendor_totals,
)
from ledgerloom.sources.tables import read_table
from tests.spreadsheets import make_workbook
from tests.support import (
    WEEK,
    assert_rows,
    extract_name,
    make_df,
    make_ledger,
    to_decimals,
    write_files,
)

# Synthetic extract with one edge case per row.
GOLDEN_EXTRACT = '''row_id^Date^Amount^Account^Type^Name^merchType^Category
1^8/18/2025^$1,000.00^21109 Accrued^Item Receipt^Acme^Merch^Home Services
2^8/19/2025^200.50^21142 Clearing^Bill^Acme^Merch^" home SERVICES "
3^8/20/2025^(50.25)^21142 Clearing^Bill Credit^Acme^Merch^Home Services
4^8/20/2025^300^"21110 Trade ^ ""main"""^VendorBill^Acme^Merch^Home Services
5^8/21/2025^($40.00)^21142^Vendor Credit^Acme^Merch^Home Services
6^8/24/2025^-500^21110^BillPayment^Acme^Merch^Home Services
7^8/22/2025^70^21117^Journal Entry^Birch^Merch^Home Services
8^8/22/2025^11^21109^Journal^Birch^Merch^Home Services
9^8/22/2025^5^^Journal^Birch^Merch^Home Services
10^8/23/2025^90^" 13150 Prepaid"^Vendor   Prepayment^Birch^Merch^Home Services
11^8/23/2025^(30)^13150^VendorPrepayment Application^Birch^Merch^Home Services
12^8/23/2025^8^211090^ItemReceipt^Birch^Merch^Home Services
13^8/19/2025^999^21110^Item Receipt^Cedar^Merch^Home Services
14^8/19/2025^77^21110^BillCredit^Cedar^Merch^Home Services
15^8/19/2025^12^21110^Bill^acme^Merch^Home Services
16^8/19/2025^60^21110^Bill^^Merch^Home Services
17^8/19/2025^61^21110^Bill^NA^Merch^Home Services
18^8/17/2025^100^21110^Bill^Acme^Merch^Home Services
19^8/25/2025^100^21110^Bill^Acme^Merch^Home Services
20^not a date^100^21110^Bill^Acme^Merch^Home Services
21^8/19/2025^0.00^21110^Bill^Dune^Merch^Home Services
22^8/19/2025^100-^21110^Bill^Dune^Merch^Home Services
23^8/19/2025^100^21110^Bill^Elm^merch^Home Services
24^8/19/2025^100^21110^Bill^Elm^"Merch "^Home Services
25^8/19/2025^100^21110^Bill^Elm^Merch^Home  Services
26^8/19/2025^100^21110^Bill^Elm^Merch^
'''
EXPECTED_SUMMARY = [
    ("Acme", *to_decimals("1150.25", 0, 260, -500)),
    ("Birch", 8, 16, 70, 60),
    ("Cedar", 0, 0, 0, 0),
    ("acme", 0, 0, 12, 0),
]
HEADINGS = ["Vendor", "Accrued Purchases", "Adjustments", "Bill", "Payment"]
LATEST_EXTRACT_NAME = extract_name("20250825_060000")


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    files = {
        LATEST_EXTRACT_NAME: GOLDEN_EXTRACT.encode(),
        "report.xlsx": make_workbook({"A": {}, "B": {}}, active=1),
    }
    return write_files(tmp_path_factory.mktemp("reports"), files)


@pytest.fixture(scope="module")
def golden(spark, folder):
    return scan_extract(spark, f"{folder}/{LATEST_EXTRACT_NAME}").checkpoint()


def test_summarize_week_end_to_end(spark, folder):
    result = summarize_week(spark, folder, WEEK, workbook=f"{folder}/report.xlsx")
    assert (
        result.extract_path.endswith(LATEST_EXTRACT_NAME) and result.column_count == 8
    )
    assert result.totals.columns == HEADINGS
    assert [tuple(row) for row in result.totals.collect()] == EXPECTED_SUMMARY
    assert_rows(result.row_counts, [(26, 24, 22, 20, 19, 17, 15, 13)])
    assert_rows(
        result.sheets.select("sheet_name", "is_picked"), [("A", False), ("B", True)]
    )


def test_filter_then_aggregate_matches_expected_summary(golden):
    totals_df = vendor_totals(
        filter_ledger(golden, columns=FILE_HEADERS), WEEK, FILE_HEADERS
    )
    assert [tuple(row) for row in totals_df.collect()] == EXPECTED_SUMMARY


def test_unfiltered_totals_include_vendors_without_amounts(golden):
    expected = [*EXPECTED_SUMMARY, ("Dune", 0, 0, 0, 0), ("Elm", 0, 0, 400, 0)]
    assert_rows(vendor_totals(golden, WEEK, FILE_HEADERS), expected)


def test_date_range_without_rows_preserves_columns(golden):
    totals_df = vendor_totals(
        golden, DateRange("2024-01-01", "2024-12-31"), FILE_HEADERS
    )
    assert totals_df.columns == HEADINGS and totals_df.isEmpty()


def test_filter_ledger_is_idempotent(golden):
    filtered_df = filter_ledger(golden, columns=FILE_HEADERS)
    assert filtered_df.columns == golden.columns
    assert_rows(filter_ledger(filtered_df, columns=FILE_HEADERS), filtered_df)


def test_supports_custom_schema_and_segment(spark):
    columns = LedgerColumns(
        "posted on", "net.amount", "gl", "kind", "Vendor", "line", "area"
    )
    ledger_df = make_df(
        spark,
        [
            (
                datetime(2025, 8, 24, 23, 59, 59, 5),
                1.5,
                21110,
                "Bill",
                "Acme",
                None,
                "GARDEN",
            ),
            (
                datetime(2025, 8, 24),
                float("nan"),
                21110,
                "Bill",
                "Birch",
                None,
                "Garden",
            ),
            (datetime(2025, 8, 24), 2.0, 21110, "Bill", "Cedar", "Merch", "Garden"),
        ],
        """`posted on` timestamp_ntz, `net.amount` double, gl int, kind string, Vendor string,
           line string, area string""",
    )
    filtered_df = filter_ledger(ledger_df, Segment("", "Garden"), columns)
    assert_rows(
        vendor_totals(filtered_df, WEEK, columns),
        [("Acme", *to_decimals(0, 0, "1.5", 0))],
    )


def test_filter_ledger_reports_first_missing_column(spark):
    ledger_df = make_ledger(spark)
    with pytest.raises(KeyError, match="'amount'"):
        filter_ledger(ledger_df.drop("category", "merch_type", "amount"))
    with pytest.raises(KeyError, match="'merch_type'"):
        filter_ledger(ledger_df.drop("category", "merch_type"))
    with pytest.raises(KeyError, match="'category'"):
        filter_ledger(ledger_df.withColumnRenamed("category", "Category"))


def test_vendor_totals_reports_all_missing_columns(spark):
    with pytest.raises(KeyError, match=r"\['amount', 'txn_date'\]"):
        vendor_totals(make_ledger(spark).drop("txn_date", "amount"), WEEK)


@pytest.mark.parametrize("start", [None, "soon", "2025-02-30", "2025-08-25"])
def test_date_range_rejects_invalid_bounds(start):
    with pytest.raises(ValueError):
        DateRange(start, "2025-08-24")


def test_date_range_truncates_bounds_to_dates():
    day = date(2025, 8, 19)
    assert DateRange(datetime(2025, 8, 19, 17, 30), " 8/19/2025 8:00") == DateRange(
        day, day
    )


def test_adjacent_range_totals_are_additive_regardless_of_partitioning(spark, tables):
    filtered_df = filter_ledger(read_table(spark, tables, "ap_ledger"))
    first_half_df = vendor_totals(
        filtered_df.repartition(7), DateRange("2024-01-01", "2024-06-30")
    )
    second_half_df = vendor_totals(filtered_df, DateRange("2024-07-01", "2024-12-31"))
    combined_df = (
        first_half_df.union(second_half_df)
        .groupBy("Vendor")
        .agg(*map(F.sum, HEADINGS[1:]))
    )
    assert_rows(
        combined_df, vendor_totals(filtered_df, DateRange("2024-01-01", "2024-12-31"))
    )
