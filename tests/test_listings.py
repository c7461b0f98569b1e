from datetime import datetime
from decimal import Decimal

import pytest

from ledgerloom import append_week_column
from ledgerloom.jobs import listings as jobs
from ledgerloom.plans import listings as queries
from ledgerloom.plans.specifications import load_query_sql
from ledgerloom.sources.tables import SCHEMAS, read_table
from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_duckdb_connection,
    make_df,
    make_ledger,
)


def make_wide_listing(spark, headers: list[str]):
    schema = ", ".join(
        ["Vendor string", *(f"`{header}` decimal(9,2)" for header in headers)]
    )
    return make_df(spark, [("Acme", *[Decimal(1)] * len(headers))], schema)


@pytest.mark.parametrize(
    ("headers", "is_53_week", "added"),
    [
        (["Period 5- Week 20"], False, "Period 5- Week 21"),
        (["Period 1- Week 4"], False, "Period 2- Week 5"),
        (["Period 3- Week 13", "Period 2- Week 9"], False, "Period 4- Week 14"),
        (["Total PERIOD99 - week22 (adj.)"], False, "Period 6- Week 23"),
        (["Period 12- Week 52"], True, "Period 12- Week 53"),
    ],
)
def test_append_week_column_adds_next_week(spark, headers, is_53_week, added):
    extended_df, column_name = append_week_column(
        make_wide_listing(spark, headers), is_53_week
    )
    assert column_name == added and extended_df.columns == ["Vendor", *headers, added]
    assert (
        extended_df.dtypes[-1][1] == "decimal(9,2)" and extended_df.first()[-1] is None
    )


@pytest.mark.parametrize(
    ("header", "is_53_week"),
    [("Period 12- Week 52", False), ("Period 12- Week 53", True), ("Week 7", False)],
)
def test_append_week_column_raises_without_next_week(spark, header, is_53_week):
    with pytest.raises(ValueError):
        append_week_column(make_wide_listing(spark, [header]), is_53_week)


def test_append_week_column_uses_fill_value(spark):
    assert (
        append_week_column(make_wide_listing(spark, ["Period 1- Week 1"]), fill=0)[
            0
        ].first()[-1]
        == 0
    )


def test_listing_built_from_ledger_matches_weekly_totals(spark, tables):
    listing_df = queries.append_filled_column(spark, tables)
    assert listing_df.columns[-2:] == ["Period 7- Week 29", "Period 7- Week 30"]
    expected = create_duckdb_connection(tables).sql(
        f"""SELECT vendor, week_label, bill FROM ({load_query_sql("vendor_weekly_totals")})
            WHERE fiscal_year = 2025 AND fiscal_week <= 29 AND bill != 0"""
    )
    unpivoted_df = listing_df.unpivot(
        "vendor", listing_df.columns[1:], "week", "bill"
    ).where("bill != 0")
    assert_rows(unpivoted_df, expected.fetchall())


@pytest.fixture
def small(spark):
    defaults = {"book_name": "b", "fiscal_year": 2025, "class_name": "bill"}
    variants = [
        {"headers": ["Period 7- Week 28", "Notes"]},
        {"headers": ["Notes"]},
        {"headers": ["Period 12- Week 52"]},
        {"headers": ["Period 12- Week 52"], "is_53_week": True},
        {"headers": ["Period 7- Week 28"], "class_name": "Bill"},
    ]
    listings = [
        {"listing_id": n, **defaults, **variant}
        for n, variant in enumerate(variants, 1)
    ]
    rows = [(1, 1, "Acme", ["$5"]), (2, 1, None, ["1", "2", "3"]), (3, 2, "Acme", None)]
    return (
        make_df(spark, listings, SCHEMAS["week_listings"]),
        make_df(spark, rows, SCHEMAS["listing_rows"]),
    )


def test_extend_listings_fills_cells_and_reports_rejected_listings(small, output):
    store = jobs.extend_listings(*small, output, fill="0")
    cells_df = store.read("rows").select("row_id", "cells")
    assert_rows(cells_df, [(1, ["$5", None, "0"]), (2, ["1", "2", "0"])])
    assert_rows(store.read("refused"), [(2, "no_week_header"), (3, "year_end")])


def test_post_week_to_listings_is_idempotent(spark, tables, small, output):
    job_args = (
        *small,
        make_ledger(spark, {}, {}),
        read_table(spark, tables, "fiscal_years"),
        output,
    )
    jobs.post_week_to_listings(*job_args)
    store = jobs.post_week_to_listings(*job_args)
    headers = ["Period 7- Week 28", "Notes", "Period 7- Week 29"]
    assert_rows(store.read("listings").select("listing_id", "headers"), [(1, headers)])
    assert_rows(
        store.read("rows").select("headers", "cells"),
        [(headers, ["$5", None, "200.000000"]), (headers, ["1", "2", None])],
    )
    reasons = ["no_week_header", "year_end", "week_not_in_calendar", "unknown_class"]
    assert_rows(store.read("skipped"), enumerate(reasons, 2))


def test_consolidation_handles_replayed_and_out_of_order_versions(
    spark, awkward_tables, output
):
    listings_df = read_table(spark, awkward_tables, "week_listings")
    rows_df = read_table(spark, awkward_tables, "listing_rows")
    jobs.consolidate_listings(
        listings_df.where("hash(listing_id) > 0"), rows_df, output
    )
    merged_df = queries.consolidate_listings(spark, awkward_tables, output)
    assert_matches_sql(merged_df, "consolidate_listings", awkward_tables)


def test_completed_listings_roll_over_and_can_be_extended(
    spark, tables, output, tmp_path
):
    full_year_headers = [
        "Note",
        "Period 0- Week 0",
        "Period 1- Week 1",
        "period 12 - week 52",
    ]
    earlier = datetime(2025, 1, 1)
    later = datetime(2025, 2, 1)
    versions = [
        (1, "rolls", None, 2022, None, "bill", full_year_headers),
        (2, "rolls", earlier, 2022, None, "bill", full_year_headers),
        (3, "reopened", earlier, 2024, False, "bill", full_year_headers),
        (4, "reopened", later, 2024, False, "bill", full_year_headers[:3]),
        (5, "long year", earlier, 2023, True, "bill", full_year_headers),
        (6, "undated", earlier, None, False, "bill", full_year_headers),
        (
            7,
            "overrun",
            earlier,
            2024,
            False,
            "bill",
            [*full_year_headers, "Period 12- Week 53"],
        ),
        (8, "blank", earlier, 2024, False, "bill", None),
    ]
    rows = [
        (1, 2, "Acme", ["9", "9", "$1,000.50", "(2)", "9"]),
        (2, 2, "Acme", [None, None, "soon", "3"]),
        (3, 2, None, None),
        (4, 2, None, []),
        (5, 1, "Older", ["1"] * 4),
        (6, 3, "Acme", ["1"] * 4),
    ]
    listings_df = make_df(spark, versions, SCHEMAS["week_listings"])
    rows_df = make_df(spark, rows, SCHEMAS["listing_rows"])
    fiscal_years_df = read_table(spark, tables, "fiscal_years")
    for _ in range(2):
        store = jobs.roll_listings_to_new_year(
            listings_df, rows_df, fiscal_years_df, output
        )
    new_listings_df = store.read("listings")
    new_rows_df = store.read("rows")
    assert_rows(
        new_listings_df.select("closed_listing_id", "fiscal_year", "is_53_week"),
        [(2, 2023, True)],
    )
    assert_rows(
        store.read("not_rolled").drop("book_name"),
        [(4, "year_not_complete"), (5, "year_not_complete"), (6, "no_fiscal_year")]
        + [(7, "beyond_year_end"), (8, "no_week_header")],
    )
    extended_df = jobs.extend_listings(
        new_listings_df, new_rows_df, str(tmp_path / "week 2")
    ).read("rows")
    headers = ["Prior Year Total", "Period 1- Week 1", "Period 1- Week 2"]
    assert_rows(
        extended_df.select("vendor_name", "headers", "cells"),
        [
            ("Acme", headers, ["1001.500000", None, None]),
            (None, headers, ["0.000000", None, None]),
        ],
    )
    all_listings_df = listings_df.unionByName(
        new_listings_df.select(listings_df.columns)
    )
    rerun_store = jobs.roll_listings_to_new_year(
        all_listings_df, rows_df, fiscal_years_df, str(tmp_path / "again")
    )
    assert rerun_store.read("listings").isEmpty()
