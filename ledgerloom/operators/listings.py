"""Weekly listings: manually maintained tables with a row per vendor and a column per fiscal week.

A single listing can be a regular wide DataFrame. Multiple listings with different columns are
stored as two tables: `listings` holds each listing's `headers`, and `rows` holds each vendor's
`cells`. Headers are always parsed once per listing, before the join with the rows.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ledgerloom import functions as L
from ledgerloom.functions.columns import aggregate, evaluate_once, remembered
from ledgerloom.functions.fiscal import format_week_column_name, parse_week_column_name
from ledgerloom.functions.measures import IS_CLASSIFIED
from ledgerloom.operators.calendar import (
    broadcast_calendar,
    build_fiscal_weeks,
    with_fiscal_week,
)
from ledgerloom.scaling.joins import lookup_join, salted_join

FIGURE_KEY = ["book_name", "vendor_name", "fiscal_week"]

# Initial columns of a new fiscal year's listing.
OPENING_HEADERS = ("Prior Year Total", format_week_column_name(1))

# A row's cells, truncated or null-padded to match the number of headers.
_ALIGNED_CELLS_SQL = """slice(concat(coalesce(cells, array()), array_repeat(NULL, size(headers))),
                          1, size(headers))"""


def build_wide_listing(
    reportable_df: DataFrame,
    fiscal_years: DataFrame,
    class_name: str,
    year: int,
    through_week: int,
) -> DataFrame:
    """Pivot the ledger into a listing of vendor totals for one class, with a column per week."""
    class_df = with_fiscal_week(
        reportable_df.where(F.col("class_name") == class_name), fiscal_years
    )
    year_to_date_df = class_df.where(
        f"fiscal_year = {year} AND fiscal_week <= {through_week}"
    )
    labels = [format_week_column_name(week) for week in range(1, through_week + 1)]
    return (
        year_to_date_df.groupBy("vendor")
        .pivot("week_label", labels)
        .sum("amount_value")
    )


def append_constant_column(
    df: DataFrame, name: str, fill: Any = None, data_type: DataType | str | None = None
) -> DataFrame:
    """Append a constant column. A null `fill` needs a `data_type` for the column to be writable."""
    value = F.lit(fill)
    return df.withColumn(name, value if data_type is None else value.cast(data_type))


def append_week_column(
    listing: DataFrame, is_53_week: bool = False, fill: Any = None
) -> tuple[DataFrame, str]:
    """Append the next fiscal week's column to a wide listing; return the listing and column name.

    The next week follows the highest week in the column names. A null `fill` is cast to the type of
    that week's column. Raises ValueError if there is no week column or the year is complete.
    """
    week_types = {
        parse_week_column_name(field.name): field.dataType for field in listing.schema
    }
    week_types.pop(None, None)
    if not week_types:
        raise ValueError(
            f"the listing has no week column such as {format_week_column_name(1)!r}"
        )
    latest = max(week_types)
    year_length = 52 + is_53_week
    if latest >= year_length:
        raise ValueError(
            f"no week follows week {latest} in a year of {year_length} weeks"
        )
    name = format_week_column_name(latest + 1)
    return (
        append_constant_column(
            listing, name, fill, week_types[latest] if fill is None else None
        ),
        name,
    )


@remembered
def _parse_header_weeks() -> Column:
    """Parse `headers` into an array of week numbers, with null for each non-week header."""
    return F.transform("headers", lambda header: L.week_from_label(header))


def explode_header_weeks(listings: DataFrame) -> DataFrame:
    """Return one row per listing header, with its parsed `fiscal_week`, if any."""
    headers_df = listings.selectExpr(
        "*", "posexplode(headers) AS (position, header)"
    ).selectExpr("listing_id", "is_53_week", "position + 1 AS col_index", "header")
    return headers_df.withColumn("fiscal_week", L.week_from_label("header"))


def with_next_week(listings: DataFrame) -> DataFrame:
    """Add each listing's latest week and the number, period and label of its next week.

    `status` is `ok`, `no_week_header` or `year_end`; the three `next_` columns are null unless ok.
    """
    return (
        listings.withColumn(
            "latest_week", evaluate_once(F.array_max(_parse_header_weeks()))
        )
        .withColumn("next_week", L.next_week("latest_week", "is_53_week"))
        .withColumns(
            {
                "next_period": L.fiscal_period("next_week", "is_53_week"),
                "next_label": L.week_label("next_week", "is_53_week"),
                "status": F.expr("""CASE WHEN latest_week IS NULL THEN 'no_week_header'
                            WHEN next_week IS NULL THEN 'year_end' ELSE 'ok' END"""),
            }
        )
    )


def _append_next_week_cell(joined_df: DataFrame, cell: Column) -> DataFrame:
    return joined_df.withColumns(
        {
            "new_header": F.col("next_label"),
            "headers": F.expr("array_append(headers, next_label)"),
            "cells": F.concat(F.expr(_ALIGNED_CELLS_SQL), F.array(cell.cast("string"))),
        }
    )


def append_next_week(
    listings: DataFrame, rows: DataFrame, fill: str | None = None
) -> DataFrame:
    """Return the rows of listings that have a next week, each with a `fill` cell appended."""
    extendable_df = with_next_week(listings).where("status = 'ok'")
    joined_df = salted_join(rows, extendable_df, ["listing_id"])
    return _append_next_week_cell(joined_df, F.lit(fill)).select(
        "row_id", "listing_id", "vendor_name", "new_header", "headers", "cells"
    )


@remembered
def _parse_headers() -> Column:
    def parse_header(header: Column) -> Column:
        return F.struct(
            L.week_from_label(header).alias("week"),
            L.period_from_label(header).alias("claimed"),
        )

    def with_period(header: Column) -> Column:
        return header.withField("period", L.fiscal_period(header["week"], "is_53_week"))

    return F.transform(F.transform("headers", parse_header), with_period)


def audit_headers(listings: DataFrame) -> DataFrame:
    """Report out-of-range, missing, duplicate and mislabelled weeks per listing with week headers."""

    def sorted_distinct(weeks_sql: str) -> str:
        return f"sort_array(array_distinct({weeks_sql}))"

    parsed_df = (
        listings.select("listing_id", evaluate_once(_parse_headers()).alias("readings"))
        .where("exists(readings, h -> h.week IS NOT NULL)")
        .selectExpr("*", "filter(readings, h -> h.period IS NOT NULL).week AS weeks")
    )
    out_of_range_sql = (
        "filter(readings, h -> h.week IS NOT NULL AND h.period IS NULL).week"
    )
    week_range_sql = "coalesce(sequence(array_min(weeks), array_max(weeks)), array())"
    duplicates_sql = "filter(weeks, (week, i) -> array_position(weeks, week) <= i)"
    mislabelled_sql = "filter(readings, h -> h.claimed != h.period).week"
    return parsed_df.selectExpr(
        "listing_id",
        f"{sorted_distinct(out_of_range_sql)} AS outside_weeks",
        f"array_except({week_range_sql}, weeks) AS skipped_weeks",
        f"{sorted_distinct(duplicates_sql)} AS repeated_weeks",
        f"{sorted_distinct(mislabelled_sql)} AS wrong_period_weeks",
        "weeks = sort_array(weeks) AS in_order",
    )


def _explode_week_cells(listings: DataFrame, rows: DataFrame) -> DataFrame:
    """Return one row per non-null cell in a week column, joined with its listing's columns."""
    header_weeks_df = listings.withColumn("weeks", _parse_header_weeks()).drop(
        "headers"
    )
    return (
        salted_join(rows, header_weeks_df, ["listing_id"])
        .selectExpr("* EXCEPT (cells)", "posexplode(cells) AS (position, cell)")
        .selectExpr("*", "get(weeks, position) AS fiscal_week")
        .where("cell IS NOT NULL AND fiscal_week IS NOT NULL")
        .withColumn("figure", evaluate_once(L.parse_amount("cell")))
    )


def unpivot_listings(listings: DataFrame, rows: DataFrame) -> DataFrame:
    """Unpivot non-null week cells to typed figures. Periods follow the calendar, not the header."""
    return _explode_week_cells(listings, rows).select(
        "row_id",
        F.expr("position + 1 AS col_index"),
        "listing_id",
        "vendor_name",
        "fiscal_week",
        L.fiscal_period("fiscal_week", "is_53_week").alias("fiscal_period"),
        "figure",
    )


def plan_posting(listings: DataFrame, fiscal_years: DataFrame) -> DataFrame:
    """Add the Monday of each listing's next week, and a `skip_reason` if it can't be posted."""
    calendar_df = build_fiscal_weeks(fiscal_years).selectExpr(
        "fiscal_year", "fiscal_week AS next_week", "week_start"
    )
    return (
        with_next_week(listings)
        .join(broadcast_calendar(calendar_df), ["fiscal_year", "next_week"], "left")
        .selectExpr(
            "*",
            f"""CASE WHEN status != 'ok' THEN status
                     WHEN week_start IS NULL THEN 'week_not_in_calendar'
                     WHEN ({IS_CLASSIFIED}) IS NOT TRUE THEN 'unknown_class' END AS skip_reason""",
        )
    )


def post_week(
    plan_df: DataFrame, rows: DataFrame, reportable_df: DataFrame
) -> DataFrame:
    """Return the rows of listings accepted by `plan_posting`, with the ledger `figure` appended.

    The figure is the vendor's total for the listing's class and next week. Only the weeks and
    classes required by at least one listing are aggregated.
    """
    join_keys = ["week_start", "class_name"]
    postable_df = plan_df.where("skip_reason IS NULL").select(
        "listing_id", "headers", "next_label", *join_keys
    )
    required_keys_df = broadcast_calendar(postable_df.select(*join_keys).distinct())
    totals_df = aggregate(
        reportable_df.select("*", L.week_start()).join(
            required_keys_df, join_keys, "left_semi"
        ),
        [*join_keys, "vendor AS vendor_name"],
        "sum(amount_value) AS total",
    )
    joined_df = salted_join(rows, postable_df, ["listing_id"])
    figures_df = salted_join(
        joined_df, totals_df, [*join_keys, "vendor_name"], "left"
    ).selectExpr("*", "if(vendor_name IS NULL, NULL, coalesce(total, 0)) AS figure")
    return _append_next_week_cell(figures_df, F.col("figure")).select(
        "row_id",
        "listing_id",
        "vendor_name",
        "new_header",
        "figure",
        "headers",
        "cells",
    )


def extract_listing_figures(listings: DataFrame, rows: DataFrame) -> DataFrame:
    """Return each saved version's figures per vendor and week, as input to `get_latest_figures`."""
    cells_df = _explode_week_cells(listings, rows.where("vendor_name IS NOT NULL"))
    return aggregate(
        cells_df.where("figure IS NOT NULL"),
        [*FIGURE_KEY, "saved_at", "listing_id"],
        "sum(figure) AS figure",
    ).selectExpr("*", "1L AS versions", "false AS was_revised")


def get_latest_figures(figures_df: DataFrame) -> DataFrame:
    """Return the most recently saved figure for each book, vendor and week.

    The output has the same columns as the input, so further versions can be merged incrementally,
    in any order, with the same result as merging them all at once.
    """
    return aggregate(
        figures_df,
        FIGURE_KEY,
        "max(struct(saved_at, listing_id, figure)) AS winner",
        "sum(versions) AS versions",
        "any(was_revised) OR min(figure) != max(figure) AS was_revised",
    ).selectExpr(*FIGURE_KEY, "winner.*", "versions", "was_revised")


def plan_year_end(listings: DataFrame) -> DataFrame:
    """Return each book's latest version, with a `reason` if it can't be closed.

    `reason` is `no_fiscal_year`, `no_week_header`, `year_not_complete` or `beyond_year_end`.
    There is no fallback to an older version.
    """
    version_sql = (
        "struct(saved_at, listing_id, fiscal_year, is_53_week, class_name, latest_week)"
    )
    latest_week_df = listings.withColumn(
        "latest_week", F.array_max(_parse_header_weeks())
    )
    return (
        aggregate(latest_week_df, ["book_name"], f"max({version_sql}) AS latest")
        .select("book_name", "latest.*")
        .withColumn("last_week", L.weeks_in_year("is_53_week"))
        .selectExpr(
            "* EXCEPT (last_week)",
            """CASE WHEN try_add(fiscal_year, 1) IS NULL THEN 'no_fiscal_year'
                    WHEN latest_week IS NULL THEN 'no_week_header'
                    WHEN latest_week < last_week THEN 'year_not_complete'
                    WHEN latest_week > last_week THEN 'beyond_year_end' END AS reason""",
        )
    )


def build_next_year_listings(
    closed_listings: DataFrame, fiscal_years: DataFrame
) -> DataFrame:
    """Build next year's listing for each closed listing, linked by `closed_listing_id`.

    The id is a hash of the book and year, and `saved_at` is one second after the closed listing's,
    so the new listing is deterministic across runs and becomes its book's latest version.
    """
    next_year_df = closed_listings.selectExpr(
        "book_name",
        "coalesce(saved_at + INTERVAL 1 SECOND, TIMESTAMP_NTZ '1970-01-01') AS saved_at",
        "fiscal_year + 1 AS fiscal_year",
        "class_name",
        "listing_id AS closed_listing_id",
    )
    years_df = fiscal_years.select("fiscal_year", "is_53_week")
    return lookup_join(next_year_df, years_df, ["fiscal_year"], "left").select(
        F.xxhash64("book_name", "fiscal_year").alias("listing_id"),
        "book_name",
        "saved_at",
        "fiscal_year",
        F.expr("is_53_week IS TRUE AS is_53_week"),
        "class_name",
        F.lit(list(OPENING_HEADERS)).alias("headers"),
        "closed_listing_id",
    )


def build_carry_forward_rows(
    new_listings: DataFrame, listings: DataFrame, rows: DataFrame
) -> DataFrame:
    """Build the rows of `new_listings`: one per vendor name, with its `prior_year_total`.

    The total sums every parseable cell for week 1 or later, so it excludes the closed listing's
    own carried-forward balance. Rows with a null vendor name are grouped into a single row.
    """
    id_map_df = new_listings.selectExpr(
        "closed_listing_id AS listing_id", "listing_id AS new_id"
    )
    closed_df = listings.select(
        "listing_id", _parse_header_weeks().alias("weeks")
    ).join(id_map_df, "listing_id")
    cells_df = (
        salted_join(rows, closed_df, ["listing_id"])
        .selectExpr(
            "new_id",
            "vendor_name",
            "weeks",
            "posexplode_outer(cells) AS (position, cell)",
        )
        .withColumn(
            "figure",
            F.when(F.expr("get(weeks, position) >= 1"), L.parse_amount("cell")),
        )
    )
    totals_df = aggregate(
        cells_df, ["new_id", "vendor_name"], "coalesce(sum(figure), 0) AS total"
    )
    return totals_df.selectExpr(
        "xxhash64(new_id, vendor_name, vendor_name IS NULL) AS row_id",
        "new_id AS listing_id",
        "vendor_name",
        "array(string(total), NULL) AS cells",
        "total AS prior_year_total",
    )
