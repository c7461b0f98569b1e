"""Queries over the manually maintained weekly listings in `week_listings` and `listing_rows`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom import functions as L
from ledgerloom.jobs import listings as jobs
from ledgerloom.operators import listings as ops
from ledgerloom.plans.inputs import (
    REPORT_FISCAL_WEEK,
    REPORT_FISCAL_YEAR,
    fiscal_years,
    resolve_output_folder,
    load_raw_ledger,
    load_reportable_rows,
)
from ledgerloom.scaling.joins import salted_join
from ledgerloom.sources.tables import read_table


def _load_listings(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "week_listings")


def _load_listings_and_rows(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame]:
    return _load_listings(spark, tables), read_table(spark, tables, "listing_rows")


def _load_header_weeks(spark: SparkSession, tables: str) -> DataFrame:
    return ops.explode_header_weeks(_load_listings(spark, tables))


def latest_week(spark: SparkSession, tables: str) -> DataFrame:
    """Return each listing's latest week and next column, or the reason it can't be extended."""
    return ops.with_next_week(_load_listings(spark, tables)).select(
        "listing_id", "status", "latest_week", "next_week", "next_period", "next_label"
    )


def append_next_week(
    spark: SparkSession, tables: str, fill: str | None = None, output: str | None = None
) -> DataFrame:
    """Append a column for the next fiscal week to every listing."""
    store = jobs.extend_listings(
        *_load_listings_and_rows(spark, tables),
        resolve_output_folder(spark, output),
        fill,
    )
    return store.read("rows")


def append_filled_column(
    spark: SparkSession,
    tables: str,
    year: int = REPORT_FISCAL_YEAR,
    through_week: int = REPORT_FISCAL_WEEK,
) -> DataFrame:
    """Pivot the year's bills into a wide listing and append an empty column for the next week."""
    calendar = fiscal_years(spark, tables)
    listing = ops.build_wide_listing(
        load_reportable_rows(spark, tables), calendar, "bill", year, through_week
    )
    is_53_week = not calendar.where(f"fiscal_year = {year} AND is_53_week").isEmpty()
    return ops.append_week_column(listing, is_53_week)[0]


def post_week_to_listings(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Populate each listing's next week with vendor totals from the ledger."""
    store = jobs.post_week_to_listings(
        *_load_listings_and_rows(spark, tables),
        load_raw_ledger(spark, tables),
        fiscal_years(spark, tables),
        resolve_output_folder(spark, output),
    )
    return store.read("rows").drop("headers", "cells")


def roll_listings_to_new_year(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Close each listing that has reached its last week, and carry its totals into the new year."""
    inputs = *_load_listings_and_rows(spark, tables), fiscal_years(spark, tables)
    store = jobs.roll_listings_to_new_year(
        *inputs, resolve_output_folder(spark, output)
    )
    return salted_join(
        store.read("rows"), store.read("listings"), ["listing_id"]
    ).selectExpr(
        "book_name",
        "vendor_name",
        "closed_listing_id",
        "fiscal_year",
        "is_53_week",
        "prior_year_total",
        "element_at(headers, -1) AS new_header",
    )


def consolidate_listings(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Merge the saved versions of each listing into one table, keeping the latest value per key."""
    store = jobs.consolidate_listings(
        *_load_listings_and_rows(spark, tables), resolve_output_folder(spark, output)
    )
    return store.read("figures").select(
        *ops.FIGURE_KEY, "figure", "listing_id", "versions", "was_revised"
    )


def listing_header_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Audit each listing's headers for missing, duplicate, mislabelled and out-of-range weeks."""
    return ops.audit_headers(_load_listings(spark, tables))


def unpivot_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Unpivot all listings into one long-format table of typed values."""
    return ops.unpivot_listings(*_load_listings_and_rows(spark, tables))


def week_from_label(spark: SparkSession, tables: str) -> DataFrame:
    """Return every listing header with the fiscal week parsed from it, if any."""
    return _load_header_weeks(spark, tables).drop("is_53_week")


def fiscal_period(spark: SparkSession, tables: str) -> DataFrame:
    """Map each header's week to its fiscal period in the listing's year."""
    period = L.fiscal_period("fiscal_week", "is_53_week").alias("fiscal_period")
    return _load_header_weeks(spark, tables).select(
        "listing_id", "col_index", "fiscal_week", period
    )


def next_week_label(spark: SparkSession, tables: str) -> DataFrame:
    """Return the expected next label for each header, or null at year end."""
    label = L.next_week_label("fiscal_week", "is_53_week").alias("next_label")
    return _load_header_weeks(spark, tables).select(
        "listing_id", "col_index", "fiscal_week", label
    )
