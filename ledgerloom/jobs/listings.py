"""Jobs that extend, populate, roll over and merge weekly listings.

The first three are idempotent: they derive their output from the input alone and overwrite it on
every run, so a rerun never adds a duplicate column or listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators import listings as ops
from ledgerloom.operators.ledger import reportable_rows, typed_ledger
from ledgerloom.scaling.staging import materialize
from ledgerloom.settings import DEFAULT_SEGMENT, Segment
from ledgerloom.sources.store import Store


def _with_new_header(accepted_df: DataFrame, columns: list[str]) -> DataFrame:
    headers = F.expr("array_append(headers, next_label)")
    return accepted_df.withColumn("headers", headers).select(columns)


def extend_listings(
    listings: DataFrame, rows: DataFrame, output: str, fill: str | None = None
) -> Store:
    """Append next week's column, populated with `fill`, to each listing that has a next week.

    Writes the extended `listings` and their `rows`. Other listings go to `refused` with a reason.
    """
    validated_df = ops.with_next_week(listings)
    rejected_df = validated_df.where("status != 'ok'").selectExpr(
        "listing_id", "status AS reason"
    )
    store = Store(listings.sparkSession, output)
    with store.commit() as run:
        run.replace(
            "listings",
            _with_new_header(validated_df.where("status = 'ok'"), listings.columns),
        )
        run.replace("rows", ops.append_next_week(listings, rows, fill))
        run.replace("refused", rejected_df)
    return store


def post_week_to_listings(
    listings: DataFrame,
    rows: DataFrame,
    ledger: DataFrame,
    fiscal_years: DataFrame,
    output: str,
    segment: Segment = DEFAULT_SEGMENT,
) -> Store:
    """Append next week's column to each listing and populate it from the ledger.

    Writes the updated `listings` and `rows`. Other listings go to `skipped` with a reason.
    """
    plan_df = materialize(ops.plan_posting(listings, fiscal_years))
    accepted_df = plan_df.where("skip_reason IS NULL")
    skipped_df = plan_df.where("skip_reason IS NOT NULL")
    reportable_df = reportable_rows(typed_ledger(ledger), segment)
    store = Store(listings.sparkSession, output)
    with store.commit() as run:
        run.replace("listings", _with_new_header(accepted_df, listings.columns))
        run.replace("rows", ops.post_week(plan_df, rows, reportable_df))
        run.replace(
            "skipped", skipped_df.selectExpr("listing_id", "skip_reason AS reason")
        )
    return store


def roll_listings_to_new_year(
    listings: DataFrame, rows: DataFrame, fiscal_years: DataFrame, output: str
) -> Store:
    """Create next year's listing for each book whose latest version includes the final week.

    Writes the new `listings` and their `rows` in the schema that `extend_listings` expects. Each
    vendor gets its carried-forward total for the closed year and an empty first week. Other books
    go to `not_rolled` with a reason.
    """
    plan_df = materialize(ops.plan_year_end(listings))
    closed_df = plan_df.where("reason IS NULL")
    skipped_df = plan_df.where("reason IS NOT NULL")
    store = Store(listings.sparkSession, output)
    with store.commit() as run:
        new_listings_df = run.replace(
            "listings", ops.build_next_year_listings(closed_df, fiscal_years)
        )
        run.replace(
            "rows", ops.build_carry_forward_rows(new_listings_df, listings, rows)
        )
        run.replace(
            "not_rolled", skipped_df.select("book_name", "listing_id", "reason")
        )
    return store


def consolidate_listings(listings: DataFrame, rows: DataFrame, output: str) -> Store:
    """Upsert saved listing versions into `figures`, keeping the latest value for each key.

    `versions` tracks applied versions, so each is applied exactly once even if it arrives
    repeatedly or out of order. Only figures present in new versions are rewritten.
    """
    store = Store(listings.sparkSession, output)
    if store.has("versions"):
        listings = listings.join(store.read("versions"), "listing_id", "left_anti")
    figures_df = ops.extract_listing_figures(listings, rows)
    if store.has("figures"):
        figures_df = materialize(figures_df)
        figures_df = figures_df.unionByName(
            store.read("figures").join(figures_df, ops.FIGURE_KEY, "left_semi")
        )
    with store.commit() as run:
        run.upsert("figures", ops.get_latest_figures(figures_df), ops.FIGURE_KEY)
        run.append("versions", listings.select("listing_id", "book_name", "saved_at"))
    return store
