"""Build the fiscal week dimension and join ledger rows to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import functions as L


def build_fiscal_weeks(fiscal_years: DataFrame) -> DataFrame:
    """Return one row per fiscal week, with its number, period, label and start date.

    `fiscal_years` must have the columns `fiscal_year`, `start_date` (a Monday) and `is_53_week`.
    """
    weeks = fiscal_years.selectExpr(
        "*", "explode(sequence(1, if(is_53_week, 53, 52))) AS fiscal_week"
    )
    return weeks.select(
        "fiscal_year",
        "fiscal_week",
        L.fiscal_period("fiscal_week", "is_53_week").alias("fiscal_period"),
        L.week_label("fiscal_week", "is_53_week").alias("week_label"),
        F.expr("date_add(start_date, 7 * (fiscal_week - 1)) AS week_start"),
    )


def broadcast_calendar(weeks: DataFrame) -> DataFrame:
    """Add a broadcast hint to a table with at most one row per fiscal week.

    Fiscal years don't overlap and ledger dates have four-digit years, so at most 522,000 weeks
    can match, regardless of ledger size.
    """
    return F.broadcast(weeks.where("year(week_start) BETWEEN 1 AND 9999"))


def with_fiscal_week(
    df: DataFrame, fiscal_years: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the `build_fiscal_weeks` columns to a DataFrame that has `txn_day` or `week_start`.

    Rows outside every fiscal year are dropped, or get nulls if `how` is `left`.
    """
    keyed_df = df if "week_start" in df.columns else df.select("*", L.week_start())
    return keyed_df.join(
        broadcast_calendar(build_fiscal_weeks(fiscal_years)), "week_start", how
    )
