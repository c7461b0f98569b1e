"""Vendor rankings by billed amount."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import aggregate
from ledgerloom.operators.calendar import with_fiscal_week
from ledgerloom.scaling.running import (
    group_sum,
    row_number,
    running_sum,
    with_running_aggregates,
)

_PERIOD_KEY = ["fiscal_year", "fiscal_period"]


def _sum_positive_bills(reportable_df: DataFrame, *extra_keys: str) -> DataFrame:
    bills_df = reportable_df.where("class_name = 'bill'")
    return aggregate(
        bills_df, [*extra_keys, "vendor"], "sum(amount_value) AS bill"
    ).where("bill > 0")


def top_vendors_by_period(
    reportable_df: DataFrame, fiscal_years: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each fiscal period's `top_n` vendors by billed amount, with their share of its total.

    The period total is a separate aggregate so that the rank is the only window function. This lets
    Spark keep only the top rows of each task before shuffling by period.
    """
    billed_df = _sum_positive_bills(
        with_fiscal_week(reportable_df, fiscal_years), *_PERIOD_KEY
    )
    top_vendors_df = billed_df.selectExpr(
        "*",
        """row_number() OVER (PARTITION BY fiscal_year, fiscal_period
                              ORDER BY bill DESC, vendor) AS place""",
    ).where(f"place <= {top_n}")
    totals_df = aggregate(billed_df, _PERIOD_KEY, "sum(bill) AS period_bill")
    return top_vendors_df.join(totals_df, _PERIOD_KEY).selectExpr(
        *_PERIOD_KEY,
        "place",
        "vendor",
        "bill",
        "double(bill) / double(period_bill) AS share",
    )


def vendor_concentration(
    reportable_df: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank vendors by billed amount, with ABC tiers based on the cumulative share ranked above."""
    ranked_df = with_running_aggregates(
        _sum_positive_bills(reportable_df),
        [],
        [F.desc("bill"), "vendor"],
        place=row_number(),
        cumulative_bill=running_sum("bill"),
        all_bills=group_sum("bill"),
    )
    return ranked_df.selectExpr(
        "vendor",
        "place",
        "bill",
        "cumulative_bill",
        "double(cumulative_bill) / double(all_bills) AS cumulative_share",
        f"""CASE WHEN (cumulative_bill - bill) * 100 < all_bills * {a_percent} THEN 'A'
                 WHEN (cumulative_bill - bill) * 100 < all_bills * {b_percent} THEN 'B'
                 ELSE 'C' END AS tier""",
    )
