"""Approximate aggregations using mergeable sketches, where exact results need large shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import functions as L
from ledgerloom.functions.columns import aggregate
from ledgerloom.functions.money import MONEY_TYPE
from ledgerloom.operators.calendar import with_fiscal_week
from ledgerloom.scaling.staging import materialize
from ledgerloom.settings import DateRange

# 2^14 registers give a standard error of 0.8% in at most 16 kB.
_HLL_LG_CONFIG_K = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Below this limit, an amount with six decimal places round-trips through a double without loss.
_MAX_EXACT_DOUBLE_AMOUNT = 10**9


def weekly_sketches(reportable_df: DataFrame) -> DataFrame:
    """Build weekly HyperLogLog sketches of vendors and document numbers."""
    return aggregate(
        reportable_df,
        [L.week_start()],
        f"hll_sketch_agg(vendor, {_HLL_LG_CONFIG_K}) AS vendors",
        f"hll_sketch_agg(doc_number, {_HLL_LG_CONFIG_K}) AS documents",
    )


def estimate_distinct_in_weeks(
    sketches_df: DataFrame, date_range: DateRange
) -> DataFrame:
    """Estimate distinct vendors and documents over the weeks that start within `date_range`."""
    return sketches_df.where(date_range.holds("week_start")).selectExpr(
        "hll_sketch_estimate(hll_union_agg(vendors)) AS vendors",
        "hll_sketch_estimate(hll_union_agg(documents)) AS documents",
    )


def estimate_trailing_distinct(sketches_df: DataFrame, weeks: int = 13) -> DataFrame:
    """Estimate distinct vendors per week, and vendors and documents over the trailing `weeks`."""
    exploded_df = sketches_df.selectExpr(
        "*", f"explode(sequence(0, {weeks - 1})) AS weeks_on"
    )
    return aggregate(
        exploded_df,
        ["date_add(week_start, 7 * weeks_on) AS week_start"],
        "max(if(weeks_on = 0, hll_sketch_estimate(vendors), NULL)) AS week_vendors",
        "hll_sketch_estimate(hll_union_agg(vendors)) AS quarter_vendors",
        "hll_sketch_estimate(hll_union_agg(documents)) AS quarter_documents",
    ).where("week_vendors IS NOT NULL")


def estimate_amount_quantiles(
    reportable_df: DataFrame, fiscal_years_df: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate quantiles of the absolute transaction amount per fiscal year and class.

    Each estimate is an observed value whose rank is off by at most `rank_error` times the row
    count.
    """
    group_cols = ["fiscal_year", "class_name"]
    amounts_df = with_fiscal_week(reportable_df, fiscal_years_df).selectExpr(
        *group_cols, "abs(amount_value) AS size"
    )
    quantiles_sql = f"array{tuple(QUANTILES.values())}"
    estimates_df = aggregate(
        amounts_df,
        group_cols,
        "count(*) AS row_count",
        f"percentile_approx(double(size), {quantiles_sql}, {round(1 / rank_error)}) AS found",
    ).transform(materialize)
    if estimates_df.where(f"array_max(found) >= {_MAX_EXACT_DOUBLE_AMOUNT}").isEmpty():
        cast_exprs = [
            f"CAST(found[{i}] AS {MONEY_TYPE}) AS {name}"
            for i, name in enumerate(QUANTILES)
        ]
        return estimates_df.selectExpr(*group_cols, "row_count", *cast_exprs)
    # The sketch uses doubles, which lose precision on very large amounts, so look up exact values.
    # The estimates are safe to broadcast: there are at most five rows per fiscal year.
    lookup_exprs = [
        f"min(size) FILTER (WHERE double(size) = found[{i}]) AS {name}"
        for i, name in enumerate(QUANTILES)
    ]
    return aggregate(
        amounts_df.join(F.broadcast(estimates_df), group_cols),
        [*group_cols, "row_count"],
        *lookup_exprs,
    )


def heavy_hitter_vendors(ledger_df: DataFrame, inverse_support: int = 100) -> DataFrame:
    """Return the vendors that account for at least 1 / `inverse_support` of rows with a vendor.

    A frequent-items sketch yields a few candidates with no false negatives. A second scan of the
    same column counts only those, which avoids shuffling a count for every vendor.
    """
    vendors_df = ledger_df.select(
        L.null_if_missing("vendor_name").alias("vendor")
    ).dropna()
    candidates_df = vendors_df.freqItems(["vendor"], 0.5 / inverse_support).selectExpr(
        "explode(vendor_freqItems) AS candidate"
    )
    # Safe to broadcast: the sketch holds at most 2 * inverse_support names.
    joined_df = vendors_df.join(
        F.broadcast(candidates_df), F.expr("vendor = candidate"), "left"
    )
    counts_df = aggregate(
        joined_df, ["candidate AS vendor"], "count(*) AS estimated_rows"
    )
    return (
        counts_df.selectExpr(
            "collect_list(struct(*)) AS counts", "sum(estimated_rows) AS total_rows"
        )
        .selectExpr("inline(counts)", "total_rows")
        .where(
            f"vendor IS NOT NULL AND estimated_rows * {inverse_support} >= total_rows"
        )
    )
