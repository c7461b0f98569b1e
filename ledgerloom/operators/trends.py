"""Trends in the measures: fiscal calendar rollups, segment breakdowns and historical comparisons."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import functions as L
from ledgerloom.functions.columns import aggregate
from ledgerloom.functions.measures import (
    MEASURES,
    NET_AMOUNT_EXPR,
    measure_rollup_exprs,
    measure_total_exprs,
    coalesce_measures,
    sum_where,
)
from ledgerloom.operators.calendar import (
    broadcast_calendar,
    build_fiscal_weeks,
    with_fiscal_week,
)
from ledgerloom.operators.ledger import IS_POSTING
from ledgerloom.operators.summary import sum_by_vendor

# Expands each week into one row for each of the four fiscal calendar levels.
_ROLLUP_LEVELS_SQL = """stack(4, 'week', fiscal_week,
                     'period', fiscal_period,
                     'quarter', int((fiscal_period + 2) div 3),
                     'year', 1) AS (level, level_no)"""
_ROLLUP_KEY = ["fiscal_year", "level", "level_no"]


def vendor_weekly_totals(
    reportable_df: DataFrame, fiscal_years_df: DataFrame
) -> DataFrame:
    """Compute the vendor summary per week, with a `row_count` and fiscal calendar columns.

    The calendar columns are null for weeks outside every fiscal year.
    """
    weekly_df = aggregate(
        reportable_df,
        ["vendor", L.week_start()],
        "count(*) AS row_count",
        *measure_total_exprs(),
    )
    return with_fiscal_week(weekly_df, fiscal_years_df, "left").select(
        "fiscal_year",
        "fiscal_week",
        "vendor",
        "fiscal_period",
        "week_label",
        "week_start",
        *MEASURES,
        "row_count",
    )


def segment_cube(typed_df: DataFrame, fiscal_years_df: DataFrame) -> DataFrame:
    """Aggregate the measures by merch type, category and fiscal year, with all subtotals.

    `summed_over` is the grouping ID, which distinguishes a subtotal's null from a missing value.
    Its bits are 4 for merch type, 2 for category and 1 for year. The cube expands pre-aggregated
    vendor totals, not ledger rows.
    """
    dimensions = [
        L.null_if_missing("merch_type").alias("merch_type"),
        L.fold("category").alias("category"),
        "fiscal_year",
    ]
    per_vendor_df = aggregate(
        with_fiscal_week(typed_df.where(IS_POSTING), fiscal_years_df),
        [*dimensions, "vendor"],
        "count(*) AS n",
        *measure_total_exprs(),
    )
    agg_exprs = [
        "int(grouping_id()) AS summed_over",
        "sum(n) AS row_count",
        "count(DISTINCT vendor) AS vendor_count",
        *measure_rollup_exprs(),
    ]
    cube_df = per_vendor_df.cube("merch_type", "category", "fiscal_year").agg(
        *map(F.expr, agg_exprs)
    )
    return cube_df.selectExpr("summed_over", "* EXCEPT (summed_over)")


def fiscal_rollup(reportable_df: DataFrame, fiscal_years_df: DataFrame) -> DataFrame:
    """Roll up the measures by week, period, quarter and year, with the year-to-date net.

    Intervals with no activity are included and zero-filled.
    """
    weekly_df = with_fiscal_week(
        sum_by_vendor(reportable_df, L.week_start()), fiscal_years_df
    )
    activity_df = aggregate(
        weekly_df.selectExpr("*", _ROLLUP_LEVELS_SQL),
        _ROLLUP_KEY,
        "count(DISTINCT vendor) AS vendor_count",
        *measure_rollup_exprs(),
    )
    date_spine_df = aggregate(
        build_fiscal_weeks(fiscal_years_df).selectExpr("*", _ROLLUP_LEVELS_SQL),
        _ROLLUP_KEY,
        "min(week_start) AS first_day",
        "date_add(max(week_start), 6) AS last_day",
    )
    return date_spine_df.join(activity_df, _ROLLUP_KEY, "left").selectExpr(
        *_ROLLUP_KEY,
        "first_day",
        "last_day",
        "coalesce(vendor_count, 0) AS vendor_count",
        *coalesce_measures(),
        f"""sum(coalesce({NET_AMOUNT_EXPR}, 0))
            OVER (PARTITION BY fiscal_year, level ORDER BY level_no) AS net_to_date""",
    )


def vendor_balance_rollforward(
    reportable_df: DataFrame, fiscal_years_df: DataFrame, as_of: date
) -> DataFrame:
    """Compute each vendor's opening balance, activity and closing balance per period up to `as_of`.

    Running balances cover only a vendor's active periods, so a window partition has at most 12
    rows per year. They are then forward-filled into inactive periods without another shuffle.
    """
    period_keys = ["fiscal_year", "fiscal_period"]
    periods_df = broadcast_calendar(
        aggregate(
            build_fiscal_weeks(fiscal_years_df),
            period_keys,
            "min(week_start) AS week_start",
        )
    )
    dated_df = with_fiscal_week(
        reportable_df.where(f"txn_day <= DATE '{as_of}'"), fiscal_years_df
    )
    active_df = sum_by_vendor(dated_df, *period_keys).join(periods_df, period_keys)
    vendor_window = "OVER (PARTITION BY vendor ORDER BY week_start)"
    balances_df = active_df.selectExpr(
        "vendor",
        *MEASURES,
        "week_start AS active_from",
        f"coalesce(lead(week_start) {vendor_window} - 1, DATE '{as_of}') AS idle_until",
        f"sum({NET_AMOUNT_EXPR}) {vendor_window} AS closing",
    )
    filled_weeks_df = balances_df.selectExpr(
        "*", "explode(sequence(0, datediff(idle_until, active_from), 7)) AS idle_days"
    ).selectExpr(
        "vendor",
        "date_add(active_from, idle_days) AS week_start",
        *[f"if(idle_days = 0, {measure}, 0) AS {measure}" for measure in MEASURES],
        "closing",
    )
    return filled_weeks_df.join(periods_df, "week_start").selectExpr(
        "vendor",
        "fiscal_year",
        "fiscal_period",
        f"closing - {NET_AMOUNT_EXPR} AS opening",
        *MEASURES,
        "closing",
    )


def peak_balances(daily_df: DataFrame) -> DataFrame:
    """Return each vendor's latest and peak balance, given one `net` per vendor and `txn_day`."""
    running_balance_expr = (
        "sum(net) OVER (PARTITION BY vendor ORDER BY txn_day) AS so_far"
    )
    return aggregate(
        daily_df.selectExpr("*", running_balance_expr),
        ["vendor"],
        "max(txn_day) AS last_day",
        "sum(net) AS balance",
        "min_by(txn_day, struct(-so_far, txn_day)) AS peak_day",
        "max(so_far) AS peak_balance",
    )


def vendor_year_over_year(
    reportable_df: DataFrame, fiscal_years_df: DataFrame, year: int, through_week: int
) -> DataFrame:
    """Compare each vendor's year-to-date bills and payments with the same weeks a year earlier."""
    is_current = f"fiscal_year = {year}"
    is_prior = f"fiscal_year = {year - 1}"
    ytd_df = with_fiscal_week(reportable_df, fiscal_years_df).where(
        f"({is_current} OR {is_prior}) AND fiscal_week <= {through_week}"
    )
    amount_exprs = [
        sum_where(f"{in_year} AND class_name = '{class_name}'")
        + f" AS {prefix}_{class_name}"
        for class_name in ("bill", "payment")
        for prefix, in_year in (("prior", is_prior), ("current", is_current))
    ]
    return aggregate(
        ytd_df,
        ["vendor"],
        f"""CASE WHEN every({is_current}) THEN 'new' WHEN every({is_prior}) THEN 'lost'
                 ELSE 'continuing' END AS status""",
        *amount_exprs,
    ).selectExpr(
        "*",
        "try_divide(double(current_bill - prior_bill), double(abs(prior_bill))) AS bill_growth",
    )


def weekly_bill_spikes(
    reportable_df: DataFrame,
    history_weeks: int = 13,
    min_active_weeks: int = 6,
    factor: int = 3,
) -> DataFrame:
    """Find weeks in which a regular vendor billed over `factor` times its trailing weekly mean."""
    weekly_df = aggregate(
        reportable_df.where("class_name = 'bill'"),
        ["vendor", L.week_start()],
        "sum(amount_value) AS bill",
    )
    trailing_window = f"""OVER (PARTITION BY vendor ORDER BY unix_date(week_start)
                        RANGE BETWEEN {7 * history_weeks} PRECEDING AND 1 PRECEDING)"""
    return (
        weekly_df.selectExpr(
            "*",
            f"sum(bill) {trailing_window} AS history_total",
            f"int(count_if(bill > 0) {trailing_window}) AS active_weeks",
        )
        .where(f"""active_weeks >= {min_active_weeks} AND history_total > 0
                AND bill * {history_weeks} > history_total * {factor}""")
        .selectExpr(
            "*", f"double(bill) / (double(history_total) / {history_weeks}) AS ratio"
        )
    )
