from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest

from ledgerloom import DateRange, Store, reportable_rows, typed_ledger
from ledgerloom.operators import sketches
from ledgerloom.operators.calendar import with_fiscal_week
from ledgerloom.plans import inputs
from ledgerloom.plans import summaries as queries
from tests.support import assert_rows, make_ledger


@pytest.fixture(scope="module")
def rows(spark, tables):
    fiscal_years_df = inputs.fiscal_years(spark, tables)
    dated_df = with_fiscal_week(
        inputs.load_reportable_rows(spark, tables), fiscal_years_df, "left"
    )
    columns = [
        "week_start",
        "fiscal_year",
        "class_name",
        "vendor",
        "doc_number",
        "amount_value",
    ]
    return dated_df.select(columns).collect()


def test_distinct_counts_from_sketches_alone_are_within_tolerance(
    spark, tables, rows, output
):
    def expected_count(column: str, start_date, end_date):
        values = {row[column] for row in rows if start_date <= row[0] <= end_date} - {
            None
        }
        return pytest.approx(len(values), rel=0.05, abs=2)

    estimates = queries.approx_distinct_vendors(spark, tables, output).collect()
    assert sorted(row.week_start for row in estimates) == sorted(
        {row.week_start for row in rows}
    )
    for week_start, *counts in estimates:
        window_start = week_start - timedelta(weeks=12)
        windows = [
            ("vendor", week_start),
            ("vendor", window_start),
            ("doc_number", window_start),
        ]
        assert counts == [
            expected_count(column, start, week_start) for column, start in windows
        ]

    year = DateRange("2024-01-01", "2024-12-31")
    actual = sketches.estimate_distinct_in_weeks(
        Store(spark, output).read("weekly_sketches"), year
    ).first()
    assert list(actual) == [
        expected_count(c, year.start, year.end) for c in ("vendor", "doc_number")
    ]


def test_quantiles_are_observed_absolute_amounts_within_rank_error(spark, tables, rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: abs(row.amount_value)):
        if row.fiscal_year:
            groups[row.fiscal_year, row.class_name].append(abs(row.amount_value))
    estimates = queries.approx_amount_quantiles(spark, tables).collect()
    assert len(estimates) == len(groups)
    for year, class_name, count, *quantile_values in estimates:
        amounts = groups[year, class_name]
        tolerance = 0.002 * count + 1
        assert count == len(amounts)
        for quantile, amount in zip(sketches.QUANTILES.values(), quantile_values):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_large_quantile_preserves_decimal_precision(spark, tables):
    amount = Decimal("123456789012345.678901")
    reportable_df = reportable_rows(
        typed_ledger(make_ledger(spark, {"amount": f"({amount})"}))
    )
    quantiles_df = sketches.estimate_amount_quantiles(
        reportable_df, inputs.fiscal_years(spark, tables)
    )
    assert_rows(quantiles_df, [(2025, "bill", 1, amount, amount, amount)])


def test_finds_heavy_hitter_among_many_rare_vendors(spark):
    name_expr = "CASE WHEN id % 100 = 0 THEN 'heavy' WHEN id % 101 = 0 THEN 'light' ELSE string(id) END"
    df = spark.range(20_000).selectExpr(f"{name_expr} AS vendor_name")
    assert_rows(sketches.heavy_hitter_vendors(df), [("heavy", 200, 20_000)])
