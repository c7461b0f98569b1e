"""Hand-calculated test cases for results that are otherwise only checked against reference SQL."""

from datetime import date

import pytest

from ledgerloom import reportable_rows, typed_ledger
from ledgerloom.operators import audit, settlements, trends
from ledgerloom.sources.tables import SCHEMAS
from tests.support import WEEK, assert_rows, make_df, make_ledger


def bill(
    number: str, amount: int, day: str, due: str | None = None, **overrides
) -> dict:
    return {
        "doc_number": number,
        "amount": str(amount),
        "txn_date": day,
        "due_date": due,
        **overrides,
    }


def make_payment(number: str, amount: int, day: str, **overrides) -> dict:
    payment = {"txn_type": "Bill Payment", "ref_doc": number, "amount": f"({amount})"}
    return {**payment, "txn_date": day, **overrides}


@pytest.fixture(scope="module")
def typed(spark):
    ledger_df = make_ledger(
        spark,
        bill("old", 100, "4/1/2025", "5/25/2025"),
        bill("edge", 200, "7/1/2025", "7/25/2025"),
        bill("over", 50, "7/2/2025"),
        bill("ahead", 400, "8/20/2025", "9/3/2025"),
        make_payment("old", 30, "4/11/2025"),
        make_payment("over", 60, "7/6/2025"),
        make_payment("edge", 10, "8/25/2025"),
    )
    return typed_ledger(ledger_df.union(ledger_df))


def test_open_bill_aging(typed):
    aging_df = settlements.open_bill_aging(typed, WEEK.end)
    assert_rows(aging_df, [("Acme", 4, 400, 200, 0, 0, 70, -10)])
    assert {dtype for _, dtype in aging_df.dtypes[2:]} == {"decimal(38,6)"}


def test_cash_requirements(typed):
    requirements_df = settlements.cash_requirements(typed, WEEK.end)
    first_week = date(2025, 8, 25)
    second_week = date(2025, 9, 1)
    assert_rows(
        requirements_df,
        [(first_week, "Acme", 2, 270, 270, 270), (second_week, "Acme", 1, 400, 0, 400)],
    )
    assert {dtype for _, dtype in requirements_df.dtypes[3:]} == {"decimal(38,6)"}


def test_days_to_pay(typed):
    weighted_avg_days = (30 * 10 + 60 * 4 + 10 * 55) / 100
    assert_rows(
        settlements.days_to_pay(typed), [("Acme", 3, 1, weighted_avg_days, 10.0)]
    )


def test_fifo_allocation_pays_oldest_charges_first(typed):
    assert_rows(
        settlements.fifo_payment_allocation(typed),
        [(5, 1, "Acme", 30, 10), (6, 1, "Acme", 60, 96), (7, 1, "Acme", 10, 146)],
    )


def test_balances_roll_forward_across_year_ends_and_inactive_periods(spark):
    calendar = [(2024, date(2024, 2, 5), False), (2025, date(2025, 2, 3), False)]
    fiscal_years_df = make_df(spark, calendar, SCHEMAS["fiscal_years"])
    ledger_df = make_ledger(
        spark, bill("a", 100, "2/2/2025"), make_payment("a", 30, "3/3/2025"), {}
    )
    reportable_df = reportable_rows(typed_ledger(ledger_df))
    assert_rows(
        trends.vendor_balance_rollforward(
            reportable_df, fiscal_years_df, date(2025, 3, 9)
        ),
        [
            ("Acme", 2024, 12, 0, 0, 0, 100, 0, 100),
            ("Acme", 2025, 1, 100, 0, 0, 0, 0, 100),
            ("Acme", 2025, 2, 100, 0, 0, 0, -30, 70),
        ],
    )


def test_payment_exceptions(spark):
    ledger_df = make_ledger(
        spark,
        bill("B", 100, "7/1/2025"),
        bill("receipt", 5, "7/1/2025", txn_type="Item Receipt"),
        make_payment("B", 50, "7/2/2025", vendor_name=" ACME"),
        make_payment("B", 50, "7/3/2025"),
        make_payment("B", 50, "7/5/2025"),
        make_payment("B", 7, "7/4/2025", vendor_name="Birch"),
        make_payment("receipt", 5, "7/2/2025"),
        make_payment("nothing", 5, "7/2/2025"),
        make_payment("NA", 5, "7/2/2025"),
    )
    exceptions_df = settlements.payment_exceptions(
        typed_ledger(ledger_df.union(ledger_df))
    )
    assert_rows(
        exceptions_df,
        [
            (5, "Acme", "B", -50, ["overpaid", "paid_twice"], 57),
            (6, "Birch", "B", -7, ["other_vendor", "overpaid"], 7),
            (7, "Acme", "receipt", -5, ["not_a_bill"], None),
            (8, "Acme", "nothing", -5, ["unknown_document"], None),
        ],
    )
    assert dict(exceptions_df.dtypes)["excess"] == "decimal(38,6)"


def test_finds_duplicate_bills(spark):
    dates_by_bill = {"first": "7/1/2025", "again": "7/8/2025", "later": "7/16/2025"}
    same_amount_bills = [
        bill(number, 100, day) for number, day in dates_by_bill.items()
    ]
    ledger_df = make_ledger(spark, *same_amount_bills, bill("less", 9, "7/2/2025"))
    assert_rows(
        audit.duplicate_bills(typed_ledger(ledger_df)).select("doc_number"),
        [("again",)],
    )
