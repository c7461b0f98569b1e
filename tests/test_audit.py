"""Test that the audit operators deduplicate ledger lines and avoid unnecessary shuffles."""

from datetime import date, timedelta

import pytest

from ledgerloom.functions.rules import Rule
from ledgerloom.operators import audit
from ledgerloom.operators.ledger import typed_ledger
from tests.support import assert_rows, make_ledger, to_decimals


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("keys", ["ordinary", "hot"])
def test_outliers_drop_exact_duplicates_but_keep_distinct_lines_with_same_id(
    spark, request, keys
):
    if keys == "hot":
        request.getfixturevalue("as_if_large")
    baseline = [{"line_id": n, "amount": str(n)} for n in range(1, 10)]
    outliers = [
        {"line_id": n, "amount": amount}
        for n in (10, None)
        for amount in ("900", "-900")
    ]
    small_group = [
        {**line, "vendor_name": "Bolt"} for line in baseline[:8] + outliers[:1]
    ]
    incomplete = [
        {"amount": "5000", field: None} for field in ("vendor_name", "txn_date")
    ]
    lines = [
        *baseline,
        *baseline[:2] * 5,
        *outliers * 3,
        *small_group * 2,
        *incomplete,
        {"amount": None},
    ]
    assert_rows(
        audit.amount_outliers(typed_ledger(make_ledger(spark, *lines))),
        [
            (n, "Acme", "bill", *to_decimals(amount, 7, 4))
            for n in (10, None)
            for amount in (900, -900)
        ],
    )
    assert audit.amount_outliers(typed_ledger(make_ledger(spark))).count() == 0


def test_outliers_use_single_shuffle_and_one_sort_per_median(spark, monkeypatch):
    monkeypatch.setattr("ledgerloom.scaling.running.materialize", lambda df: df)
    plan = get_physical_plan(
        audit.amount_outliers(typed_ledger(make_ledger(spark, {}, {})))
    )
    assert plan.count("Exchange ") == 1
    assert plan.count("Sort [") == 2


def test_outliers_do_not_shuffle_wide_decimals_or_standard_class_names(
    spark, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        "ledgerloom.scaling.running.materialize",
        lambda df: materialized_dfs.append(df) or df,
    )
    audit.amount_outliers(typed_ledger(make_ledger(spark, {"amount": "12.34"})))
    (shuffled_df,) = materialized_dfs
    assert "decimal(28,6)" not in dict(shuffled_df.dtypes).values()
    assert [value for value in shuffled_df.first() if isinstance(value, str)] == [
        "Acme"
    ]


@pytest.mark.parametrize("keys", ["ordinary", "hot"])
def test_outliers_preserve_precision_and_group_by_custom_class(spark, request, keys):
    if keys == "hot":
        request.getfixturevalue("as_if_large")
    rules = (Rule("fees", (11111,), ("journal",)), Rule("rent", (22222,), ("journal",)))
    class_by_account = {"11111": "fees", "22222": "rent", None: "other"}
    baseline = ["0.000001", "1", "2", "3", "4", "5.005", "6", "7"]
    outliers = ["900.004", "-9999999999999999.995", "9999999999999999999999.999999"]
    lines = [
        {"amount": amount, "gl_account": account, "txn_type": "Journal"}
        for account in class_by_account
        for amount in baseline + outliers
    ]
    assert_rows(
        audit.amount_outliers(typed_ledger(make_ledger(spark, *lines), rules=rules)),
        [
            (
                n,
                "Acme",
                class_by_account[line["gl_account"]],
                *to_decimals(line["amount"], "5.005", "3.005"),
            )
            for n, line in enumerate(lines, 1)
            if line["amount"] in outliers
        ],
    )


def day(number: int) -> date:
    return date(2024, 1, 1) + timedelta(number)


def bill(number: int, **fields) -> dict:
    return {"txn_date": day(number).isoformat(), **fields}


def make_payment(number: int, amount: str, **fields) -> dict:
    return bill(
        number, amount=amount, txn_type="Bill Payment", gl_account="21110", **fields
    )


def test_dormant_vendors_handle_duplicates_shared_ids_name_variants_and_nulls(spark):
    lines = [
        *[bill(0), bill(179), bill(359), bill(359, vendor_name=" ACME"), bill(600)],
        *[make_payment(359, "-1", line_id=100)] * 3,
        make_payment(359, "-1", line_id=100, vendor_name="acme"),
        make_payment(360, "-1", line_id=100),
        *[make_payment(388, "-10", line_id=None)] * 2,
        make_payment(389, "-100"),
        *[make_payment(n, "-5", vendor_name="Bolt") for n in (0, 200)],
        *[
            make_payment(n, "-5", vendor_name=name)
            for n in (0, 200)
            for name in (None, " ")
        ],
        *[bill(500, amount=amount) for amount in (None, "0")],
        {"txn_date": None},
    ]
    assert_rows(
        audit.find_dormant_vendor_activity(typed_ledger(make_ledger(spark, *lines))),
        [
            ("acme", day(359), 180, *to_decimals(-13)),
            ("acme", day(600), 211, *to_decimals(0)),
            ("bolt", day(200), 200, *to_decimals(-5)),
        ],
    )
    assert (
        audit.find_dormant_vendor_activity(typed_ledger(make_ledger(spark))).count()
        == 0
    )


@pytest.mark.parametrize("idle_days", [0, 5])
def test_payment_counts_toward_every_overlapping_reactivation_window(spark, idle_days):
    lines = [bill(0), bill(5), bill(5, vendor_name="ACME"), make_payment(10, "-7")]
    assert_rows(
        audit.find_dormant_vendor_activity(
            typed_ledger(make_ledger(spark, *lines)), idle_days
        ),
        [("acme", day(n), 5, *to_decimals(-7)) for n in (5, 10)],
    )


def test_payments_join_reactivations_without_sort_or_broadcast(spark):
    plan = get_physical_plan(
        audit.find_dormant_vendor_activity(typed_ledger(make_ledger(spark, {}, {})))
    )
    assert "ShuffledHashJoin" in plan and "Inner, BuildRight" in plan
    assert "Sort [" not in plan and "Broadcast" not in plan
