"""Settled and open balances for bills, payments, receipts and prepayments.

These operators read postings, so lines are deduplicated and all segments are included. A document
and the lines that reference it are grouped by a shared key instead of joined. That takes one scan,
and a document referenced by millions of lines is partially aggregated before the shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import functions as L
from ledgerloom.functions.columns import aggregate, evaluate_once
from ledgerloom.functions.measures import sum_where
from ledgerloom.operators.calendar import broadcast_calendar
from ledgerloom.operators.ledger import IS_POSTING, select_postings
from ledgerloom.scaling.joins import salted_join
from ledgerloom.scaling.running import (
    KeyedWindows,
    apply_per_key,
    row_number,
    running_min,
    running_sum,
)
from ledgerloom.scaling.staging import materialize

IS_BILL = "(class_name = 'bill' AND canonical_type = 'vendor bill')"
IS_BILL_PAYMENT = "(class_name = 'payment' AND canonical_type = 'bill payment')"
IS_SETTLEMENT = (
    "(class_name IN ('payment', 'bill') AND canonical_type != 'vendor bill')"
)

PREPAYMENT_ACCOUNT = 13150

# Maps each aging report column to its SQL condition on days past due.
AGING_BANDS = {
    "not_due": "<= 0",
    "days_1_30": "BETWEEN 1 AND 30",
    "days_31_60": "BETWEEN 31 AND 60",
    "days_61_90": "BETWEEN 61 AND 90",
    "days_over_90": "> 90",
}

_BILL_AGGREGATES = (
    "min(vendor) FILTER (WHERE own) AS vendor",
    "min(txn_day) FILTER (WHERE own) AS bill_day",
    "min(due_day) FILTER (WHERE own) AS due_day",
    "sum(amount_value) FILTER (WHERE own) AS amount",
)


def _key_by_document(
    typed_df: DataFrame, is_doc: str, is_ref: str, *extra_cols: str
) -> DataFrame:
    """Key postings by the `doc_number` of the document they belong to (`own`) or reference."""
    keyed_df = typed_df.where(f"{is_doc} OR {is_ref}").withColumns(
        {
            "own": F.expr(is_doc),
            "doc_number": F.expr(f"if({is_doc}, doc_number, ref_doc)"),
        }
    )
    valid_df = keyed_df.where("doc_number IS NOT NULL")
    return select_postings(
        valid_df, "doc_number", "own", "vendor", "txn_day", "amount_value", *extra_cols
    )


def _key_by_bill(typed_df: DataFrame, is_ref: str) -> DataFrame:
    with_due_day_df = typed_df.withColumn("due_day", L.parse_day("due_date"))
    return _key_by_document(with_due_day_df, IS_BILL, is_ref, "due_day")


def aggregate_bills(
    typed_df: DataFrame, settlement_condition: str = "false"
) -> DataFrame:
    """Return one row per bill with its `amount` and its lines' minimum vendor, date and due date.

    `settlement_condition` is a SQL predicate for the postings that settle the bill they reference.
    Their sum is `settled`, and their earliest date is `first_settled`.
    """
    return aggregate(
        _key_by_bill(typed_df, settlement_condition),
        ["doc_number"],
        *_BILL_AGGREGATES,
        f"{sum_where('NOT own')} AS settled",
        "min(txn_day) FILTER (WHERE NOT own) AS first_settled",
    ).where("vendor IS NOT NULL")


def _get_open_bills(typed_df: DataFrame, as_of: date) -> DataFrame:
    """Return bills with a nonzero `open` amount on `as_of`. `due_day` defaults to the bill date."""
    as_of_sql = f"DATE '{as_of}'"
    return (
        aggregate_bills(typed_df, f"({IS_SETTLEMENT} AND txn_day <= {as_of_sql})")
        .where(f"amount > 0 AND bill_day <= {as_of_sql} AND amount + settled != 0")
        .selectExpr(
            "vendor",
            "amount + settled AS open",
            "coalesce(due_day, bill_day) AS due_day",
        )
    )


def open_bill_aging(typed_df: DataFrame, as_of: date) -> DataFrame:
    """Bucket each vendor's open bills by days past due on `as_of`, and total any overpayments.

    A bill without a due date is due on its bill date.
    """
    bills_df = _get_open_bills(typed_df, as_of).withColumn(
        "overdue", F.datediff(F.lit(as_of), "due_day")
    )
    band_exprs = [
        sum_where(f"open > 0 AND overdue {condition}", "open") + f" AS {name}"
        for name, condition in AGING_BANDS.items()
    ]
    overpaid_expr = sum_where("open < 0", "open") + " AS overpaid"
    return aggregate(
        bills_df, ["vendor"], "count(*) AS open_bills", *band_exprs, overpaid_expr
    )


def cash_requirements(typed_df: DataFrame, as_of: date) -> DataFrame:
    """Total each vendor's open bills on `as_of` by the upcoming week in which they are due.

    Amounts `already_due` are assigned to the week containing the day after `as_of`. Overpayments
    are not netted against other bills.
    """
    as_of_sql = f"DATE '{as_of}'"
    due_df = aggregate(
        _get_open_bills(typed_df, as_of).where("open > 0"),
        [f"trunc(greatest(due_day, {as_of_sql} + 1), 'week') AS week_start", "vendor"],
        "count(*) AS open_bills",
        "sum(open) AS amount_due",
        f"{sum_where(f'due_day <= {as_of_sql}', 'open')} AS already_due",
    ).transform(materialize)
    # A window would be skewed: the first week has nearly every vendor and would run in one task.
    week_totals_df = aggregate(due_df, ["week_start"], "sum(amount_due) AS week_total")
    return due_df.join(broadcast_calendar(week_totals_df), "week_start")


def payment_exceptions(typed_df: DataFrame) -> DataFrame:
    """Find payments that reference an unknown bill or another vendor's bill, or that overpay.

    `excess` is the amount by which cumulative payments, ordered by date and line, exceed the bill.
    An overpayment is flagged `paid_twice` if an earlier payment of that bill has the same amount.
    """

    def add_running_columns(df: DataFrame, windows: KeyedWindows) -> DataFrame:
        order_by = ["txn_day", "line_id"]
        cumulative_df = windows.running(df, order_by, paid=running_sum("-amount_value"))
        return windows.running(
            cumulative_df, order_by, ["amount_value"], repeat=row_number()
        )

    with_ref_df = typed_df.where(
        f"{IS_BILL_PAYMENT} AND amount_value < 0 AND ref_doc IS NOT NULL"
    )
    payments_df = select_postings(
        with_ref_df, "vendor", "ref_doc", "txn_day", "amount_value"
    )
    bill_expr = f"if({IS_BILL} AND {IS_POSTING}, struct(line_id, vendor, amount_value), NULL) AS bill"
    lines_df = typed_df.where("doc_number IS NOT NULL").selectExpr(
        "doc_number AS ref_doc", bill_expr
    )
    documents_df = aggregate(
        lines_df.distinct(),
        ["ref_doc"],
        "true AS is_known",
        "min(bill.vendor) AS billed_by",
        "sum(bill.amount_value) AS billed",
    )
    checks = {
        "unknown_document": F.isnull("is_known"),
        "not_a_bill": F.expr("is_known AND billed IS NULL"),
        "other_vendor": L.normalize_text("vendor") != L.normalize_text("billed_by"),
        "overpaid": F.expr("paid > billed"),
        "paid_twice": F.expr("paid > billed AND repeat > 1"),
    }
    findings = F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in checks.items()))
    )
    running_df = materialize(
        apply_per_key(payments_df, ["ref_doc"], add_running_columns)
    )
    return (
        salted_join(running_df, documents_df, ["ref_doc"], "left")
        .select(
            "line_id",
            "vendor",
            "ref_doc",
            "amount_value",
            evaluate_once(findings).alias("findings"),
            F.expr("if(paid < billed, 0, paid - billed) AS excess"),
        )
        .where("size(findings) > 0")
    )


def days_to_pay(typed_df: DataFrame) -> DataFrame:
    """Compute each vendor's days from bill to payment and its number of late payments.

    Payments are pre-aggregated per bill and day, and the exact median is computed from frequencies
    per duration, so the rows held for any bill or vendor are bounded by the number of days.
    """
    daily_df = aggregate(
        _key_by_bill(typed_df, f"({IS_BILL_PAYMENT} AND amount_value < 0)"),
        ["doc_number", "if(own, NULL, txn_day) AS paid_day"],
        *_BILL_AGGREGATES,
        "count(*) AS n",
        "-sum(amount_value) AS paid",
    )
    bill_window = "OVER (PARTITION BY doc_number)"
    durations_df = daily_df.selectExpr(
        f"min(vendor) {bill_window} AS vendor",
        f"datediff(paid_day, min(bill_day) {bill_window}) AS wait",
        f"paid_day > min(due_day) {bill_window} AS late",
        "n",
        "paid",
    ).where("wait IS NOT NULL")
    return aggregate(
        durations_df,
        ["vendor"],
        "sum(n) AS payments",
        f"{sum_where('late', 'n')} AS late_payments",
        "double(sum(paid * wait)) / double(sum(paid)) AS weighted_days",
        "percentile(wait, 0.5, n) AS median_days",
    )


def match_timely_payments(lines: DataFrame, within_days: int) -> DataFrame:
    """Left join each bill line to the payments entered within `within_days` after it.

    In `lines`, `is_bill` distinguishes bills from payments, and both have the bill's `doc_number`.
    Time is split into buckets of `within_days` days and each payment joins to its own bucket and
    the previous one, so a number reused for years doesn't cross join all its bills and payments.
    """
    bucketed_df = lines.selectExpr(
        "*", f"floor(unix_date(date(entered_at)) / {within_days}) AS span"
    )
    bills_df = bucketed_df.where("is_bill").selectExpr(
        "line_id AS bill_line_id",
        "doc_number",
        "vendor",
        "amount_value AS bill_value",
        "entered_at AS billed_at",
        "span",
    )
    payments_df = bucketed_df.where("NOT is_bill").selectExpr(
        "line_id AS payment_line_id",
        "doc_number",
        "amount_value AS payment_value",
        "entered_at",
        "explode(array(span - 1, span)) AS span",
    )
    # In an inner join of two plain shuffles, AQE can split a skewed key on either side.
    # An outer join would send all the payments of one bill to a single task.
    matched_df = bills_df.join(payments_df, ["doc_number", "span"]).where(
        f"entered_at BETWEEN billed_at AND billed_at + INTERVAL {within_days} DAYS"
    )
    unmatched_df = bills_df.join(
        matched_df.select("bill_line_id").distinct(), "bill_line_id", "left_anti"
    )
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True).select(
        "bill_line_id",
        "payment_line_id",
        "doc_number",
        "vendor",
        "bill_value",
        "payment_value",
    )


def fifo_payment_allocation(typed_df: DataFrame) -> DataFrame:
    """Allocate each vendor's payments to its charges in FIFO order, oldest charge first.

    Running totals turn a vendor's charges and payments into two series of consecutive intervals;
    an allocation is the overlap of one interval from each. In a sweep over the upper bounds in
    descending order, the last charge and last payment seen are the pair that overlaps just below
    the current bound. This needs no join, and a vendor of any size is spread over many tasks.
    """
    charges_and_payments_df = typed_df.where(
        "class_name = 'bill' AND amount_value > 0 OR class_name = 'payment' AND amount_value < 0"
    )
    postings_df = select_postings(
        charges_and_payments_df,
        "vendor",
        "txn_day",
        "amount_value > 0 AS is_charge",
        "abs(amount_value) AS size",
    )
    return apply_per_key(postings_df, ["vendor"], _compute_interval_overlaps)


def _compute_interval_overlaps(lines: DataFrame, windows: KeyedWindows) -> DataFrame:
    intervals_df = windows.running(
        lines, ["txn_day", "line_id"], also_by=["is_charge"], high=running_sum("size")
    )
    interval_expr = "struct(high - size AS low, line_id, txn_day)"
    candidates_df = windows.running(
        intervals_df,
        [F.desc("high"), "is_charge"],
        charge=running_min(f"if(is_charge, {interval_expr}, NULL)"),
        payment=running_min(f"if(is_charge, NULL, {interval_expr})"),
    )
    return candidates_df.where("high > charge.low AND high > payment.low").selectExpr(
        "payment.line_id AS payment_line_id",
        "charge.line_id AS charge_line_id",
        "vendor",
        "high - greatest(charge.low, payment.low) AS allocated",
        "datediff(payment.txn_day, charge.txn_day) AS days_between",
    )


def unbilled_receipts(typed_df: DataFrame, as_of: date) -> DataFrame:
    """Return the purchase orders whose receipts and bills don't net to zero by `as_of`."""
    accruals_df = typed_df.where(
        f"class_name = 'accrued' AND po_number IS NOT NULL AND txn_day <= DATE '{as_of}'"
    )
    is_receipt = "canonical_type = 'item receipt' AS is_receipt"
    return aggregate(
        select_postings(
            accruals_df, "po_number", "vendor", "txn_day", "amount_value", is_receipt
        ),
        ["po_number"],
        "min(vendor) AS vendor",
        """CASE WHEN every(is_receipt) THEN 'unbilled' WHEN NOT any(is_receipt) THEN 'no_receipt'
                ELSE 'variance' END AS status""",
        f"{sum_where('is_receipt')} AS received",
        f"{sum_where('NOT is_receipt')} AS relieved",
        "sum(amount_value) AS open_accrual",
        f"datediff(DATE '{as_of}', min(txn_day)) AS age_days",
    ).where("open_accrual != 0")


def open_prepayments(typed_df: DataFrame, as_of: date) -> DataFrame:
    """Return the prepayments that are not fully applied, or are over-applied, on `as_of`."""
    postings_df = _key_by_document(
        typed_df.where(
            f"account_code = {PREPAYMENT_ACCOUNT} AND txn_day <= DATE '{as_of}'"
        ),
        "canonical_type = 'vendor prepayment'",
        "canonical_type = 'vendor prepayment application'",
    )
    return aggregate(
        postings_df,
        ["doc_number"],
        "min(vendor) FILTER (WHERE own) AS vendor",
        "min(txn_day) FILTER (WHERE own) AS paid_day",
        f"{sum_where('own')} AS prepaid",
        f"{sum_where('NOT own')} AS applied",
        "sum(amount_value) AS remaining",
        "max(txn_day) FILTER (WHERE NOT own) AS last_applied",
    ).where("vendor IS NOT NULL AND remaining != 0")
