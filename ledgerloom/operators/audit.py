"""Audit tests that flag postings for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import functions as L
from ledgerloom.functions.columns import aggregate, evaluate_once
from ledgerloom.functions.measures import MEASURE_BY_CLASS
from ledgerloom.functions.money import MONEY_TYPE
from ledgerloom.functions.rules import UNCLASSIFIED
from ledgerloom.operators.ledger import IS_POSTING, select_postings
from ledgerloom.operators.settlements import aggregate_bills
from ledgerloom.scaling.running import (
    KeyedWindows,
    group_sum,
    apply_per_key,
    row_number,
    running_min,
    running_sum,
    with_running_aggregates,
)
from ledgerloom.scaling.staging import materialize

_STANDARD_CLASSES = f"array{(*MEASURE_BY_CLASS, UNCLASSIFIED)}"


def duplicate_bills(typed_ledger: DataFrame, within_days: int = 7) -> DataFrame:
    """Return bills with the same vendor and amount as an earlier bill within `within_days`.

    Duplicates are counted without a self-join, so the row count stays linear in the group size.
    Each group is scanned newest first, and the running count is read at each bill and at the start
    of its lookback window. The difference is the bill's number of duplicates.
    """

    def count_duplicates(bills: DataFrame, windows: KeyedWindows) -> DataFrame:
        bounds_expr = f"stack(2, bill_day, true, bill_day - {within_days}, false) AS (day, is_bill)"
        running_counts = windows.running(
            bills.selectExpr("*", bounds_expr),
            [F.desc("day"), F.desc("is_bill"), F.desc("doc_number")],
            passed=running_sum("int(is_bill)"),
            earliest=running_min("if(is_bill, struct(day, doc_number), NULL)"),
        )
        return aggregate(
            running_counts,
            bills.columns,
            "max(passed) - min(passed) AS twin_count",
            "min(earliest).doc_number AS first_twin",
        )

    vendor_key = L.normalize_text("vendor").alias("name")
    keyed_bills = aggregate_bills(typed_ledger).select(
        "doc_number", "vendor", "bill_day", "amount", vendor_key
    )
    with_counts = apply_per_key(
        keyed_bills.where("amount > 0"), ["name", "amount"], count_duplicates
    )
    return with_counts.where("twin_count > 0").drop("name")


def unreversed_adjustments(typed_ledger: DataFrame) -> DataFrame:
    """Return adjustments left unmatched after pairing equal and opposite amounts in FIFO order.

    Negative postings sort before positive ones in each group, so a row number and two counts give
    each posting's rank within its sign and the number of postings with the opposite sign.
    """

    def filter_unmatched(lines: DataFrame, windows: KeyedWindows) -> DataFrame:
        return windows.running(
            lines,
            ["amount_value", "txn_day", "line_id"],
            place=row_number(),
            negatives=group_sum("int(amount_value < 0)"),
            positives=group_sum("int(amount_value > 0)"),
        ).where(
            "if(amount_value < 0, place > positives, place - negatives > negatives)"
        )

    columns = ["vendor", "account_code", "txn_day", "amount_value"]
    adjustments = typed_ledger.where("class_name = 'adjustments'")
    with_abs_amount = select_postings(adjustments, *columns).selectExpr(
        "*", "abs(amount_value) AS size"
    )
    unmatched = apply_per_key(
        with_abs_amount, ["vendor", "account_code", "size"], filter_unmatched
    )
    return unmatched.select("line_id", *columns)


def _find_reactivations(lines: DataFrame, idle_days: int) -> DataFrame:
    """Return each `vendor_key` and `resumed_day` that ends an activity gap of at least `idle_days`.

    `idle_days` must be at least 1. Such a gap can't fit inside a bucket of `idle_days` days, so
    only the first and last active day of each bucket are needed.
    """
    buckets = aggregate(
        lines,
        ["vendor", f"int(floor(unix_date(txn_day) / {idle_days})) AS period"],
        "min(txn_day) AS first_day",
        "max(txn_day) AS last_day",
    )
    keyed_buckets = buckets.withColumn(
        "vendor_key", evaluate_once(L.normalize_text("vendor"))
    )
    window_spec = "PARTITION BY vendor_key ORDER BY first_day"
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        keyed_buckets.where("vendor_key != ''")
        .selectExpr(
            "vendor_key",
            "first_day AS resumed_day",
            f"datediff(first_day, max(last_day) OVER ({window_spec} {frame})) AS idle_days",
        )
        .where(f"idle_days >= {idle_days}")
    )


def find_dormant_vendor_activity(
    typed_ledger: DataFrame, idle_days: int = 180, follow_days: int = 30
) -> DataFrame:
    """Return vendor reactivations after `idle_days`, with the total paid within `follow_days`.

    Reactivation dates are computed first, from a few aggregated rows per vendor. Payments are then
    shuffled once to join them, and only the matching payments are deduplicated and summed.
    """
    lines = typed_ledger.where(IS_POSTING)
    reactivations = materialize(_find_reactivations(lines, max(idle_days, 1)))
    payments = lines.where("class_name = 'payment'").select(
        "vendor", "txn_day", "line_id", "amount_value"
    )
    # A shuffle hash join avoids sorting the payments, and Spark can split skewed vendor partitions.
    matched_payments = payments.join(
        reactivations.hint("shuffle_hash"),
        (L.normalize_text("vendor") == F.col("vendor_key"))
        & F.datediff("txn_day", "resumed_day").between(0, follow_days - 1),
    )
    deduplicated = reactivations.unionByName(
        matched_payments, allowMissingColumns=True
    ).distinct()
    return aggregate(
        deduplicated, reactivations.columns, "coalesce(sum(amount_value), 0) AS payment"
    )


def _with_lower_median(
    rows: DataFrame, windows: KeyedWindows, output_col: str, value_expr: str
) -> DataFrame:
    """Add each key's exact lower median of `value_expr`, and its row count as `members`."""
    ranked = windows.running(
        rows.selectExpr("*", f"CAST({value_expr} AS {MONEY_TYPE}) AS measured"),
        ["measured", "line_id"],
        place=row_number(),
        members=group_sum("1L"),
    )
    median_expr = "max(if(place = (members + 1) div 2, measured, NULL))"
    return windows.spread(ranked, output_col, median_expr).drop("measured", "place")


def _compact_columns(lines: DataFrame) -> DataFrame:
    """Reduce row size by encoding the class as an integer and downcasting the amount.

    A decimal of up to 18 digits takes a third of the space of a wider one. Amounts that overflow it
    or have fractional cents are stored in `odd_amount`, and custom classes in `custom_class`.
    """
    return lines.selectExpr(
        "*",
        "try_cast(amount_value AS decimal(18,2)) AS rounded",
        f"array_position({_STANDARD_CLASSES}, class_name) AS class_no",
    ).selectExpr(
        "line_id",
        "if(rounded = amount_value, rounded, NULL) AS short_amount",
        "class_no",
        "if(class_no = 0, class_name, NULL) AS custom_class",
        "if(rounded = amount_value, NULL, string(amount_value)) AS odd_amount",
        "vendor",
    )


def amount_outliers(
    typed_ledger: DataFrame, min_postings: int = 10, mad_threshold: int = 20
) -> DataFrame:
    """Return postings whose absolute amount is far above the median for their vendor and class.

    Distance is measured in multiples of `spread`, the median absolute deviation (MAD), which is
    robust to outliers. Groups with fewer than `min_postings` postings or a zero MAD are skipped.
    """
    group_keys = ["vendor", "class_no", "custom_class"]
    amount_expr = f"coalesce(short_amount, CAST(odd_amount AS {MONEY_TYPE}))"
    deviation_expr = "abs(amount_value) - median_size"

    def filter_outliers(compacted: DataFrame, windows: KeyedWindows) -> DataFrame:
        lines = compacted.selectExpr(
            "line_id", *group_keys, f"{amount_expr} AS amount_value"
        )
        with_abs_amount = lines.selectExpr("*", "abs(amount_value) AS size")
        deduplicated = windows.distinct(with_abs_amount, ["size", "line_id"])
        with_median = _with_lower_median(
            deduplicated, windows, "median_size", "size"
        ).drop("size")
        eligible = with_median.where(f"members >= {min_postings}").drop("members")
        with_mad = _with_lower_median(
            eligible, windows, "spread", f"abs({deviation_expr})"
        )
        return with_mad.where(
            f"spread > 0 AND {deviation_expr} > {mad_threshold} * spread"
        ).drop("members")

    # Duplicates of a line land in the same group, so deduplication needs no separate shuffle.
    postings = select_postings(
        typed_ledger, "vendor", "class_name", "amount_value", keep_copies=True
    )
    return apply_per_key(
        _compact_columns(postings), group_keys, filter_outliers
    ).selectExpr(
        "line_id",
        "vendor",
        f"coalesce(custom_class, get({_STANDARD_CLASSES}, int(class_no) - 1)) AS class_name",
        "amount_value",
        "median_size",
        "spread",
    )


def monetary_unit_sample(
    typed_ledger: DataFrame, interval: int = 50_000, first_point: int = 25_000
) -> DataFrame:
    """Return a deterministic sample of payments, with larger amounts more likely to be selected.

    Absolute amounts are accumulated in order of date and line ID. A payment is selected if its
    cumulative range contains a sampling point: `first_point`, or one every `interval` after it.
    """
    if not 0 < first_point <= interval:
        raise ValueError("the first sampling point must lie within the first interval")
    payments = select_postings(
        typed_ledger.where("class_name = 'payment'"),
        "vendor",
        "txn_day",
        "amount_value",
    )
    cumulative = with_running_aggregates(
        payments,
        [],
        ["txn_day", "line_id"],
        running_total=running_sum("abs(amount_value)"),
    )
    offset_expr = (
        f"(running_total - abs(amount_value) + {interval - first_point}) % {interval}"
    )
    hits_expr = f"({offset_expr} + abs(amount_value)) div {interval}"
    return cumulative.selectExpr("*", f"{hits_expr} AS hits").where("hits > 0")
