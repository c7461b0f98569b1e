"""Streaming jobs over a feed of raw ledger lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom import functions as L
from ledgerloom.functions.columns import aggregate
from ledgerloom.functions.measures import (
    IS_CLASSIFIED,
    measure_rollup_exprs,
    measure_total_exprs,
    sum_where,
)
from ledgerloom.operators.ledger import (
    filter_nonzero_segment_rows,
    select_postings,
    reportable_rows,
    typed_ledger,
)
from ledgerloom.operators.settlements import (
    IS_BILL,
    IS_BILL_PAYMENT,
    match_timely_payments,
)
from ledgerloom.operators.trends import peak_balances
from ledgerloom.scaling.joins import salted_join
from ledgerloom.scaling.staging import materialize
from ledgerloom.settings import DEFAULT_SEGMENT, Segment
from ledgerloom.sources.store import Run
from ledgerloom.streaming.runner import start_stream

# Determines the stored partition layout, so it must not change for an existing stream.
VENDOR_BUCKETS = 32


def start_weekly_totals(
    feed: DataFrame,
    output: str,
    open_days: int = 35,
    segment: Segment = DEFAULT_SEGMENT,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `weekly_totals` per vendor, excluding lines entered after their week closed.

    A week closes `open_days` after its Monday. Lateness depends only on `entered_at`, not on arrival
    time. Late lines go to `diverted_rows` in the same commit, from the same read of the feed.
    """
    keys = ["vendor", "week_start"]
    late_line = F.when(
        F.expr(f"datediff(date(entered_at), week_start) >= {open_days}"),
        F.struct(*feed.columns),
    )
    stream_df = reportable_rows(typed_ledger(feed), segment).select(
        "vendor",
        L.week_start(),
        "class_name",
        "amount_value",
        late_line.alias("late_line"),
    )

    def upsert_totals(batch_df: DataFrame, run: Run) -> None:
        # Each distinct late line forms its own group, so one small aggregate feeds both tables.
        grouped_df = aggregate(
            batch_df,
            [*keys, "late_line"],
            "count(*) AS row_count",
            *measure_total_exprs(),
        )
        grouped_df = materialize(grouped_df)
        totals_df = grouped_df.where("late_line IS NULL").drop("late_line")
        if (existing_df := run.read("weekly_totals")) is not None:
            weeks = totals_df.selectExpr("collect_set(week_start)").first()[0]
            previous_df = existing_df.where(F.col("week_start").isin(weeks)).join(
                totals_df, keys, "left_semi"
            )
            totals_df = aggregate(
                totals_df.unionByName(previous_df),
                keys,
                "sum(row_count) AS row_count",
                *measure_rollup_exprs(),
            )
        run.upsert("weekly_totals", totals_df.sortWithinPartitions("week_start"), keys)
        late_df = grouped_df.where("late_line IS NOT NULL")
        explode_expr = "inline(array_repeat(late_line, int(row_count)))"
        run.append("diverted_rows", late_df.selectExpr(explode_expr, "week_start"))

    return start_stream(stream_df, output, upsert_totals, interval)


def _month_partition_filter(
    lines_df: DataFrame, start_offset: int = 0, end_offset: int = 0
) -> Column:
    """Build a partition filter for the months within an inclusive offset range of any in `lines_df`."""
    offsets_df = (
        lines_df.select("entered_month")
        .distinct()
        .selectExpr("*", f"explode(sequence({start_offset}, {end_offset})) AS later")
    )
    months = offsets_df.selectExpr(
        "collect_set(add_months(entered_month, later))"
    ).first()[0]
    return F.col("entered_month").isin(months)


def _append_new_lines(run: Run, table: str, lines_df: DataFrame) -> DataFrame:
    """Append and return the lines not already in `table`. `lines_df` must be deduplicated.

    Duplicates are exact copies and so share an `entered_month`. The anti join therefore scans only
    the matching partitions of the table.
    """
    lines_df = lines_df.selectExpr(
        "*", "trunc(date(entered_at), 'month') AS entered_month"
    )
    existing_df = run.read(table)
    if existing_df is not None:
        lines_df = materialize(lines_df)
        lines_df = lines_df.join(
            existing_df.where(_month_partition_filter(lines_df)), "line_id", "left_anti"
        )
    rebalanced_df = lines_df.hint("rebalance", "entered_month")
    return run.append(table, rebalanced_df, partition_by=["entered_month"])


def start_distinct_lines(
    feed: DataFrame,
    output: str,
    segment: Segment = DEFAULT_SEGMENT,
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate the segment's typed, classified lines and append them to the `lines` table."""
    typed_df = filter_nonzero_segment_rows(typed_ledger(feed), segment).select(
        "line_id", "txn_day", "vendor", "class_name", "amount_value", "entered_at"
    )

    def append_batch(batch_df: DataFrame, run: Run) -> None:
        _append_new_lines(run, "lines", batch_df.distinct())

    return start_stream(typed_df, output, append_batch, interval)


def _get_match_candidates(
    existing_df: DataFrame, new_df: DataFrame, within_days: int
) -> DataFrame:
    """Return existing bills that a new line could pay, and candidate payments for old and new bills.

    Both fall within a few months of the new lines, so all other partitions are pruned.
    """
    max_months = within_days // 28 + 1
    bill_filter = _month_partition_filter(new_df, -max_months, 0)
    payment_filter = _month_partition_filter(new_df, -max_months, max_months)
    pruned_df = existing_df.where(payment_filter).where(~F.col("is_bill") | bill_filter)
    return salted_join(
        pruned_df, new_df.select("doc_number").distinct(), ["doc_number"], "left_semi"
    )


def start_bill_payments(
    feed: DataFrame, output: str, within_days: int = 60, interval: str | None = None
) -> StreamingQuery:
    """Maintain `bill_payments`: every bill line with its timely payments, or nulls if it has none.

    Either side may arrive first. Each batch recomputes matches only for the affected documents.
    """
    bills_and_payments_df = (
        typed_ledger(feed)
        .where(f"{IS_BILL} OR {IS_BILL_PAYMENT}")
        .withColumn("doc_number", F.expr(f"if({IS_BILL}, doc_number, ref_doc)"))
        .where("doc_number IS NOT NULL")
    )

    def upsert_matches(batch_df: DataFrame, run: Run) -> None:
        columns = [
            "doc_number",
            f"{IS_BILL} AS is_bill",
            "vendor",
            "amount_value",
            "entered_at",
        ]
        existing_df = run.read("lines")
        affected_df = _append_new_lines(
            run, "lines", select_postings(batch_df, *columns)
        )
        if existing_df is not None:
            affected_df = affected_df.unionByName(
                _get_match_candidates(existing_df, affected_df, within_days)
            )
        run.upsert(
            "bill_payments",
            match_timely_payments(affected_df, within_days),
            ["bill_line_id"],
        )

    return start_stream(bills_and_payments_df, output, upsert_matches, interval)


def start_vendor_balances(
    feed: DataFrame,
    output: str,
    segment: Segment = DEFAULT_SEGMENT,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each vendor's running balance and peak balance in `balances`.

    A backdated line changes all later balances, so `daily_net` stores each batch's deltas per
    vendor and day, and each batch recomputes the history of the affected vendors. That table is
    partitioned by a hash of the vendor, and only those vendors' partitions are read.
    """
    bucket_expr = f"pmod(hash(vendor), {VENDOR_BUCKETS}) AS bucket"

    def upsert_balances(batch_df: DataFrame, run: Run) -> None:
        existing_df = run.read("daily_net")
        keys = ["vendor", "txn_day"]
        deltas_df = aggregate(
            batch_df, keys, f"{sum_where(IS_CLASSIFIED)} AS net", bucket_expr
        )
        daily_df = run.append(
            "daily_net", deltas_df.hint("rebalance", "bucket"), partition_by=["bucket"]
        )
        if existing_df is not None:
            bucket_filter = F.col("bucket").isin(
                daily_df.selectExpr("collect_set(bucket)").first()[0]
            )
            vendors_df = daily_df.select("vendor").distinct()
            history_df = existing_df.where(bucket_filter).join(
                vendors_df, "vendor", "left_semi"
            )
            daily_df = aggregate(
                daily_df.unionByName(history_df), keys, "sum(net) AS net"
            )
        run.upsert("balances", peak_balances(daily_df.drop("bucket")), ["vendor"])

    reportable_df = reportable_rows(typed_ledger(feed), segment)
    stream_df = reportable_df.select("vendor", "txn_day", "class_name", "amount_value")
    return start_stream(stream_df, output, upsert_balances, interval)
