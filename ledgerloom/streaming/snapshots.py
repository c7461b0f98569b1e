"""Streaming aggregation over records from full-snapshot extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom import functions as L
from ledgerloom.functions.columns import aggregate
from ledgerloom.functions.measures import measure_rollup_exprs
from ledgerloom.operators.ledger import reportable_rows, typed_ledger
from ledgerloom.operators.snapshots import list_snapshots
from ledgerloom.operators.summary import sum_by_vendor
from ledgerloom.settings import DEFAULT_SEGMENT, Segment
from ledgerloom.sources.store import Run
from ledgerloom.streaming.runner import start_stream


def start_latest_snapshot_totals(
    records_df: DataFrame,
    output: str,
    segment: Segment = DEFAULT_SEGMENT,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the `totals` table: weekly vendor totals for the latest extract seen so far.

    Extracts are full snapshots, so a newer one overwrites the table, more records from the current
    one are added to it, and older ones are ignored. `newest_extract` tracks the current extract,
    even if it produces no totals.
    """

    def update_totals(batch_df: DataFrame, run: Run) -> None:
        previous_df = run.read("newest_extract")
        existing_totals_df = run.read("totals")
        snapshots_df = (
            list_snapshots(batch_df)
            if previous_df is None
            else list_snapshots(batch_df).union(previous_df)
        )
        latest_df = run.replace(
            "newest_extract", snapshots_df.orderBy(F.desc("snapshot_ts")).limit(1)
        )
        latest_records_df = batch_df.join(F.broadcast(latest_df), "file_name")
        reportable_df = reportable_rows(typed_ledger(latest_records_df), segment)
        totals_df = sum_by_vendor(reportable_df, L.week_start(), "snapshot_ts")
        if existing_totals_df is not None:
            totals_df = totals_df.unionByName(
                existing_totals_df.join(F.broadcast(latest_df), "snapshot_ts", "semi")
            )
        keys = ["vendor", "week_start", "snapshot_ts"]
        run.replace("totals", aggregate(totals_df, keys, *measure_rollup_exprs()))

    return start_stream(records_df, output, update_totals, interval)
