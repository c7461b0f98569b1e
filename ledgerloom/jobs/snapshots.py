"""Jobs that maintain tables from successive full extracts (snapshots) of a ledger.

`records` contains the rows of every file in the report folder, each tagged with its `file_name`.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import aggregate
from ledgerloom.functions.measures import MEASURES, measure_total_exprs, sum_where
from ledgerloom.operators import snapshots
from ledgerloom.operators.ledger import is_kept, typed_ledger
from ledgerloom.scaling.staging import materialize
from ledgerloom.settings import DEFAULT_SEGMENT, Segment
from ledgerloom.sources.store import Store

EXTRACTS_PER_COMMIT = 64


def _iter_unprocessed_batches(
    records: DataFrame, store: Store, log_table: str, batch_size: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield extracts not in `log_table` and their timestamped records, `batch_size` at a time.

    File names go into a literal filter, so a source partitioned by file prunes processed extracts.
    """
    available = snapshots.list_snapshots(records)
    while True:
        is_first_run = not store.has(log_table)
        pending = (
            available
            if is_first_run
            else available.join(store.read(log_table), "file_name", "left_anti")
        )
        oldest = pending.orderBy("snapshot_ts").limit(batch_size).toArrow()
        if len(oldest) or is_first_run:
            extracts = records.sparkSession.createDataFrame(oldest, pending.schema)
            batch_records = records.where(
                F.col("file_name").isin(oldest["file_name"].to_pylist())
            )
            yield extracts, batch_records.join(F.broadcast(extracts), "file_name")
        if len(oldest) < batch_size:
            return


def merge_snapshots(
    records: DataFrame, output: str, extracts_per_commit: int = EXTRACTS_PER_COMMIT
) -> Store:
    """Merge unprocessed extracts into `current_lines` as inserts, updates and soft deletes.

    Pending extracts are merged oldest first, and `merges` logs the change counts of each one.
    Extracts are batched so the table is rewritten once per commit; this does not affect the counts.
    """
    store = Store(records.sparkSession, output)
    change_types = ("inserted", "updated", "deleted")
    for extracts, batch in _iter_unprocessed_batches(
        records, store, "merges", extracts_per_commit
    ):
        with store.commit() as run:
            latest_timestamps, prior_merge_count = extracts.select("snapshot_ts"), 0
            if (merge_log := run.read("merges")) is not None:
                watermark = merge_log.selectExpr("max(snapshot_ts) AS snapshot_ts")
                is_newer = F.coalesce(
                    F.col("snapshot_ts") > watermark.scalar(), F.lit(True)
                )
                latest_timestamps = latest_timestamps.where(is_newer).union(
                    watermark.dropna()
                )
                prior_merge_count = merge_log.count()
            merged = snapshots.upsert_lines(
                batch, run.read("current_lines"), latest_timestamps
            )
            change_counts = aggregate(
                run.replace("current_lines", merged).selectExpr("inline(changes)"),
                ["snapshot_ts"],
                *(
                    f"count_if(effect = '{change}') AS {change}"
                    for change in change_types
                ),
            )
            log_entries = extracts.join(
                change_counts, "snapshot_ts", "left"
            ).selectExpr(
                f"{prior_merge_count} + row_number() OVER (ORDER BY snapshot_ts) AS merge_no",
                "file_name",
                "snapshot_ts",
                *(f"zeroifnull({change}) AS {change}" for change in change_types),
            )
            run.append("merges", log_entries)
    return store


def write_line_history(records: DataFrame, output: str) -> Store:
    """Write `line_history`, from which any past extract can be rebuilt."""
    store = Store(records.sparkSession, output)
    with store.commit() as run:
        run.replace("line_history", snapshots.build_line_history(records))
    return store


def update_weekly_reports(
    records: DataFrame,
    output: str,
    segment: Segment = DEFAULT_SEGMENT,
    extracts_per_run: int = EXTRACTS_PER_COMMIT,
) -> Store:
    """Build the weekly report for each unprocessed extract, covering the week before its timestamp.

    A week's partition in `weekly_report` is overwritten in full, and only by an extract with a
    later timestamp for that week. `run_log` records each extract's file name and row counts.
    """
    store = Store(records.sparkSession, output)
    for _, batch in _iter_unprocessed_batches(
        records, store, "run_log", extracts_per_run
    ):
        totals = materialize(_aggregate_report_totals(batch, segment))
        with store.commit() as run:
            log_entries = aggregate(
                totals,
                ["file_name", "snapshot_ts", "week_start"],
                "sum(raw_rows) AS raw_rows",
                "sum(kept_rows) AS kept_rows",
                f"{sum_where('vendor IS NOT NULL', 'raw_rows')} AS reported_rows",
                "count(vendor) AS vendors",
                f"{run.number} AS run_no",
            )
            run.append("run_log", log_entries)
            updated_weeks = aggregate(
                run.read("run_log"),
                ["week_start"],
                "max(snapshot_ts) AS snapshot_ts",
                "max_by(run_no, snapshot_ts) AS run_no",
            ).where(f"run_no = {run.number}")
            # Safe to broadcast: this run updates at most one week per extract.
            report = (
                totals.join(F.broadcast(updated_weeks), "snapshot_ts", "left_semi")
                .where("vendor IS NOT NULL")
                .select("week_start", "vendor", "snapshot_ts", *MEASURES)
            )
            run.upsert(
                "weekly_report",
                report,
                ["week_start"],
                updated_weeks,
                partition_by=["week_start"],
            )
    return store


def _aggregate_report_totals(records: DataFrame, segment: Segment) -> DataFrame:
    """Total each extract by vendor for its report week, grouping other rows under a null vendor."""
    rows = typed_ledger(records).select(
        "*",
        is_kept(segment),
        F.expr("trunc(date(snapshot_ts), 'week') - 7 AS week_start"),
    )
    reported_vendor = (
        "if(is_kept AND trunc(txn_day, 'week') = week_start, vendor, NULL) AS vendor"
    )
    return aggregate(
        rows,
        ["file_name", "snapshot_ts", "week_start", reported_vendor],
        "count(*) AS raw_rows",
        "count_if(is_kept) AS kept_rows",
        *measure_total_exprs(),
    )
