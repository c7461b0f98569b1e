"""Check that streams match their batch results regardless of micro-batch boundaries or restarts."""

from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom import Store, reportable_rows, typed_ledger
from ledgerloom.plans import streams as queries
from ledgerloom.sources.tables import read_table, stream_table
from ledgerloom.streaming import files
from ledgerloom.streaming.ledger import start_vendor_balances, start_weekly_totals
from ledgerloom.streaming.runner import await_queries
from tests.spreadsheets import formula, text, make_workbook
from tests.support import (
    WEEK,
    assert_matches_sql,
    assert_rows,
    make_extract,
    extract_name,
    make_ledger,
    crash_at_commit,
    write_files,
)


def make_delivery_callbacks(
    source_dir: str, table_name: str, input_dir: Path
) -> list[Callable[[], None]]:
    """Return two callbacks that each write a random half of the table's rows to `input_dir`."""
    arrow_table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    target_dir = input_dir / f"{table_name}.parquet"
    target_dir.mkdir(parents=True)
    index_splits = np.array_split(
        np.random.default_rng(3).permutation(len(arrow_table)), 2
    )
    return [
        lambda n=n, indices=indices: pq.write_table(
            arrow_table.take(indices), target_dir / f"{n}.parquet"
        )
        for n, indices in enumerate(index_splits)
    ]


@pytest.mark.parametrize(
    ("name", "table", "stop_after_publishing"),
    [
        ("stream_latest_snapshot_totals", "ledger_snapshots", True),
        ("stream_folder_summaries", "extract_files", True),
        ("stream_weekly_vendor_totals", "ap_ledger", False),
        ("stream_distinct_lines", "ap_ledger", False),
        ("stream_bill_payments", "ap_ledger", True),
        ("stream_vendor_balances", "ap_ledger", True),
    ],
)
def test_stream_recovers_after_crash(
    spark,
    awkward_tables,
    tmp_path,
    output,
    monkeypatch,
    name,
    table,
    stop_after_publishing,
):
    input_dir = str(tmp_path / "feed")
    run_stream = getattr(queries, name)
    deliver_first, deliver_second = make_delivery_callbacks(
        awkward_tables, table, Path(input_dir)
    )
    deliver_first()
    crash_at_commit(monkeypatch, after_publishing=stop_after_publishing)
    with pytest.raises(StreamingQueryException):
        run_stream(spark, input_dir, output=output)
    deliver_second()
    assert_matches_sql(
        run_stream(spark, input_dir, output=output), name, awkward_tables
    )


def test_matches_bills_to_payments_across_batches_months_apart(spark, tmp_path, output):
    def make_line(line_id: int, day_offset: int, **fields) -> dict:
        entered_at = datetime(2025, 1, 31, 12) + timedelta(day_offset)
        return {
            "line_id": line_id,
            "doc_number": "B",
            "entered_at": entered_at,
            **fields,
        }

    payment = {"txn_type": "Bill Payment", "ref_doc": "B"}
    batches = [
        [
            make_line(1, 0),
            make_line(20, -140, **payment),
            make_line(3, 300),
            make_line(30, 360, **payment),
        ],
        [make_line(10, 60, **payment), make_line(11, 61, **payment)],
        [
            make_line(2, -200),
            make_line(40, 210, **payment),
            make_line(10, 60, **payment),
            make_line(4, 100),
        ],
    ]
    for batch in batches:
        make_ledger(spark, *batch).write.mode("append").parquet(
            str(tmp_path / "ap_ledger.parquet")
        )
        matches_df = queries.stream_bill_payments(spark, str(tmp_path), output)
    pairs_df = matches_df.select("bill_line_id", "payment_line_id")
    assert_rows(pairs_df, [(1, 10), (2, 20), (3, 30), (4, None)])


def test_late_rows_are_diverted_without_data_loss(spark, tables, output):
    totals_df = queries.stream_weekly_vendor_totals(spark, tables, output)
    diverted_count = Store(spark, output).read("diverted_rows").count()
    reportable_count = reportable_rows(
        typed_ledger(read_table(spark, tables, "ap_ledger"))
    ).count()
    assert (
        0
        < diverted_count
        == reportable_count - totals_df.groupBy().sum("row_count").first()[0]
    )


@pytest.mark.parametrize(
    ("start", "name", "table"),
    [
        (start_weekly_totals, "stream_weekly_vendor_totals", "weekly_totals"),
        (start_vendor_balances, "stream_vendor_balances", "balances"),
    ],
)
def test_backlog_in_micro_batches_is_read_once_and_compacted(
    spark, tables, tmp_path, output, monkeypatch, start, name, table
):
    monkeypatch.setattr("ledgerloom.sources.store.COMPACT_AFTER", 2)
    ledger_df = read_table(spark, tables, "ap_ledger")
    ledger_df.repartition(5).write.parquet(str(tmp_path / "ap_ledger.parquet"))
    query = start(
        stream_table(spark, str(tmp_path), "ap_ledger", files_per_batch=1), output
    )
    await_queries(query)
    assert [progress.batchId for progress in query.recentProgress] == list(range(5))
    assert (
        sum(progress.numInputRows for progress in query.recentProgress)
        <= ledger_df.count()
    )
    store = Store(spark, output)
    assert len(store.live_folders()) == 4
    assert_matches_sql(store.read(table), name, tables)


def test_newer_extract_without_totals_clears_table(spark, tables, tmp_path, output):
    snapshots_df = read_table(spark, tables, "ledger_snapshots")
    input_dir = tmp_path / "feed"
    older_df = snapshots_df.where("file_name LIKE '%0811%'")
    newer_df = snapshots_df.where("file_name LIKE '%0818%' AND merch_type != 'Merch'")
    row_counts = []
    for batch_df in (older_df, newer_df, older_df):
        batch_df.write.mode("append").parquet(
            str(input_dir / "ledger_snapshots.parquet")
        )
        row_counts.append(
            queries.stream_latest_snapshot_totals(spark, str(input_dir), output).count()
        )
    assert row_counts[0] > 0 and row_counts[1:] == [0, 0]


def test_streams_folder_summaries_from_disk(spark, tmp_path, output):
    old_name, new_name, newest_name = (
        extract_name(f"202508{day}_060000") for day in (18, 25, 26)
    )
    batches = [
        {
            f"a/{new_name}": make_extract(Acme=1, Birch=2),
            f"b/{old_name}": make_extract(Acme=4),
            f"c/{new_name}": b"",
        },
        {
            f"a/{old_name}": make_extract(Acme=8),
            f"a/{newest_name}": b"",
            f"b/{new_name}": make_extract(Acme=5),
        },
    ]
    for batch in batches:
        root = write_files(tmp_path / "drop zone", batch)
        await_queries(files.start_folder_summaries(spark, root, output, WEEK))
    store = Store(spark, output)
    assert_rows(
        store.read("folders").drop("accrued_purchases", "adjustments", "payment"),
        [
            ("a", new_name, True, 1, 2, 3),
            ("b", new_name, False, 0, 1, 5),
            ("c", None, True, 1, None, None),
        ],
    )
    assert_rows(
        store.read("quarantine"),
        [(f"a/{newest_name}", "empty"), (f"c/{new_name}", "empty")],
    )


def test_streams_workbooks_from_disk(spark, tmp_path, output):
    populated_workbook = make_workbook(
        {"A": {"A1": text("no")}, "B": {"A1": text("x"), "C1": formula("1")}}, active=1
    )
    batches = [
        {"filled.xlsx": populated_workbook, "empty.xlsx": b""},
        {"blank.xlsx": make_workbook({"A": {}}), "text.xlsx": b"text"},
    ]
    for batch in batches:
        await_queries(
            files.start_workbook_intake(
                spark, write_files(tmp_path / "in", batch), output
            )
        )
    store = Store(spark, output)
    assert_rows(
        store.read("intake_log"),
        [
            ("filled.xlsx", "ok", "B", 1, 2),
            ("blank.xlsx", "ok", "A", 0, 0),
            ("empty.xlsx", "not_zip", None, None, None),
            ("text.xlsx", "not_zip", None, None, None),
        ],
    )
    assert_rows(
        store.read("cells").select("col_index", "cell_text"), [(1, "x"), (3, None)]
    )
    assert_rows(
        store.read("quarantine").select("file_path"), [("empty.xlsx",), ("text.xlsx",)]
    )
