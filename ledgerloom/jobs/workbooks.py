"""Jobs over a folder of workbooks. Each job decodes a file once and reuses it for all outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.ledger import reportable_rows, typed_ledger
from ledgerloom.operators.workbooks import (
    plan_listing_updates,
    build_next_week_cells,
    find_skipped_workbooks,
    workbook_vendor_totals,
)
from ledgerloom.scaling.staging import materialize
from ledgerloom.settings import DEFAULT_SEGMENT, Segment
from ledgerloom.sources.files import FileSourceLike, FileTable, as_file_source
from ledgerloom.sources.store import Store
from ledgerloom.sources.workbooks import (
    WORKBOOK_PATTERN,
    add_columns,
    get_cells,
    decode_workbooks,
    get_file_statuses,
    save_workbooks,
    saved_path,
)


def load_workbooks(
    spark: SparkSession, root: FileSourceLike, output: str, data_only: bool = True
) -> Store:
    """Load the `cells` of every valid workbook under `root` and log the rest in `bad_workbooks`."""
    decoded = decode_workbooks(
        as_file_source(spark, root, WORKBOOK_PATTERN), stored=True
    )
    store = Store(spark, output)
    with store.commit() as run:
        run.replace("cells", get_cells(decoded, data_only))
        run.replace("bad_workbooks", get_file_statuses(decoded).where("status != 'ok'"))
    return store


def summarize_workbooks(
    spark: SparkSession,
    root: FileSourceLike,
    output: str,
    segment: Segment = DEFAULT_SEGMENT,
) -> Store:
    """Write each workbook's vendor `totals` and log non-ledger workbooks in `skipped`."""
    decoded = decode_workbooks(
        as_file_source(spark, root, WORKBOOK_PATTERN), "picked", stored=True
    )
    store = Store(spark, output)
    with store.commit() as run:
        run.replace("totals", workbook_vendor_totals(decoded, segment))
        run.replace("skipped", find_skipped_workbooks(decoded))
    return store


def update_report_workbooks(
    root: FileSourceLike,
    ledger: DataFrame,
    fiscal_years: DataFrame,
    output: str,
    year: int,
    is_53_week: bool = False,
    segment: Segment = DEFAULT_SEGMENT,
) -> Store:
    """Save a copy of each workbook with next week's net vendor amounts added to every listing.

    Copies are written to `Store.folder("workbooks")` and the originals are never modified, so
    reruns are idempotent. `updated` records each new column and the copy's `saved_path`. `refused`
    records listings that cannot be updated and `skipped` workbooks with no copy, both with reasons.
    """
    spark = ledger.sparkSession
    originals = as_file_source(spark, root, WORKBOOK_PATTERN).read(lambda files: files)
    decoded = decode_workbooks(FileTable(originals), stored=True)
    listings = materialize(plan_listing_updates(decoded, is_53_week))
    accepted = listings.where("reason IS NULL")
    reportable = reportable_rows(typed_ledger(ledger), segment)
    cells = build_next_week_cells(decoded, accepted, reportable, fiscal_years, year)
    skipped = get_file_statuses(decoded).join(accepted, "file_path", "left_anti")
    reason_expr = "if(status = 'ok', 'nothing_to_update', status) AS reason"
    store = Store(spark, output)
    with store.commit() as run:
        save_workbooks(add_columns(originals, cells), run.replace_folder("workbooks"))
        run.replace(
            "updated", accepted.drop("reason").withColumn("saved_path", saved_path())
        )
        rejected = listings.select("file_path", "sheet_name", "reason").dropna(
            subset="reason"
        )
        run.replace("refused", rejected)
        run.replace("skipped", skipped.selectExpr("file_path", reason_expr, "detail"))
    return store
