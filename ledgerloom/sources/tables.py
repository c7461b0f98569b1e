"""Schemas and readers for the named queries' input tables, stored as `<folder>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.settings import CORE_FIELDS
from ledgerloom.sources.filesystem import FileSystem, literal_path

_SEVEN_FIELDS_DDL = ", ".join(f"{name} string" for name in CORE_FIELDS)
_FILE_TABLE_DDL = "file_path string, modified_at timestamp_ntz, file_bytes binary"

SCHEMAS = {
    "ap_ledger": f"""line_id bigint, {_SEVEN_FIELDS_DDL}, doc_number string, ref_doc string, po_number string,
        due_date string, memo string, entered_at timestamp_ntz""",
    "ledger_snapshots": f"line_id bigint, file_name string, copied_at timestamp_ntz, {_SEVEN_FIELDS_DDL}",
    "extract_files": _FILE_TABLE_DDL,
    "workbook_files": _FILE_TABLE_DDL,
    "week_listings": """listing_id bigint, book_name string, saved_at timestamp_ntz,
        fiscal_year bigint, is_53_week boolean, class_name string, headers array<string>""",
    "listing_rows": "row_id bigint, listing_id bigint, vendor_name string, cells array<string>",
    "fiscal_years": "fiscal_year bigint, start_date date, is_53_week boolean",
    "report_requests": """request_id bigint, start_text string, end_text string,
        merch_value string, category_value string""",
    "rule_drafts": """rule_id bigint, draft_name string, precedence int, class_name string,
        account_codes array<int>, is_negated boolean, txn_types array<string>""",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema, from a single file or a folder of part files."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        literal_path(f"{folder}/{name}.parquet")
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream that picks up new part files as they arrive.

    A backlog is processed `files_per_batch` files at a time (four per core by default), so an
    interruption loses at most one micro-batch of work.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxFilesPerTrigger=files_per_batch or 4 * spark.sparkContext.defaultParallelism,
        # A copied file may keep its old modification time and must not be skipped as already seen.
        maxFileAge="36500d",
    )
    path = f"{folder}/{name}.parquet"
    if FileSystem(spark, path).is_folder(path):
        return reader.parquet(literal_path(path))
    # The file stream source requires a directory or a glob, so pass a single file as a glob.
    return reader.parquet(f"{literal_path(str(folder))}/{{{name}.parquet}}")
