"""Default dates and table loaders shared by the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.ledger import (
    filter_nonzero_segment_rows,
    reportable_rows,
    typed_ledger,
)
from ledgerloom.scaling.staging import new_staging_path
from ledgerloom.settings import DateRange
from ledgerloom.sources.files import FileTable
from ledgerloom.sources.tables import read_table

REPORT_WEEK = DateRange("2025-08-18", "2025-08-24")
REPORT_FISCAL_YEAR = 2025
REPORT_FISCAL_WEEK = 29
YEAR_TO_DATE = DateRange("2025-02-03", REPORT_WEEK.end)


def load_raw_ledger(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "ap_ledger")


def load_typed_ledger(spark: SparkSession, tables: str) -> DataFrame:
    return typed_ledger(load_raw_ledger(spark, tables))


def load_nonzero_segment_rows(spark: SparkSession, tables: str) -> DataFrame:
    return filter_nonzero_segment_rows(load_typed_ledger(spark, tables))


def load_reportable_rows(spark: SparkSession, tables: str) -> DataFrame:
    return reportable_rows(load_typed_ledger(spark, tables))


def fiscal_years(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "fiscal_years")


def files(spark: SparkSession, tables: str, table_name: str) -> FileTable:
    return FileTable(read_table(spark, tables, table_name))


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    return output or new_staging_path(spark, "output")
