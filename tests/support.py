"""Helpers for building small test inputs and comparing results. All names and figures are synthetic."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom import DateRange
from ledgerloom.plans.specifications import load_query_sql
from ledgerloom.sources.filesystem import FileSystem
from ledgerloom.sources.tables import SCHEMAS

WEEK = DateRange("2025-08-18", "2025-08-24")
HEADER = "Date^Amount^Account^Type^Name^merchType^Category"

DEFAULT_BILL = {
    "txn_date": "8/19/2025",
    "amount": "100",
    "gl_account": "21110",
    "txn_type": "Bill",
    "vendor_name": "Acme",
    "merch_type": "Merch",
    "category": "Home Services",
    "entered_at": datetime(2025, 8, 19, 10),
}


def make_df(spark, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples or dicts and a DDL schema."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_ledger(spark, *lines: dict) -> DataFrame:
    """Create a raw ledger in which each line overrides the given fields of DEFAULT_BILL."""
    rows = [{"line_id": n, **DEFAULT_BILL, **line} for n, line in enumerate(lines, 1)]
    return make_df(spark, rows, SCHEMAS["ap_ledger"])


def make_file_table(spark, files: dict[str, bytes | None]) -> DataFrame:
    return make_df(spark, list(files.items()), "file_path string, file_bytes binary")


def extract_name(stamp: str) -> str:
    return f"AP_Analysis_Report_{stamp}.csv"


def make_extract(**vendor_amounts: int) -> bytes:
    """Build a valid extract with one bill per vendor in the report week."""
    lines = [
        f"8/19/2025^{n}^21110^Bill^{name}^Merch^Home Services"
        for name, n in vendor_amounts.items()
    ]
    return "\n".join([HEADER, *lines]).encode()


def write_files(root: Path, files: dict[str, bytes | None]) -> str:
    for name, data in files.items():
        if data is not None:
            (root / name).parent.mkdir(parents=True, exist_ok=True)
            (root / name).write_bytes(data)
    return str(root)


def unreadable(name: str, data: bytes) -> dict[str, bytes]:
    """Return a file and a corrupt .crc sidecar that makes reading the file's last chunk fail."""
    checksums = [
        zlib.crc32(data[start : start + 512]) for start in range(0, len(data), 512)
    ]
    corrupt_crc = b"".join(
        value.to_bytes(4) for value in (512, *checksums[:-1], checksums[-1] ^ 1)
    )
    return {
        name: data,
        str(Path(name).with_name(f".{Path(name).name}.crc")): b"crc\0" + corrupt_crc,
    }


def read_file_table(tables_dir: str, table_name: str) -> dict[str, bytes | None]:
    rows = pq.read_table(f"{tables_dir}/{table_name}.parquet").to_pylist()
    return {row["file_path"]: row["file_bytes"] for row in rows}


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(value)
    return float(f"{value:.9g}") if isinstance(value, float) else value


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or a list of tuples to a multiset for order-insensitive comparison."""
    if isinstance(rows, DataFrame):
        rows = zip(*(column.to_pylist() for column in rows.toArrow().columns))
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def assert_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:5]}\nlacking: {missing[:5]}"


def create_duckdb_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(tables_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
    return connection


def _type_family(type_name: str) -> str:
    """Normalize a Spark or DuckDB type name, ignoring width because the engines widen sums differently."""
    name = re.sub(r"array<(.*)>", r"\1[]", type_name.lower())
    name = re.sub(r"\b(huge|big|small|tiny)?int(eger)?\b", "int", name)
    return re.sub(r"\(.*\)|_ntz", "", name).replace("varchar", "string")


def assert_matches_sql(result: DataFrame, query_name: str, tables_dir: str) -> None:
    expected = create_duckdb_connection(tables_dir).sql(load_query_sql(query_name))
    assert result.columns == expected.columns
    assert [_type_family(dtype) for _, dtype in result.dtypes] == [
        _type_family(str(t)) for t in expected.types
    ]
    assert_rows(result, expected.fetchall())


def to_decimals(*values) -> tuple[Decimal, ...]:
    return tuple(Decimal(str(value)) for value in values)


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def crash_at_commit(
    monkeypatch, commit_number: int = 1, after_publishing: bool = False
) -> None:
    """Make the nth commit after this call fail once all of its data has been written."""
    original_publish = FileSystem.publish_text
    calls = []

    def failing_publish(self, *args):
        calls.append(args)
        if len(calls) != commit_number or after_publishing:
            original_publish(self, *args)
        if len(calls) == commit_number:
            raise SimulatedCrash

    monkeypatch.setattr(FileSystem, "publish_text", failing_publish)
