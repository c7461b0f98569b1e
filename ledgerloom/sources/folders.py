"""The interface and schemas for folder access, independent of the storage client."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

# Paths are relative to the folder. A trailing slash marks a directory that couldn't be listed.
LISTING_SCHEMA = pa.schema(
    {"file_path": pa.string(), "size_bytes": pa.int64(), "modified": pa.int64()}
)
CONTENTS_SCHEMA = pa.schema(
    {"file_path": pa.string(), "file_bytes": pa.binary(), "read_error": pa.string()}
)
FILE_HEAD_SCHEMA = pa.schema(
    {"file_path": pa.string(), "size_bytes": pa.int64(), "head": pa.binary()}
)
WRITE_ERROR_SCHEMA = pa.schema({"file_path": pa.string(), "write_error": pa.string()})

# A column value must be under 2 GiB, and Spark copies it during processing.
MAX_FILE_BYTES = 2**30

# `read_error` values set by this library rather than by the storage client.
FILE_NOT_FOUND_MESSAGE = "the file is gone"
LIST_FAILED_MESSAGE = "the folder can't be listed"
FILE_TOO_LARGE_MESSAGE = "the file is too large to be opened whole"


class Folder(Protocol):
    """Bulk file listing, reading and writing. A failure in one file doesn't affect the others."""

    def walk(self, path_filter: Column, recursive: bool) -> DataFrame:
        """Return materialized `LISTING_SCHEMA` rows whose `file_path` matches `path_filter`."""

    def read(
        self, listing_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Read the listed files as `CONTENTS_SCHEMA` rows and apply `transform`.

        `transform` must materialize its result.
        """

    def read_heads(
        self,
        listing_df: DataFrame,
        length: int,
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Like `read`, but read the first `length` bytes of each file as `FILE_HEAD_SCHEMA` rows.

        `head` is null for unreadable files.
        """

    def save(self, files_df: DataFrame) -> DataFrame:
        """Write each file atomically, skipping any `file_path` that already exists.

        Returns the failures as `WRITE_ERROR_SCHEMA` rows.
        """


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: pa.Schema
) -> DataFrame:
    """Create a DataFrame from a bounded list of rows via Arrow, avoiding Python workers."""
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(rows, pa.struct(schema)))
    )
