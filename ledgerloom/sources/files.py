"""File sources exposed as DataFrames, backed by a folder tree or a table of paths and bytes.

Jobs filter a source by its `listing` before they `read` it, so old snapshots in a folder are never
opened. Every listed file appears in the result: an unreadable file is flagged and doesn't affect
the others.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from copy import copy
from math import ceil
from os import PathLike
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import functions as L
from ledgerloom.scaling.joins import broadcast_if_small
from ledgerloom.scaling.running import row_number, with_running_aggregates
from ledgerloom.scaling.staging import (
    union_staged,
    materialize,
    scratch_folder,
    tasks_for_small_scan,
)
from ledgerloom.sources.arrow_folder import ArrowFolder
from ledgerloom.sources.filesystem import FileSystem
from ledgerloom.sources.folders import LISTING_SCHEMA, Folder, create_local_dataframe
from ledgerloom.sources.hadoop_folder import HadoopFolder

# Spark's readers take paths as a list, so cap the number of paths passed to each read.
FILES_PER_READ = 20_000
LARGE_FILES_PER_READ = 1_000

_MAX_BROADCAST_PATHS = 500_000
_BYTES_PER_TASK = 100_000


class FileSource(ABC):
    """Base class for a set of files that can be listed, filtered and read."""

    spark: SparkSession

    @abstractmethod
    def listing(self) -> DataFrame:
        """Return the `file_path` and `size_bytes` of every file."""

    @abstractmethod
    def changes(self) -> DataFrame:
        """Return `file_path` and `modified_at` (null if unknown) for at least the listed files."""

    @abstractmethod
    def read(
        self, decode: Callable[[DataFrame], DataFrame], stored: bool = False
    ) -> DataFrame:
        """Apply `decode` to a DataFrame of the files' `file_path`, `file_bytes` and `read_error`.

        `decode` must process each file independently. If `stored` is true, the result is
        materialized so that it is cheap to reuse.
        """

    @abstractmethod
    def only(self, subset: DataFrame) -> Self:
        """Restrict the source to a subset of its listing, which should be cheap to re-read."""

    def where(self, condition: Column | str) -> Self:
        """Filter the files by a condition on `file_path` and `size_bytes`."""
        return self.only(self.listing().where(condition))

    def batches(self, size: int, order_by: Sequence[Column] = ()) -> Iterator[Self]:
        """Yield the files in batches of up to `size`, assigned by `order_by` and then by path.

        An empty source yields a single empty batch.
        """
        count = self.listing().count()
        if count <= size:
            yield self
            return
        paths = materialize(self.listing().select("file_path"))
        numbered = with_running_aggregates(
            paths, [], [*order_by, "file_path"], n=row_number()
        )
        rows = self._rows()
        batched = rows.join(numbered, "file_path").withColumn(
            "n", F.expr(f"(n - 1) div {size}")
        )
        with scratch_folder(self.spark) as folder:
            batched.hint("rebalance", "n").write.parquet(folder, partitionBy="n")
            for n in range(ceil(count / size)):
                yield self._of_rows(
                    self.spark.read.schema(rows.schema).parquet(f"{folder}/n={n}")
                )

    def _rows(self) -> DataFrame:
        """Return one row per file, from which `_of_rows` can rebuild a source."""
        return self.listing()

    def _of_rows(self, rows: DataFrame) -> Self:
        return self.only(rows)


class FileTable(FileSource):
    """A source backed by a DataFrame of `file_path` and `file_bytes` (null for a missing file)."""

    def __init__(self, files: DataFrame) -> None:
        self.spark = files.sparkSession
        self._given = files
        self._files = self._listing = files.selectExpr(
            "file_path",
            "file_bytes",
            (
                "read_error"
                if "read_error" in files.columns
                else "string(NULL) AS read_error"
            ),
            "bigint(length(file_bytes)) AS size_bytes",
        )
        self._tasks = tasks_for_small_scan(files, _BYTES_PER_TASK)

    def listing(self) -> DataFrame:
        return self._listing.select("file_path", "size_bytes")

    def changes(self) -> DataFrame:
        mtime = "modified_at" if "modified_at" in self._given.columns else "NULL"
        return self._given.selectExpr(
            "file_path", f"CAST({mtime} AS timestamp_ntz) AS modified_at"
        )

    def read(
        self, decode: Callable[[DataFrame], DataFrame], stored: bool = False
    ) -> DataFrame:
        files = self._files.drop("size_bytes")
        decoded = decode(
            files.repartition(self._tasks, "file_path") if self._tasks else files
        )
        return materialize(decoded) if stored else decoded

    def only(self, subset: DataFrame) -> Self:
        paths = broadcast_if_small(subset.select("file_path"), _MAX_BROADCAST_PATHS)
        return self._with(self._files.join(paths, "file_path", "left_semi"), subset)

    def where(self, condition: Column | str) -> Self:
        return self._with(self._files.where(condition), self._listing.where(condition))

    def _with(self, files: DataFrame, listing: DataFrame) -> Self:
        filtered = copy(self)
        filtered._files, filtered._listing = files, listing
        return filtered

    def _rows(self) -> DataFrame:
        return self._files

    def _of_rows(self, rows: DataFrame) -> Self:
        return FileTable(rows)


class FileTree(FileSource):
    """A source backed by a file system folder, with paths relative to that folder.

    Only files whose names contain a match for the regex `pattern` are included. Unlike Spark's own
    listing, names starting with a dot or an underscore are not skipped. A folder that can't be
    listed appears as a file with an empty name and a null size. Timestamps are in UTC.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | PathLike,
        pattern: str = "",
        recursive: bool = True,
    ) -> None:
        fs = FileSystem(spark, root)
        self.spark = spark
        self.root = fs.qualified(root).rstrip("/") + "/"
        if not fs.is_folder(self.root):
            raise FileNotFoundError(f"no such folder: {root}")
        self._hadoop = HadoopFolder(spark, self.root)
        self._folder: Folder = (
            ArrowFolder.if_reachable(spark, self.root) or self._hadoop
        )
        self._pattern = pattern
        self._recursive = recursive
        self._found = self._wanted = None

    @classmethod
    def of_file(cls, spark: SparkSession, path: str | PathLike) -> Self:
        """Create a source for a single file, listed by its name. Raises FileNotFoundError."""
        fs = FileSystem(spark, path)
        folder, _, name = fs.qualified(path).rpartition("/")
        tree = cls(spark, folder + "/")
        tree._found = create_local_dataframe(
            spark, [tuple(fs.entry(tree.root + name))], LISTING_SCHEMA
        )
        return tree

    @classmethod
    def made_at(cls, spark: SparkSession, root: str) -> Self:
        """Return a tree to `save` files to, creating the root folder if it doesn't exist."""
        FileSystem(spark, root).make_folder(root)
        return cls(spark, root)

    def listing(self) -> DataFrame:
        listed = self._walk() if self._wanted is None else self._wanted
        return listed.select("file_path", "size_bytes")

    def changes(self) -> DataFrame:
        mtime = "timestampadd(MILLISECOND, modified, TIMESTAMP_NTZ '1970-01-01')"
        return self._walk().selectExpr("file_path", f"{mtime} AS modified_at")

    def read(
        self, decode: Callable[[DataFrame], DataFrame], stored: bool = False
    ) -> DataFrame:
        def decode_batch(files: DataFrame) -> DataFrame:
            return materialize(decode(files))

        batches = (
            self.batches(FILES_PER_READ) if self._folder is self._hadoop else [self]
        )
        return union_staged(
            self._folder.read(batch.listing(), decode_batch) for batch in batches
        )

    def read_heads(
        self, length: int, decode: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply `decode` to the `file_path`, `size_bytes` and `head` columns and materialize it.

        `head` is the first `length` bytes of the file, or null if it can't be opened.
        """

        def decode_batch(heads: DataFrame) -> DataFrame:
            return materialize(decode(heads))

        batches = (
            self.batches(LARGE_FILES_PER_READ)
            if self._folder is self._hadoop
            else [self]
        )
        listings = (batch.listing() for batch in batches)
        return union_staged(
            self._folder.read_heads(listing, length, decode_batch)
            for listing in listings
        )

    def read_lines(
        self,
        line_end: str,
        max_line_bytes: int,
        compute: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply `compute` to the lines of each batch of files and union the results.

        `compute` must materialize its output. Large files are split across tasks. Each `line` has
        its `file_path`, the starting byte offset of its `block`, and an `arrival` number that is
        consecutive within the block. Each file also has a row with a null line and its `read_error`.

        Lines of `max_line_bytes` or more are skipped rather than loaded, so `compute` must check
        that a file's line lengths add up to its `size_bytes`.
        """
        return union_staged(
            self._hadoop.read_lines(batch.listing(), line_end, max_line_bytes, compute)
            for batch in self.batches(LARGE_FILES_PER_READ)
        )

    def save(self, files: DataFrame) -> DataFrame:
        """Atomically write `file_bytes` to each `file_path`, never overwriting an existing file.

        Returns the `file_path` and `write_error` of each failed write.
        """
        return self._folder.save(files.select("file_path", "file_bytes"))

    def only(self, subset: DataFrame) -> Self:
        filtered = copy(self)
        filtered._wanted = subset
        return filtered

    def _walk(self) -> DataFrame:
        if self._found is None:
            name = L.file_name_of("file_path")
            condition = (name == "") | name.rlike(self._pattern)
            self._found = self._folder.walk(condition, self._recursive)
        return self._found


FileSourceLike = FileSource | DataFrame | str | PathLike


def as_file_source(
    spark: SparkSession, files: FileSourceLike, pattern: str = ""
) -> FileSource:
    """Convert a root folder path, or a DataFrame of paths and bytes, to a `FileSource`."""
    if isinstance(files, FileSource):
        return files
    if isinstance(files, DataFrame):
        return FileTable(files)
    return FileTree(spark, files, pattern)
