"""Folder access for any Hadoop-compatible storage, using Spark's built-in readers and writer.

Executors read and write file contents. The driver handles the paths in bounded batches.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Executor, ThreadPoolExecutor
from itertools import islice
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.scaling.staging import union_staged, materialize, scratch_folder
from ledgerloom.sources.filesystem import (
    JVM_ERRORS,
    DirectoryEntry,
    FileSystem,
    literal_path,
    format_error,
)
from ledgerloom.sources.folders import (
    CONTENTS_SCHEMA,
    FILE_NOT_FOUND_MESSAGE,
    FILE_HEAD_SCHEMA,
    LISTING_SCHEMA,
    MAX_FILE_BYTES,
    FILE_TOO_LARGE_MESSAGE,
    LIST_FAILED_MESSAGE,
    WRITE_ERROR_SCHEMA,
    create_local_dataframe,
)

# The page size for directory listings, and the number of paths buffered before they are staged.
PAGE_NAMES = 1_000
PATHS_AT_ONCE = 100_000

_MAX_THREADS = 16

_MAX_LINE_LENGTH_SETTING = "mapreduce.input.linerecordreader.line.maxlength"
_LINES_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "size_bytes": pa.int64(),
        "read_error": pa.string(),
        "block": pa.int64(),
        "arrival": pa.int64(),
        "line": pa.string(),
    }
)

# Paths that Spark's readers can't read as is: they skip hidden and partially copied files,
# decompress compressed ones, and fail on a colon in a file name or in a path with glob characters.
_UNSUPPORTED_PATH_PATTERN = re.compile(
    r"(?s)/[_.][^/]*\Z|\.(_COPYING_|gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\Z"
    r"|:[^/]*\Z|^(?=.*:).*[\\*?\[\]{}]"
)
_SCHEME_PATTERN = re.compile(r"^[A-Za-z][\w+.-]*:(//[^/]*)?")
_FAILED_FILE_PATTERN = re.compile(r"FAILED_READ_FILE.*? reading file (\S+)\.(?:\s|$)")

# Builds and materializes a DataFrame from the readable files' locations and the others' errors.
_ScanFunction = Callable[[dict[str, str], dict[str, str]], DataFrame]


class HadoopFolder:
    """A `Folder` that needs only Spark's own storage access. Each read handles one file batch."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.files = FileSystem(spark, root)

    def walk(self, path_filter: Column, recursive: bool) -> DataFrame:
        with ThreadPoolExecutor(_MAX_THREADS) as pool:
            return self._gathered(
                self._below([""], recursive, pool), LISTING_SCHEMA
            ).where(path_filter)

    def read(
        self, listing_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        sizes = dict(listing_df.select("file_path", "size_bytes").collect())

        def scan(locations: dict[str, str], errors: dict[str, str]) -> DataFrame:
            # Spark's scan returns no row for an empty file.
            local_rows = [(path, b"", None) for path in locations if not sizes[path]]
            local_rows += [(path, None, error) for path, error in errors.items()]
            contents_df = create_local_dataframe(
                self.spark, local_rows, CONTENTS_SCHEMA
            )
            if non_empty := {
                path: location for path, location in locations.items() if sizes[path]
            }:
                scan_df = self._named(non_empty, format="binaryFile")
                contents_df = contents_df.union(
                    scan_df.selectExpr("file_path", "content", "NULL")
                )
            return transform(contents_df)

        oversized_paths = [
            path for path, size in sizes.items() if (size or 0) > MAX_FILE_BYTES
        ]
        return self._despite_failures(
            sizes, dict.fromkeys(oversized_paths, FILE_TOO_LARGE_MESSAGE), scan
        )

    def read_heads(
        self,
        listing_df: DataFrame,
        length: int,
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        def fetch_head(path: str, size: int | None) -> tuple:
            try:
                return path, size, self.files.read_head(self.root + path, length)
            except OSError:
                return path, size, None

        files = listing_df.select("file_path", "size_bytes").collect()
        return transform(
            create_local_dataframe(
                self.spark,
                _map_in_threads(lambda row: fetch_head(*row), files),
                FILE_HEAD_SCHEMA,
            )
        )

    def read_lines(
        self,
        listing_df: DataFrame,
        line_end: str,
        max_line_length: int,
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Like `read`, but read lines in the format described by `FileTree.read_lines`."""
        sizes = dict(listing_df.select("file_path", "size_bytes").collect())
        options = {
            "format": "text",
            "lineSep": line_end,
            _MAX_LINE_LENGTH_SETTING: str(max_line_length),
        }

        def scan(locations: dict[str, str], errors: dict[str, str]) -> DataFrame:
            file_rows = [
                (path, size, errors.get(path), 0, 0, None)
                for path, size in sizes.items()
            ]
            lines_df = create_local_dataframe(self.spark, file_rows, _LINES_SCHEMA)
            if locations:
                select_exprs = (
                    "file_path",
                    "file_size",
                    "NULL",
                    "block",
                    "arrival",
                    "value",
                )
                lines_df = lines_df.union(
                    self._named(locations, **options).selectExpr(*select_exprs)
                )
            return transform(lines_df)

        return self._despite_failures(sizes, {}, scan)

    def save(self, files_df: DataFrame) -> DataFrame:
        """Write each file as one line of Spark text output, with its last byte as the separator."""
        prepared_df = files_df.selectExpr(
            "*", "md5(file_path) AS part", "substr(file_bytes, -1) AS end"
        )
        files_df = materialize(prepared_df)
        line_expr = "string(substr(file_bytes, 1, length(file_bytes) - 1))"
        with scratch_folder(self.spark, under=self.root.rstrip("/")) as staging_folder:
            for (last_byte,) in (
                files_df.select("end").where("length(end) = 1").distinct().collect()
            ):
                writer = (
                    files_df.where(F.col("end") == last_byte)
                    .selectExpr("part", line_expr)
                    .write
                )
                writer.mode("append").partitionBy("part").option(
                    "encoding", "ISO-8859-1"
                ).text(
                    staging_folder,
                    compression="none",
                    lineSep=last_byte.decode("latin-1"),
                )

            def commit_file(
                path: str, partition: str, last_byte: bytes
            ) -> tuple[str, str] | None:
                partition_folder = f"{staging_folder}/part={partition}"
                try:
                    if not last_byte:
                        self.files.write_text("", f"{partition_folder}/empty")
                    if not self.files.exists(self.root + path):
                        staged_name = next(self.files.entries(partition_folder)).name
                        self.files.move(
                            f"{partition_folder}/{staged_name}", self.root + path
                        )
                except (OSError, *JVM_ERRORS) as error:
                    return path, format_error(error)
                return None

            chunks = _iter_chunks(
                files_df.select("file_path", "part", "end").toLocalIterator(),
                PAGE_NAMES,
            )
            results = (
                row
                for chunk in chunks
                for row in _map_in_threads(lambda row: commit_file(*row), chunk)
            )
            return self._gathered(filter(None, results), WRITE_ERROR_SCHEMA)

    def _below(
        self, folders: list[str], recursive: bool, pool: Executor
    ) -> Iterator[tuple]:
        """List files depth-first, so each level buffers only one page each for a few folders."""
        for chunk in _iter_chunks(iter(folders), _MAX_THREADS):
            pending = {
                folder: self.files.entries(self.root + folder) for folder in chunk
            }
            while pending:
                subfolders = []
                for folder, page in zip(
                    [*pending], pool.map(_next_page, [*pending.values()])
                ):
                    if page is None:
                        yield folder, None, None
                    if len(page or ()) < PAGE_NAMES:
                        del pending[folder]
                    for name, size, modified in page or ():
                        if size is not None:
                            yield folder + name, size, modified
                        elif recursive:
                            subfolders.append(f"{folder}{name}/")
                if subfolders:
                    yield from self._below(subfolders, recursive, pool)

    def _gathered(self, rows: Iterator[tuple], schema: pa.Schema) -> DataFrame:
        chunks = _iter_chunks(rows, PATHS_AT_ONCE)
        return union_staged(
            create_local_dataframe(self.spark, chunk, schema) for chunk in chunks
        )

    def _despite_failures(
        self, sizes: dict[str, int | None], errors: dict[str, str], scan: _ScanFunction
    ) -> DataFrame:
        """Run `scan`, retrying without the files that fail.

        Spark's `ignoreCorruptFiles` would keep the rows of a partially read file.
        """
        errors = errors | {
            path: LIST_FAILED_MESSAGE for path, size in sizes.items() if size is None
        }
        locations = {path: self.root + path for path in sizes if path not in errors}
        with scratch_folder(self.spark) as temp_folder:

            def copy_to_temp(path: str) -> None:
                locations[path] = self.files.copy_into(locations[path], temp_folder)

            unsupported_paths = [
                path
                for path, location in locations.items()
                if _UNSUPPORTED_PATH_PATTERN.search(_strip_scheme(location))
            ]
            errors |= _collect_failures(copy_to_temp, unsupported_paths)
            while True:
                locations = {
                    path: location
                    for path, location in locations.items()
                    if path not in errors
                }
                try:
                    return scan(locations, errors)
                except JVM_ERRORS as error:
                    if not (new_errors := self._culprits(locations, error)):
                        raise
                errors |= new_errors

    def _culprits(self, locations: dict[str, str], error: Exception) -> dict[str, str]:
        """Return error messages by path for the file named in `error` and all unreadable files."""
        reported_locations = {
            _strip_scheme(unquote(uri))
            for uri in _FAILED_FILE_PATTERN.findall(str(error))
        }
        failed_paths = [
            path
            for path, location in locations.items()
            if _strip_scheme(location) in reported_locations
        ]
        open_errors = _collect_failures(
            lambda path: self.files.check_readable(self.root + path), list(locations)
        )
        return (
            dict.fromkeys(failed_paths, "the file can't be read to its end")
            | open_errors
        )

    def _named(self, locations: dict[str, str], **options: str) -> DataFrame:
        """Scan a batch of files, adding `file_path`, `block` (offset) and `arrival` (row order)."""
        scan_df = self.spark.read.load(
            [*map(literal_path, locations.values())], **options
        ).selectExpr(
            "*",
            "_metadata.file_path AS uri",
            "_metadata.file_size",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS arrival",
        )
        uris = _map_in_threads(self.files.uri, locations.values())
        lookup_df = self.spark.createDataFrame(
            pa.table({"uri": uris, "file_path": list(locations)})
        )
        path_col = F.expr("nvl(file_path, raise_error('not listed: ' || uri))")
        return scan_df.join(F.broadcast(lookup_df), "uri", "left").withColumn(
            "file_path", path_col
        )


def _strip_scheme(path: str) -> str:
    return _SCHEME_PATTERN.sub("", path)


def _next_page(entries: Iterator[DirectoryEntry]) -> list[DirectoryEntry] | None:
    try:
        return list(islice(entries, PAGE_NAMES))
    except OSError:
        return None


def _collect_failures(
    action: Callable[[str], object], paths: list[str]
) -> dict[str, str]:
    """Run `action` on each path and return the error message for each path that fails."""

    def try_action(path: str) -> str | None:
        try:
            action(path)
        except FileNotFoundError:
            return FILE_NOT_FOUND_MESSAGE
        except OSError as error:
            return format_error(error)
        return None

    return {
        path: message
        for path, message in zip(paths, _map_in_threads(try_action, paths))
        if message
    }


def _map_in_threads(func: Callable, items: Iterable) -> list:
    """Apply an I/O-bound function to each item using a thread pool."""
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        return list(pool.map(func, items))


def _iter_chunks(items: Iterator, size: int) -> Iterator[list]:
    """Yield lists of up to `size` items. Empty input yields one empty list."""
    yield list(islice(items, size))
    while chunk := list(islice(items, size)):
        yield chunk
