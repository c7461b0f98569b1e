"""Distributed file listing, reading and writing using Arrow file systems on the executors.

File names and contents never pass through the driver, any file name the store allows is supported,
and errors are isolated to the file that caused them.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path
from typing import Self
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.scaling.staging import (
    materialize,
    hide_size_estimate,
    scratch_folder,
    register_module_by_value,
)
from ledgerloom.sources.filesystem import FileSystem
from ledgerloom.sources.folders import (
    CONTENTS_SCHEMA,
    FILE_NOT_FOUND_MESSAGE,
    FILE_HEAD_SCHEMA,
    LISTING_SCHEMA,
    MAX_FILE_BYTES,
    FILE_TOO_LARGE_MESSAGE,
    LIST_FAILED_MESSAGE,
    WRITE_ERROR_SCHEMA,
)

register_module_by_value(__name__)

# Maps Hadoop URI schemes to their Arrow equivalents, for the stores that Arrow supports.
SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}

# Maximum number of folders a task lists per starting folder. The rest wait for the next round.
FOLDERS_PER_VISIT = 64

_BYTES_PER_TASK = 64 * 2**20
_OPEN_COST_BYTES = 64 * 2**10
_BATCH_BYTES, _BATCH_ROWS = 8 * 2**20, 10_000

_WALK_SCHEMA = LISTING_SCHEMA.append(pa.field("is_waiting", pa.bool_()))

# Raised by Python and Arrow when a file can't be opened or its name can't be encoded.
_IO_ERRORS = (OSError, ValueError, pa.ArrowException)


class _StorageClient:
    """Per-task client for accessing files under a root URI."""

    def __init__(self, uri: str) -> None:
        self.store, root = fs.FileSystem.from_uri(uri)
        self.root = root.rstrip("/") + "/"
        self.is_local = self.store.type_name == "local"

    def exists(self, path: str) -> bool:
        return self.store.get_file_info(self.root + path).type != fs.FileType.NotFound

    def entries(self, folder: str) -> Iterator[tuple[str, int | None, int | None]]:
        """Yield each entry's name, size (None for a subfolder) and modification time in ms."""
        if self.is_local:
            yield from _iter_local_entries(self.root + folder)
            return
        for info in self.store.get_file_info(
            fs.FileSelector((self.root + folder).rstrip("/"))
        ):
            yield info.base_name, info.size, info.mtime_ns and info.mtime_ns // 10**6

    def read(self, path: str) -> bytes:
        if self.is_local:
            return _read_with_checksum(_to_local_path(self.root + path))
        with self.store.open_input_file(self.root + path) as stream:
            return stream.read()

    def read_head(self, path: str, length: int) -> bytes:
        full_path = self.root + path
        handle = (
            _to_local_path(full_path).open("rb")
            if self.is_local
            else self.store.open_input_file(full_path)
        )
        with handle as stream:
            return stream.read(length)

    def write(self, path: str, data: bytes, drafts: str) -> None:
        """Write atomically. Object stores do so natively; local and HDFS files need a rename."""
        supports_rename = self.store.type_name in ("local", "hdfs")
        write_path = self.root + (
            f"{drafts}/{uuid.uuid4().hex}" if supports_rename else path
        )
        with self.store.open_output_stream(write_path, compression=None) as stream:
            stream.write(data)
        if supports_rename:
            self.store.create_dir((self.root + path).rpartition("/")[0])
            self.store.move(write_path, self.root + path)


class ArrowFolder:
    """A `Folder` implementation for stores that Python workers can access directly."""

    def __init__(self, spark: SparkSession, root: str, uri: str) -> None:
        self.spark = spark
        self.root = root
        self._uri = uri

    @classmethod
    def if_reachable(cls, spark: SparkSession, root: str) -> Self | None:
        """Return the folder at a qualified path, or None if tasks can't access it through Arrow.

        Arrow clients take their credentials from the environment rather than the Spark config, so
        a remote folder is probed first: a task checks that it can see an entry listed by Spark.
        """
        scheme, host, path = re.fullmatch(
            r"(?s)([^:]+):(?://([^/]*))?(.*)", root
        ).groups("")
        if scheme not in SCHEMES:
            return None
        folder = cls(spark, root, f"{SCHEMES[scheme]}://{host}{quote(path)}")
        return folder if scheme == "file" or folder._is_seen_by_tasks() else None

    def walk(self, condition: Column, recursive: bool) -> DataFrame:
        pending = self.spark.sql("SELECT '' AS file_path")
        count = 1
        files = None
        while count:
            entries = self._in_tasks(
                self._dealt(pending, count),
                partial(_walk_folder, recursive),
                _WALK_SCHEMA,
            )
            entries = materialize(entries.where(condition))
            new_files = entries.where("NOT is_waiting").drop("is_waiting")
            files = new_files if files is None else files.union(new_files)
            pending = entries.where("is_waiting").select("file_path")
            count = pending.count() if recursive else 0
        return files

    def read(
        self, listing: DataFrame, compute: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        count, size = listing.selectExpr(
            "count(*)", "zeroifnull(sum(size_bytes))"
        ).first()
        partitioned = self._dealt(
            listing.select("file_path", "size_bytes"), count, size
        )
        return compute(self._in_tasks(partitioned, _read_file, CONTENTS_SCHEMA))

    def read_heads(
        self, listing: DataFrame, length: int, compute: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        partitioned = self._dealt(
            listing.select("file_path", "size_bytes"), listing.count()
        )
        return compute(
            self._in_tasks(
                partitioned, partial(_read_file_head, length), FILE_HEAD_SCHEMA
            )
        )

    def save(self, files: DataFrame) -> DataFrame:
        with scratch_folder(self.spark, under=self.root.rstrip("/")) as temp_dir:
            FileSystem(self.spark, temp_dir).make_folder(temp_dir)
            write_file = partial(_write_if_absent, temp_dir.rpartition("/")[2])
            contents = files.select("file_path", "file_bytes")
            return materialize(self._in_tasks(contents, write_file, WRITE_ERROR_SCHEMA))

    def _dealt(self, paths: DataFrame, count: int, size: int = 0) -> DataFrame:
        """Repartition `count` paths across all cores, using more partitions for large inputs."""
        cores = self.spark.sparkContext.defaultParallelism
        num_tasks = max(cores, (size + count * _OPEN_COST_BYTES) // _BYTES_PER_TASK)
        return hide_size_estimate(paths).repartition(
            max(min(num_tasks, count), 1), "file_path"
        )

    def _in_tasks(
        self, df: DataFrame, action: Callable, schema: pa.Schema
    ) -> DataFrame:
        """Flat-map `action` over `df`, passing it a storage client and each row's values."""
        map_batches = partial(_apply_to_batches, self._uri, action, schema)
        return df.mapInArrow(map_batches, from_arrow_schema(schema))

    def _is_seen_by_tasks(self) -> bool:
        try:
            names = (
                entry.name
                for entry in FileSystem(self.spark, self.root).entries(self.root)
            )
            probe = partial(_yield_if_exists, self._uri, next(names, ""))
        except OSError:
            return False
        return (
            not self.spark.range(1, numPartitions=1)
            .mapInArrow(probe, "id long")
            .isEmpty()
        )


def _yield_if_exists(
    uri: str, name: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the input batches if `name` exists under `uri`, otherwise nothing."""
    try:
        exists = _StorageClient(uri).exists(name)
    except _IO_ERRORS:
        exists = False
    return (batch for batch in batches if exists)


def _apply_to_batches(
    uri: str, action: Callable, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    client = _StorageClient(uri)
    rows = []
    buffered_bytes = 0
    for input_row in (row for batch in batches for row in zip(*batch.columns)):
        for row in action(client, *(value.as_py() for value in input_row)):
            rows.append(row)
            buffered_bytes += sum(
                len(value) for value in row if isinstance(value, bytes)
            )
            if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.record_batch(list(zip(*rows)), schema=schema)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=schema)


def _walk_folder(recursive: bool, client: _StorageClient, top: str) -> Iterator[tuple]:
    """Walk `top` breadth-first, yielding its files and any subfolders deferred to other tasks."""
    queue = deque([top])
    remaining = FOLDERS_PER_VISIT - 1
    while queue:
        folder = queue.popleft()
        try:
            for name, size, modified in client.entries(folder):
                if size is not None:
                    yield folder + name, size, modified, False
                elif recursive and (remaining := remaining - 1) >= 0:
                    queue.append(f"{folder}{name}/")
                elif recursive:
                    yield f"{folder}{name}/", None, None, True
        except _IO_ERRORS:
            yield folder, None, None, False


def _read_file(client: _StorageClient, path: str, size: int | None) -> Iterator[tuple]:
    if size is None or size > MAX_FILE_BYTES:
        yield path, None, (
            LIST_FAILED_MESSAGE if size is None else FILE_TOO_LARGE_MESSAGE
        )
        return
    try:
        yield path, client.read(path), None
    except FileNotFoundError:
        yield path, None, FILE_NOT_FOUND_MESSAGE
    except _IO_ERRORS as error:
        yield path, None, f"{type(error).__name__}: {error}"


def _read_file_head(
    length: int, client: _StorageClient, path: str, size: int | None
) -> Iterator[tuple]:
    try:
        yield path, size, client.read_head(path, length)
    except _IO_ERRORS:
        yield path, size, None


def _write_if_absent(
    drafts: str, client: _StorageClient, path: str, data: bytes
) -> Iterator[tuple]:
    try:
        if not client.exists(path):
            client.write(path, data, drafts)
    except _IO_ERRORS as error:
        yield path, f"{type(error).__name__}: {error}"


def _to_local_path(path: str) -> Path:
    """Convert a listed path to a local path, unescaping any non-UTF-8 bytes in it."""
    encoded = path.encode()
    raw = re.sub(
        rb"\\x([89a-f][0-9a-f])", lambda match: bytes([int(match[1], 16)]), encoded
    )
    return Path(
        os.fsdecode(encoded if raw == encoded or os.path.lexists(encoded) else raw)
    )


def _iter_local_entries(folder: str) -> Iterator[tuple[str, int | None, int | None]]:
    """Stream a local folder's entries, since Arrow would load the entire listing into memory."""
    with os.scandir(bytes(_to_local_path(folder))) as entries:
        for entry in entries:
            name = entry.name.decode(errors="backslashreplace")
            if name.startswith(".") and name.endswith(".crc"):
                continue
            try:
                status = entry.stat()
            except OSError:
                # List broken symlinks too, so the error is reported when they are opened.
                yield name, 0, None
                continue
            if entry.is_dir() or entry.is_file():
                yield name, (
                    None if entry.is_dir() else status.st_size
                ), status.st_mtime_ns // 10**6


def _read_with_checksum(path: Path) -> bytes:
    """Read a file and verify it against its Hadoop `.crc` sidecar, if any, as Spark does."""
    data = path.read_bytes()
    try:
        crc_data = path.with_name(f".{path.name}.crc").read_bytes()
    except OSError:
        return data
    if crc_data.startswith(b"crc\0") and (chunk_size := int.from_bytes(crc_data[4:8])):
        checksums = (
            zlib.crc32(data[i : i + chunk_size]).to_bytes(4)
            for i in range(0, len(data), chunk_size)
        )
        if not crc_data.startswith(b"".join(checksums), 8):
            raise OSError("the file fails its checksums")
    return data
