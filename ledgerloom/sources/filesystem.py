"""Single-file operations on any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

# PySpark converts some JVM exceptions to its own classes; the rest surface as Py4JJavaError.
JVM_ERRORS = (Py4JJavaError, PySparkException)

# Extracts name, size and modification time from `FileStatus.toString()` on most file systems.
_FILE_STATUS_PATTERN = re.compile(
    r"(?s)path=.*/([^/]*); isDirectory=(?:true|false; length=(\d+)).*?; modification_time=(\d+)"
)


class DirectoryEntry(NamedTuple):
    """A file or subdirectory. `size` is None for directories; `modified` is epoch milliseconds."""

    name: str
    size: int | None
    modified: int


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def format_error(error: Exception) -> str:
    """Return the first line of an error message, without the JVM stack trace."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.partition("\n")[0]


class FileSystem:
    """Wrapper for the Hadoop file system of `base_path`, using the session's configuration."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(str(base_path)).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, as Spark reports it."""
        return self._hadoop.makeQualified(self._path(str(path))).toString()

    def uri(self, path: str) -> str:
        """Convert a qualified path to the URI format of a scan's `_metadata.file_path`."""
        return self._path(self._path(path).toString()).toUri().toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._hadoop.isDirectory(self._path(path))

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def entry(self, path: str) -> DirectoryEntry:
        """Return the directory entry for a path. Raises FileNotFoundError if it is missing."""
        if not self.exists(path):
            raise FileNotFoundError(f"no such file: {path}")
        return _entry(self._hadoop.getFileStatus(self._path(path)))

    def entries(self, folder: str) -> Iterator[DirectoryEntry]:
        """Yield a folder's entries using a paginated listing. Raises OSError on failure."""
        try:
            statuses = self._hadoop.listStatusIterator(self._path(folder))
            while statuses.hasNext():
                yield _entry(statuses.next())
        except JVM_ERRORS as error:
            raise OSError(f"{folder} can't be listed: {format_error(error)}") from None

    def check_readable(self, path: str) -> None:
        """Raise FileNotFoundError if the file is missing, or PermissionError if unreadable."""
        with self._opened(path) as stream:
            stream.read()

    def read_head(self, path: str, length: int) -> bytes:
        """Read the first `length` bytes of a file. Raises the same errors as `check_readable`."""
        with self._opened(path) as stream:
            return bytes(stream.readNBytes(length))

    def copy_into(self, path: str, folder: str) -> str:
        """Copy a file to a unique name in a folder on any file system, and return the new path."""
        target = self._path(f"{folder}/{uuid.uuid4().hex}")
        target_fs = target.getFileSystem(self._hadoop.getConf())
        with closing(target_fs.create(target, False)) as out_stream, self._opened(
            path
        ) as in_stream:
            in_stream.transferTo(out_stream)
        return target_fs.makeQualified(target).toString()

    def move(self, source: str, target: str) -> None:
        """Rename a file without moving its checksum file, which a later edit would make stale."""
        self.make_folder(target.rpartition("/")[0])
        (raw_fs, source_path), (_, target_path) = self._unchecked(
            source
        ), self._unchecked(target)
        if self.exists(target) or not raw_fs.rename(source_path, target_path):
            raise FileExistsError(f"{target} exists already, or can't be made")

    def read_text(self, path: str) -> str:
        with closing(self._hadoop.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str, path: str) -> None:
        with closing(self._hadoop.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def publish_text(self, text: str, temp_path: str, path: str) -> None:
        """Write a file atomically by writing to `temp_path` and renaming it to `path`."""
        self.write_text(text, temp_path)
        if self.exists(path) or not self._hadoop.rename(
            self._path(temp_path), self._path(path)
        ):
            raise FileExistsError(f"another job has written {path} in the meantime")

    @contextmanager
    def _opened(self, path: str) -> Iterator[JavaObject]:
        try:
            # Hadoop can't build the checksum file's path when the file name contains a colon.
            has_colon = ":" in path.rpartition("/")[2]
            fs, hadoop_path = (
                self._unchecked(path) if has_colon else (self._hadoop, self._path(path))
            )
            with closing(fs.open(hadoop_path)) as stream:
                yield stream
        except JVM_ERRORS as error:
            if not self.exists(path):
                raise FileNotFoundError(f"no such file: {path}") from None
            raise PermissionError(
                f"{path} can't be read: {format_error(error)}"
            ) from None

    def _unchecked(self, path: str) -> tuple[JavaObject, JavaObject]:
        """Return the raw file system and resolved path, bypassing mount tables and checksums."""
        folder, _, name = path.rpartition("/")
        resolved_folder = self._hadoop.resolvePath(self._path(folder + "/"))
        fs = resolved_folder.getFileSystem(self._hadoop.getConf())
        if resolved_folder.toUri().getScheme() == "file":
            fs = fs.getRawFileSystem()
        return fs, self._path(f"{resolved_folder.toString().rstrip('/')}/{name}")


def _entry(status: JavaObject) -> DirectoryEntry:
    """Convert a `FileStatus` to a `DirectoryEntry`. Parsing its string saves four JVM calls."""
    if match := _FILE_STATUS_PATTERN.search(status.toString()):
        return DirectoryEntry(match[1], match[2] and int(match[2]), int(match[3]))
    size = None if status.isDirectory() else status.getLen()
    return DirectoryEntry(
        status.getPath().getName(), size, status.getModificationTime()
    )
