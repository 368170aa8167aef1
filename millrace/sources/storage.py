"""Path utilities for any file system accessible to the Spark session."""

import json
import posixpath
from collections.abc import Iterator
from typing import Any
from uuid import uuid4

from pyarrow import ArrowException
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import SparkSession

# Maps the Hadoop URI schemes that Arrow supports to their Arrow equivalents.
_ARROW_SCHEMES = {"file": "file", "hdfs": "hdfs", "gs": "gs", "s3": "s3", "s3a": "s3"}


class StoragePath:
    """A file or directory accessed through Hadoop. Intended for metadata, not table data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._text = path.rstrip("/")
        self._path = self._make_path(self._text)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "StoragePath":
        return self._on_same_file_system(f"{self._text}/{name}") if name else self

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def qualified(self) -> str:
        """Return the absolute path with its scheme, without percent-encoding."""
        return self._fs.makeQualified(self._path).toString()

    def arrow_path(self) -> str:
        """Return the path in Arrow format: no scheme, and prefixed with the bucket, if any."""
        uri = self._fs.makeQualified(self._path).toUri()
        bucket = "" if uri.getScheme() in ("file", "hdfs") else uri.getAuthority()
        return bucket + uri.getPath()

    def in_arrow(self) -> tuple[FileSystem, str] | None:
        """Return this directory's Arrow file system and path for use on executors.

        Returns None if Arrow cannot access the directory with its own credentials.
        """
        uri = self._fs.getUri()
        if not (scheme := _ARROW_SCHEMES.get(uri.getScheme())):
            return None
        try:
            storage, _ = FileSystem.from_uri(f"{scheme}://{uri.getAuthority() or ''}/")
            file_info = storage.get_file_info(self.arrow_path())
        except (OSError, ArrowException):
            return None
        return (
            (storage, file_info.path) if file_info.type == FileType.Directory else None
        )

    def file_count(self) -> int:
        """Count the files under this directory recursively."""
        return self._fs.getContentSummary(self._path).getFileCount()

    def walk(self) -> Iterator[tuple[str, int, int]]:
        """Recursively yield each file's relative path, size in bytes and mtime in milliseconds."""
        prefix_length = len(self.qualified()) + 1
        files = self._fs.listFiles(self._path, True)
        while files.hasNext():
            file = files.next()
            yield file.getPath().toString()[
                prefix_length:
            ], file.getLen(), file.getModificationTime()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def first_folder(self, pattern: str) -> str | None:
        """Return the name of the first subdirectory matching the glob ``pattern``, or None."""
        matches = self._fs.globStatus((self / pattern)._path) or ()
        return next(
            (entry.getPath().getName() for entry in matches if entry.isDirectory()),
            None,
        )

    def subfolders(self, depth: int) -> list[str]:
        """Return the relative paths ``depth`` levels down, or just the empty path for depth 0."""
        paths = [""]
        for _ in range(depth):
            paths = [
                posixpath.join(path, name)
                for path in paths
                for name in (self / path).names()
            ]
        return paths

    def make_folder(self) -> None:
        if not self._fs.mkdirs(self._path):
            raise OSError(f"cannot create {self}")

    def move_to(self, target: "StoragePath") -> None:
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def read_json(self) -> Any:
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        self.write_bytes(json.dumps(value).encode())

    def write_bytes(self, content: bytes) -> None:
        """Create the file atomically, so readers never see a partial write."""
        parent = self._text.rpartition("/")[0]
        temp_path = self._on_same_file_system(f"{parent}/.{uuid4().hex}.tmp")
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_path.move_to(self)

    def _on_same_file_system(self, path: str) -> "StoragePath":
        other = object.__new__(StoragePath)
        other._make_path, other._fs = self._make_path, self._fs
        other._text, other._path = path, self._make_path(path)
        return other


class ScratchFolder(StoragePath):
    """A unique temporary directory under ``parent``; the only path type that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/{uuid4().hex}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)


class VersionedJsonStore:
    """Stores numbered versions of a JSON document, such as a schema. Old versions stay readable."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = StoragePath(spark, folder)

    def latest(self) -> Any | None:
        versions = self._folder.names()
        return (self._folder / versions[-1]).read_json() if versions else None

    def save(self, document: Any) -> None:
        versions = self._folder.names()
        next_version = int(versions[-1].removesuffix(".json")) + 1 if versions else 0
        (self._folder / f"{next_version:08}.json").write_json(document)
