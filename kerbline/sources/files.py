"""File utilities built on the Hadoop FileSystem API, supporting any path Spark can use."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop file system. File names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the encoded, fully qualified URI, for libraries that lack the Hadoop config."""
        return self._fs.makeQualified(self._at("")).toUri().toASCIIString()

    def make(self) -> None:
        self._fs.mkdirs(self._at(""))

    def has(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def is_mounted(self) -> bool:
        """Return whether the directory is on a locally mounted file system (`file` scheme)."""
        return self._fs.getUri().getScheme() == "file"

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._fs.isFile(self._at(""))

    def names(self, subdir: str = "") -> list[str]:
        """List non-hidden entries in sorted order. A missing directory gives an empty list."""
        return sorted(self._visible(subdir))

    def any_name(self, subdir: str = "") -> str | None:
        """Return one non-hidden entry without fetching the rest, or None if there are none."""
        return next(self._visible(subdir), None)

    def _visible(self, subdir: str) -> Iterator[str]:
        if self.has(subdir):
            for status in self._fs.listStatus(self._at(subdir)):
                name = status.getPath().getName()
                if not name.startswith(("_", ".")):
                    yield name

    def extent(self, subdir: str) -> list[int]:
        """Return the file count and total size in bytes under a subdirectory."""
        summary = self._fs.getContentSummary(self._at(subdir))
        return [summary.getFileCount(), summary.getLength()]

    def note(self, name: str, default: Any = None) -> Any:
        """Read a JSON file, or return `default` if it does not exist."""
        return self.read_json(name) if self.has(name) else default

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, document: Any) -> None:
        self.write_bytes(name, json.dumps(document).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file atomically by writing a temporary file and renaming it."""
        # Use the raw file system for local paths: a rename is only atomic without a checksum file.
        file_system = self._fs.getRawFileSystem() if self.is_mounted() else self._fs
        temp_path = self._at(f".{uuid.uuid4().hex}.tmp")
        stream = file_system.create(temp_path)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.has(name) and not self.is_mounted():
            self._rename_over(temp_path, self._at(name))
        elif not file_system.rename(temp_path, self._at(name)):
            raise OSError(f"could not write {self.path}/{name}")

    def _rename_over(self, source, target) -> None:
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        options = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        context.rename(source, target, options)

    def set_modified(self, name: str, epoch_seconds: int) -> bool:
        """Set a file's modification time and return whether the file system applied it."""
        self._fs.setTimes(self._at(name), epoch_seconds * 1000, -1)
        return (
            self._fs.getFileStatus(self._at(name)).getModificationTime()
            == epoch_seconds * 1000
        )

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[Folder]:
        """Yield a temporary subdirectory that is deleted on exit, unless the block raises."""
        temp_dir = self._new_subfolder(prefix)
        yield temp_dir
        self._fs.delete(temp_dir._at(""), True)

    def until_exit(self, prefix: str) -> Folder:
        """Create a temporary subdirectory that is deleted when the application exits."""
        temp_dir = self._new_subfolder(prefix)
        self._fs.deleteOnExit(temp_dir._at(""))
        return temp_dir

    def _new_subfolder(self, prefix: str) -> Folder:
        subdir = self / f"{prefix}-{uuid.uuid4().hex}"
        subdir.make()
        return subdir
