"""Folder listing and marker file utilities for any file system that Spark supports."""

from __future__ import annotations

from itertools import permutations
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or folder accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """List entry names, excluding hidden files. A missing folder gives an empty list."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return [name for name in names if not name.startswith(".")]

    def numbered_folders(self, column: str) -> list[int]:
        """Return the partition values of the ``<column>=<number>`` subfolders, ascending."""
        entries = self._files.globStatus(self._path.suffix(f"/{column}=*")) or []
        return sorted(
            int(entry.getPath().getName().partition("=")[2]) for entry in entries
        )

    def make_folder(self, *, remove_at_exit: bool = False) -> None:
        """Create the folder. ``remove_at_exit`` applies only if it did not already exist."""
        if self.exists():
            return
        self._files.mkdirs(self._path)
        if remove_at_exit:
            self._files.deleteOnExit(self._path)

    def move_files_to(self, folder: str) -> None:
        """Move this folder's contents into ``folder``. A retry completes an interrupted move."""
        target = Location(self._spark, folder)
        for name in self.names():
            target.make_folder()
            src, dst = (
                location._path.suffix(f"/{name}") for location in (self, target)
            )
            if not self._files.rename(src, dst):
                raise OSError(f"could not move {name} to {folder}")

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_once(self, text: str = "") -> None:
        """Atomically create a small file unless it already exists."""
        if self.exists():
            return
        temp_path = self._path.getParent().suffix(f"/.{uuid4().hex}.draft")
        stream = self._files.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path):
            raise OSError(f"could not create {self.uri()}")


class FileHeadReader:
    """Reads the first bytes of files from ``DataFrame.inputFiles``, decompressing if needed."""

    def __init__(self, spark: SparkSession) -> None:
        self._settings = spark._jsc.hadoopConfiguration()
        self._uri = getattr(spark._jvm, "java.net.URI")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        streams = getattr(
            spark._jvm, "org.apache.spark.sql.execution.datasources.CodecStreams"
        )
        self._open = streams.createInputStream

    def read(self, uri: str, n_bytes: int) -> bytes:
        """Read up to ``n_bytes`` bytes from the start of a file."""
        stream = self._open(self._settings, self._path(self._uri(uri)))
        try:
            return bytes(stream.readNBytes(n_bytes))
        finally:
            stream.close()

    def scanned_name(self, uri: str) -> str:
        """Normalize a URI to the format used in ``_metadata.file_path``."""
        return self._path(self._path(self._uri(uri)).toString()).toUri().toString()


def require_disjoint_paths(spark: SparkSession, *paths: str | None) -> None:
    """Reject equal or nested paths, since writing to one would overwrite or pollute the other."""
    folders = [
        Location(spark, path).uri().rstrip("/") + "/"
        for path in paths
        if path is not None
    ]
    for outer, inner in permutations(folders, 2):
        if inner.startswith(outer):
            raise ValueError(f"{inner} and {outer} overlap; give each its own folder")
