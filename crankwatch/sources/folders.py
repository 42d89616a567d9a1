"""Folder operations on any Hadoop-compatible file system."""

import copy
from collections.abc import Sequence
from contextlib import closing
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Exceptions raised when reading a file whose write is in progress or was interrupted.
_PARTIAL_WRITE_ERRORS = ("ChecksumException", "EOFException")


class HadoopFolder:
    """A thin Hadoop FileSystem wrapper for operations that the DataFrame API does not provide."""

    def __init__(self, spark: SparkSession, path: str):
        if not path or not str(path).strip():
            raise ValueError("a folder path is required")
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._new_location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._new_location(self.path)
        self._system = self._location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> Self:
        child = copy.copy(self)
        child.path = f"{self.path}/{name}".rstrip("/")
        child._location = self._new_location(child.path)
        return child

    @property
    def absolute_path(self) -> str:
        """The path within its file system, without scheme or host."""
        return self._system.makeQualified(self._location).toUri().getPath()

    @property
    def uri(self) -> str:
        """The fully qualified URI, including scheme and host."""
        return self._system.makeQualified(self._location).toUri().toASCIIString()

    def lies_within(self, other: Self) -> bool:
        """Return whether this folder is ``other`` or one of its descendants."""
        self_uri, other_uri = (
            f"{folder._system.makeQualified(folder._location)}/"
            for folder in (self, other)
        )
        return self_uri.startswith(other_uri)

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def require(self) -> Self:
        """Return this folder, or raise ``FileNotFoundError`` if it does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"no such file or folder: {self.path}")
        return self

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._location)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._system.getContentSummary(self._location).getLength()

    def partition_paths(self, levels: Sequence[str]) -> list[str]:
        """Return the relative partition paths matching ``levels``, each a column name or ``column=value``.

        Leaf directories are not opened, so no data files are listed.
        """
        paths = [""]
        for level in levels:
            children = (
                (path, name) for path in paths for name in (self / path).names()
            )
            paths = [
                f"{path}/{name}".lstrip("/")
                for path, name in children
                if level in (name, name.partition("=")[0])
            ]
        return paths

    def read_bytes(self) -> bytes | None:
        """Read a small file. Return ``None`` if it is missing, or empty bytes if a partial write is detected."""
        if not self.exists():
            return None
        try:
            with closing(self._system.open(self._location)) as stream:
                return bytes(stream.readAllBytes())
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() in _PARTIAL_WRITE_ERRORS:
                return b""
            raise

    def write_bytes(self, content: bytes) -> None:
        with closing(self._system.create(self._location, True)) as stream:
            stream.write(content)

    def make(self) -> None:
        self._system.mkdirs(self._location)

    def move_to(self, target: Self) -> None:
        """Move the folder to ``target``, which must not already exist."""
        self._system.mkdirs(target._location.getParent())
        if target.exists() or not self._system.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._location)


def relative_file_path(folder: HadoopFolder, uri_expr: str) -> str:
    """Build a SQL expression that converts a ``_metadata.file_path`` URI to a path relative to ``folder``."""
    path_expr = f"url_decode(replace(parse_url({uri_expr}, 'PATH'), '+', '%2B'))"
    return f"substring({path_expr}, {len(folder.absolute_path.rstrip('/')) + 2})"
