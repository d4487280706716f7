"""Path and folder operations on any file system that Spark supports. This module never reads file contents."""

import re
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")


class ListingEntry(NamedTuple):
    """A file or folder in a listing."""

    name: str
    is_folder: bool
    size: int

    @property
    def is_hidden(self) -> bool:
        """Whether Spark's readers ignore this entry."""
        return self.name.startswith(_HIDDEN_PREFIXES)


def join(root: str, *segments: str) -> str:
    """Join ``segments`` onto the path or URI ``root``."""
    return "/".join([str(root).rstrip("/"), *segments])


def base_name(path: str) -> str:
    """Return the last segment of a path."""
    return path.rstrip("/").rpartition("/")[2]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, so that the catalog doesn't resolve it against its own root."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to the URI that a file scan reports in ``_metadata.file_path``."""
    return _get_fs_and_path(spark, qualify_path(spark, path))[1].toUri().toString()


def parent(spark: SparkSession, path: str) -> str:
    """Return the parent folder of ``path``."""
    return _get_fs_and_path(spark, qualify_path(spark, path))[1].getParent().toString()


def entries(spark: SparkSession, root: str) -> list[ListingEntry]:
    """List the files and folders directly under ``root``, sorted by name."""
    fs, hadoop_path = _get_fs_and_path(spark, root)
    statuses = fs.listStatus(hadoop_path)
    return sorted(
        ListingEntry(entry.getPath().getName(), entry.isDirectory(), entry.getLen())
        for entry in statuses
    )


def list_folders(spark: SparkSession, root: str) -> list[str]:
    """Return the sorted names of the non-hidden folders directly under ``root``."""
    return [
        entry.name
        for entry in entries(spark, root)
        if entry.is_folder and not entry.is_hidden
    ]


def list_files(spark: SparkSession, roots: str | Sequence[str]) -> list[str]:
    """Recursively list the data files under ``roots``, sorted by path, using Spark's parallel file listing."""
    paths = [
        escape_glob(root) for root in ([roots] if isinstance(roots, str) else roots)
    ]
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return sorted(unquote(file) for file in files_df.inputFiles())


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot make the folder {path}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. An existing target is never overwritten."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


class TemporaryFolder:
    """A new folder that is deleted when the application exits. It is the only kind of path the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, name: str):
        self.path = qualify_path(spark, join(parent, name))
        if exists(spark, self.path):
            raise FileExistsError(self.path)
        make_folder(spark, self.path)
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
