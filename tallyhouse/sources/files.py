"""File utilities for any Hadoop-compatible file system that Spark is configured to use."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

# Directories this process reserved for table writes. Only these are eligible for later cleanup.
_own_folders: set[str] = set()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves identically in any session."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_max_file_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of the last sorted glob match, without fetching the rest from the JVM."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    sorted_statuses = fs.globStatus(hadoop_path)
    return sorted_statuses[-1].getPath().getName() if sorted_statuses else None


def is_empty(spark: SparkSession, path: str) -> bool:
    """Return whether the file is zero bytes long."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen() == 0


def reserve_folder(prefix: str) -> str:
    """Register ``prefix`` plus a random suffix as owned by this process, and return the suffix."""
    suffix = uuid4().hex
    _own_folders.add(prefix + suffix)
    return suffix


def remove_if_owned(spark: SparkSession, folder: str) -> bool:
    """Delete ``folder`` only if this process reserved it or its immediate parent."""
    if _own_folders.isdisjoint([folder, folder.rpartition("/")[0]]) or folder.endswith(
        "/.."
    ):
        return False
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.delete(hadoop_path, True)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Yield a unique directory under ``parent``, deleting only that directory on exit."""
    folder = f"{parent}/{label}-{uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def make_session_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a unique directory under ``parent`` that is deleted when the application exits."""
    folder = f"{parent}/{label}-{uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Fails if ``target`` already exists."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a UTF-8 text file using :func:`create`."""
    create(spark, path, text.encode())


def create(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically. Fails if it already exists."""
    move(spark, _write_temp_file(spark, path, content), path)


def _write_temp_file(spark: SparkSession, path: str, content: bytes) -> str:
    temp_path = f"{path}.{uuid4().hex}.draft"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    return temp_path
