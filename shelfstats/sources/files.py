"""File helpers for any Hadoop-compatible file system: local, HDFS or an object store."""

import posixpath
import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """Metadata for a file or directory; ``modified`` is in epoch milliseconds."""

    path: str
    is_folder: bool
    size: int
    modified: int


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, excluding those that Spark treats as hidden."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def entries(spark: SparkSession, folder: str) -> list[FileEntry]:
    """Like :func:`list_visible_names`, but return absolute paths and metadata. The directory must exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"There is no folder {folder}")
    all_entries = (
        FileEntry(
            status.getPath().toString(),
            status.isDirectory(),
            status.getLen(),
            status.getModificationTime(),
        )
        for status in fs.listStatus(hadoop_path)
    )
    return sorted(
        entry
        for entry in all_entries
        if not posixpath.basename(entry.path).startswith(("_", "."))
    )


def has_subfolders(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory has subdirectories, including hidden ones."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getDirectoryCount() > 1


def make_staging_path(path: str) -> str:
    """Return a unique hidden sibling of ``path`` to write to before calling :func:`publish_staged`."""
    return posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")


def publish_staged(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the staged file or directory ``draft`` to ``path``, which must not already exist."""
    fs, target_path = _get_filesystem_and_path(spark, path)
    if fs.exists(target_path) or not fs.rename(
        _get_filesystem_and_path(spark, draft)[1], target_path
    ):
        raise FileExistsError(f"{path} already exists")


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file."""
    create_file_atomically(spark, path, text.encode())


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file via a staging path, so readers never see a partial write."""
    staging_path = make_staging_path(path)
    fs, hadoop_path = _get_filesystem_and_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    publish_staged(spark, staging_path, path)
