"""File operations not covered by the DataFrame API, for any Hadoop file system accessible to the session."""

import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

LISTING_PAGE_SIZE = 10_000
# Matches the string form of a Hadoop FileStatus, for either a folder or a file.
_FILE_STATUS_PATTERN = re.compile(
    r"\{path=(.*); isDirectory=(?:true|false; length=(\d+))", re.DOTALL
)


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    system, hadoop_path = _locate(spark, path)
    return system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    system, hadoop_path = _locate(spark, path)
    return system.makeQualified(hadoop_path).toString()


def list_entries(spark: SparkSession, folder: str) -> Iterator[tuple[str, int | None]]:
    """Yield the name and size of each entry in a folder. The size is ``None`` for subfolders.

    Statuses are fetched in pages because one JVM call per entry would be too slow.
    """
    system, hadoop_path = _locate(spark, folder)
    statuses = getattr(spark._jvm, "scala.Predef").genericWrapArray(
        system.listStatus(hadoop_path)
    )
    for start in range(0, statuses.length(), LISTING_PAGE_SIZE):
        for status in (
            statuses.slice(start, start + LISTING_PAGE_SIZE).mkString("\0").split("\0")
        ):
            path, size = _FILE_STATUS_PATTERN.search(status).groups()
            yield posixpath.basename(path), size and int(size)


def read_head(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read up to ``num_bytes`` bytes from the start of a file."""
    system, hadoop_path = _locate(spark, path)
    stream = system.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(num_bytes))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    return read_head(spark, path, 2**31 - 1).decode()


@contextmanager
def _staged_file(system, target, text: str) -> Iterator:
    """Write ``text`` to a temporary file next to ``target`` and yield its path. Delete it on exit unless renamed."""
    temp_path = target.suffix(f".{uuid.uuid4().hex}.tmp")
    try:
        stream = system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        yield temp_path
    finally:
        system.delete(temp_path, False)


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a small text file. Return False without making changes if ``path`` already exists."""
    system, target = _locate(spark, path)
    with _staged_file(system, target, text) as temp_path:
        return _rename_if_absent(system, temp_path, target)


def update_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically overwrite a small text file, so readers see either the old or the new content."""
    system, target = _locate(spark, path)
    rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    rename_options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    rename_options[0] = rename_enum.OVERWRITE
    file_context_class = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
    with _staged_file(system, system.makeQualified(target), text) as temp_path:
        file_context = file_context_class.getFileContext(
            system.getUri(), spark._jsc.hadoopConfiguration()
        )
        file_context.rename(temp_path, system.makeQualified(target), rename_options)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a folder, raising ``OSError`` if ``new_path`` already exists or the rename fails."""
    (system, source), (_, target) = _locate(spark, path), _locate(spark, new_path)
    if system.exists(target) or not system.rename(source, target):
        raise OSError(f"cannot rename {path} to {new_path}")


def _rename_if_absent(system, source, target) -> bool:
    if system.getUri().getScheme() == "file":
        # A local rename overwrites an existing target, whereas a hard link fails. Not every mount supports links.
        try:
            os.link(source.toUri().getPath(), target.toUri().getPath())
            return True
        except OSError:
            pass
    return not system.exists(target) and system.rename(source, target)


class ManagedFolder:
    """A uniquely named folder created under ``parent``. These are the only folders the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._system, self._location = _locate(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        self._system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Mark the folder for deletion when the Spark application exits."""
        self._system.deleteOnExit(self._location)
