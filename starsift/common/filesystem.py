"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from contextlib import closing
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    filesystem, path = get_filesystem_and_path(spark, location)
    return filesystem.exists(path)


def find_last_path(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob pattern, or None if none match."""
    filesystem, path = get_filesystem_and_path(spark, pattern)
    statuses = filesystem.globStatus(path)
    return statuses[len(statuses) - 1].getPath().toString() if statuses else None


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return all paths matching a glob pattern, in lexicographic order."""
    filesystem, path = get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in filesystem.globStatus(path) or ()]


def size(spark: SparkSession, location: str) -> int:
    """Return the size of a directory in bytes, including subdirectories."""
    filesystem, path = get_filesystem_and_path(spark, location)
    return filesystem.getContentSummary(path).getLength()


def read_text(spark: SparkSession, location: str) -> str:
    """Read the contents of a small UTF-8 file."""
    filesystem, path = get_filesystem_and_path(spark, location)
    if not filesystem.isFile(path):
        raise FileNotFoundError(f"no file {location}")
    with closing(filesystem.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
    filesystem, path = get_filesystem_and_path(spark, location)
    temp_path = path.suffix(f".{uuid4().hex}.draft")
    with closing(filesystem.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if filesystem.exists(path) or not filesystem.rename(temp_path, path):
        raise FileExistsError(location)


def make_dirs(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    filesystem, path = get_filesystem_and_path(spark, location)
    filesystem.mkdirs(path)


def remove(spark: SparkSession, location: str) -> None:
    """Recursively delete a path. Use only on paths that the library created during this run."""
    filesystem, path = get_filesystem_and_path(spark, location)
    filesystem.delete(path, True)


def get_filesystem_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
