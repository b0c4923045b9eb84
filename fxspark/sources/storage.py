"""Hadoop FileSystem helpers that work with any location Spark can read."""

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return `location` as a fully qualified URI that resolves identically on every node."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def to_uri(spark: SparkSession, location: str) -> str:
    """Like `qualify_path`, but percent-encode special characters for non-Hadoop clients."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def sibling_path(location: str, suffix: str) -> str:
    """Return the sibling path `<table>_<suffix>`, used for a table's auxiliary files."""
    return f"{location.rstrip('/')}_{suffix}"


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_directory(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is a directory."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isDirectory(path)


def size(spark: SparkSession, location: str) -> int:
    """Return the total size of a file or directory in bytes, or 0 if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return (
        file_system.getContentSummary(path).getLength()
        if file_system.exists(path)
        else 0
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def make_directory(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create or overwrite a small UTF-8 text file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def remove_directory(spark: SparkSession, location: str) -> None:
    """Recursively delete a directory. Intended only for directories created by the current run."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.delete(path, True)
