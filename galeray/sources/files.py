"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from pathlib import Path

from pyspark.sql import SparkSession

COMMIT_MARKER = "_SUCCESS"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def to_local_path(spark: SparkSession, path: str) -> Path | None:
    """Convert `path` to a local path, or return None if it is not on the local file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return Path(uri.getPath()) if uri.getScheme() == "file" else None


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory's contents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def is_committed(spark: SparkSession, table_path: str) -> bool:
    """Return whether Spark finished writing the table, as indicated by its `_SUCCESS` marker."""
    return exists(spark, f"{table_path}/{COMMIT_MARKER}")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def list_committed_tables(spark: SparkSession, parent_dir: str) -> list[str]:
    """Return the paths of the committed tables directly under `parent_dir`."""
    return [
        marker.removesuffix(f"/{COMMIT_MARKER}")
        for marker in glob_paths(spark, f"{parent_dir}/*/{COMMIT_MARKER}")
    ]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a single UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as one written by `write_text`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def remove_scratch_folder(spark: SparkSession, scratch_dir: str) -> None:
    """Recursively delete a scratch directory created by this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
    fs.delete(hadoop_path, True)
