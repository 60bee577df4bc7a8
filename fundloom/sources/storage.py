"""Helpers for folder listings and small marker files, using the Hadoop FileSystem that Spark resolves for a path."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import SparkSession


def join_path(folder: str, name: str) -> str:
    """Join `folder` and `name` into a path."""
    return f"{str(folder).rstrip('/')}/{name}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters such as `[` and `*` so that Spark readers treat `path` literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def percent_decode_expr(expr: str) -> str:
    """Build a SQL expression that percent-decodes `expr`, leaving it unchanged if the encoding is invalid."""
    return f"coalesce(try_url_decode(replace({expr}, '+', '%2B')), {expr})"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return the size in bytes of a file, given its URI from `DataFrame.inputFiles`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def get_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def get_arrow_uri(spark: SparkSession, path: str) -> str:
    """Return a PyArrow-compatible URI for `path`."""
    return re.sub(r"^s3[an]:", "s3:", get_uri(spark, path))


def read_first_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read the first `num_bytes` of a file, or of an arbitrary non-empty file under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    files = fs.listFiles(hadoop_path, True)
    while files.hasNext():
        if (status := files.next()).getLen():
            stream = fs.open(status.getPath())
            try:
                return bytes(stream.readNBytes(num_bytes))
            finally:
                stream.close()
    return b""


def delete_on_exit(spark: SparkSession, work_folder: str) -> None:
    """Mark a temporary folder created by this run for deletion when the application exits."""
    fs, hadoop_path = _resolve_hadoop_path(spark, work_folder)
    fs.deleteOnExit(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or overwrite a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()
