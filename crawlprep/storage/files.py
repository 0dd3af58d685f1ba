"""Hadoop file system helpers for operations that the DataFrame API does not provide."""

import json
import re
import string
import uuid
from typing import Any
from urllib.parse import quote

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    return "/".join([folder.rstrip("/"), *names])


def resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with a scheme and without ``..`` or a trailing slash."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def for_arrow(uri: str) -> str:
    """Convert a Hadoop URI to the format expected by the Arrow file systems used on executors."""
    return quote(re.sub(r"^s3[an]:", "s3:", uri), safe=string.punctuation)


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a URI for ``pyarrow.fs.FileSystem.from_uri``."""
    fs, hadoop_path = resolve_path(spark, path)
    return for_arrow(fs.makeQualified(hadoop_path).toUri().toString())


def is_within(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether ``path`` is ``folder`` or one of its descendants."""
    return join(qualify_path(spark, path), "").startswith(
        join(qualify_path(spark, folder), "")
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_disk_usage(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return a directory's recursive file count and size in bytes, from its content summary."""
    fs, hadoop_path = resolve_path(spark, folder)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = resolve_path(spark, source)
    if not fs.rename(source_path, resolve_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def move_to_new(spark: SparkSession, source: str, target: str) -> None:
    """Rename to a path that must not exist, as Hadoop would move into an existing directory."""
    fs, target_path = resolve_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"Could not move {source} to {target}, which exists")
    fs.mkdirs(target_path.getParent())
    move(spark, source, target)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths matching a glob without fetching each one from the JVM."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read an entire file into memory. Intended for small files only."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_record(spark: SparkSession, path: str, record: dict[str, Any]) -> None:
    """Write a record as one JSON line. A crash can leave it truncated; see :func:`read_record`."""
    write_bytes(spark, path, f"{json.dumps(record)}\n".encode())


def read_record(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a record written by :func:`write_record`; return None if it is missing or truncated."""
    content = read_bytes(spark, path) if exists(spark, path) else b""
    return json.loads(content) if content.endswith(b"\n") else None


def generate_unique_name(label: str) -> str:
    return f"{label}-{uuid.uuid4().hex[:16]}"
