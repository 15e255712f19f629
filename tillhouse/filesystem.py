"""File operations missing from the DataFrame API, for any Hadoop-compatible storage."""

import re
import uuid
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Make ``path`` absolute and add a scheme, so that it resolves identically on every node."""
    fs, hadoop_path = resolve_hadoop_path(spark, str(path))
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def escape_glob(path: str) -> str:
    """Escape glob characters in a literal path, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def _glob_status(
    spark: SparkSession, base_dir: str, pattern: str
) -> Sequence[JavaObject]:
    fs, hadoop_path = resolve_hadoop_path(spark, f"{escape_glob(base_dir)}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def find_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the sorted paths matching ``pattern``, relative to the fully qualified ``base_dir``."""
    return [
        match.getPath().toString().removeprefix(f"{base_dir}/")
        for match in _glob_status(spark, base_dir, pattern)
    ]


def read_last_file(spark: SparkSession, base_dir: str, pattern: str) -> str | None:
    """Read the last matching file in sort order as text, or return None if none match. For small files only."""
    matches = _glob_status(spark, base_dir, pattern)
    if not matches:
        return None
    fs, hadoop_path = resolve_hadoop_path(spark, matches[-1].getPath().toString())
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_if_absent(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file atomically by renaming a temporary file. Return False if ``path`` already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        return False
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.tmp")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    return fs.rename(temp_path, hadoop_path)
