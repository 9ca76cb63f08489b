"""Small-file utilities built on the Hadoop FileSystem API, so they support any path Spark can write to."""

import re
from collections.abc import Sequence
from itertools import islice
from typing import Any

from pyspark.sql import SparkSession

from formbook.errors import InputError

# By default, a file stream ignores files more than a week older than the newest file it has seen.
FILE_STREAM_OPTIONS = {"maxFileAge": "36500d"}


def join_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}"


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def folder_contains(spark: SparkSession, path: str, name: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path) and exists(spark, join_path(path, name))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute path that includes its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise `InputError` unless `path` exists."""
    if not exists(spark, path):
        raise InputError(f"{description} not found at {path}")


def total_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under `folder`, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def find_paths_recursive(
    spark: SparkSession, folder: str, name_pattern: str, limit: int
) -> list[str]:
    """Recursively find up to `limit` paths under `folder` whose basename matches a glob pattern."""
    file_system, paths = _resolve_hadoop_path(spark, folder)[0], []
    parent_glob = re.sub(r"[][{}*?\\]", r"\\\g<0>", str(folder))
    while len(paths) < limit and file_system.globStatus(
        _resolve_hadoop_path(spark, join_path(parent_glob, "*"))[1]
    ):
        matches = file_system.globStatus(
            _resolve_hadoop_path(spark, join_path(parent_glob, name_pattern))[1]
        )
        paths += [
            status.getPath().toString()
            for status in islice(matches, limit - len(paths))
        ]
        parent_glob = join_path(parent_glob, "*")
    return paths


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a metadata-only fingerprint that changes when a file under `paths` is added, removed or rewritten."""
    for path in paths:
        require_path(spark, path, "input")
    files_df = spark.read.load(
        [str(path) for path in paths], "binaryFile", recursiveFileLookup=True
    )
    n_files, n_bytes, digest = files_df.selectExpr(
        "count(*)",
        "sum(length)",
        "hex(bit_xor(xxhash64(path, length, modificationTime)))",
    ).first()
    return f"{', '.join(qualify_path(spark, path) for path in paths)}: {n_files} files, {n_bytes or 0} bytes, {digest}"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
