"""File utilities built on the Hadoop FileSystem API, so that they work on any file system Spark can read."""

import json
from collections.abc import Iterator
from datetime import UTC, datetime
from posixpath import basename
from typing import Any, NamedTuple
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")


class DataFile(NamedTuple):
    path: str
    size: int
    modified: int


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def is_same_path(spark: SparkSession, first: str, second: str) -> bool:
    first_qualified, second_qualified = (
        fs.makeQualified(path)
        for fs, path in (
            _resolve_hadoop_path(spark, first),
            _resolve_hadoop_path(spark, second),
        )
    )
    return first_qualified.equals(second_qualified)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding hidden and marker files, or an empty list if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def has_partitions(spark: SparkSession, folder: str) -> bool:
    """Return whether a partitioned table has any partition directories, i.e. whether rows have been written."""
    return glob_exists(spark, f"{folder}/*=*")


def iter_data_files(spark: SparkSession, path: str) -> Iterator[DataFile]:
    """Lazily yield the non-hidden files at or under a path, recursing into subfolders."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        entry_path = status.getPath().toString()
        if basename(entry_path).startswith(_HIDDEN_PREFIXES):
            continue
        if status.isDirectory():
            yield from iter_data_files(spark, entry_path)
        else:
            yield DataFile(entry_path, status.getLen(), status.getModificationTime())


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document. Timestamps and dates are serialised as strings."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document, indent=2, default=str).encode())
    finally:
        stream.close()


def publish_json(spark: SparkSession, folder: str, name: str, document: Any) -> None:
    """Atomically write a JSON document by renaming a temporary file. Fails if the target already exists."""
    temp_path = f"{folder}/_draft-{uuid4().hex}"
    write_json(spark, temp_path, document)
    fs, target_path = _resolve_hadoop_path(spark, f"{folder}/{name}")
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, temp_path)[1], target_path
    ):
        raise FileExistsError(f"{folder}/{name} was written by another job")


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def publish_timestamped_json(spark: SparkSession, folder: str, document: Any) -> None:
    """Publish a JSON document named with the current UTC timestamp, so that file names sort chronologically."""
    publish_json(spark, folder, f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}.json", document)


def read_latest_json(spark: SparkSession, folder: str) -> Any | None:
    """Read the latest JSON document in a folder by file name, or return None if there is none."""
    fs, glob_path = _resolve_hadoop_path(spark, f"{folder}/*.json")
    sorted_statuses = fs.globStatus(glob_path)
    return (
        read_json(spark, sorted_statuses[-1].getPath().toString())
        if sorted_statuses
        else None
    )


class OwnedFolder:
    """A new, uniquely named folder. These are the only paths the library ever removes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}{uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._filesystem, self._location = _resolve_hadoop_path(spark, self.path)

    def remove(self) -> None:
        self._filesystem.delete(self._location, True)
