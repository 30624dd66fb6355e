"""Directory listing and small JSON record I/O on any file system Spark supports (HDFS, S3A, local, etc.)."""

import bisect
import json
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a URI, using the cluster's credentials."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def get_folder_size(spark: SparkSession, folder: str) -> int:
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """The sorted names in a folder, less hidden ones. A folder that does not exist is empty."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith("."))


def read_record(spark: SparkSession, path: str) -> dict:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_record(spark: SparkSession, path: str, record: dict) -> None:
    """Write a JSON record atomically. An existing record is never overwritten."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    _, temp_path = resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path)
    try:
        stream.write(json.dumps(record).encode())
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another run")


@dataclass(frozen=True)
class RecordLog:
    """A log of records numbered consecutively from 1. Appending a record commits a change atomically."""

    spark: SparkSession
    folder: str

    def last_number(self) -> int:
        """Return the latest record number, or 0 if the log is empty. Binary search scales to long streaming logs."""

        def is_unused(number: int) -> bool:
            return not exists(self.spark, self._path(number))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect.bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )

    def read(self, number: int) -> dict:
        """Read a record by number. Record 0 represents the initial state and is empty."""
        return read_record(self.spark, self._path(number)) if number else {}

    def write(self, number: int, record: dict) -> None:
        write_record(self.spark, self._path(number), record)

    def _path(self, number: int) -> str:
        return f"{self.folder}/{number:012d}.json"
