"""File operations on any file system Spark can access, using the Hadoop FileSystem API as PySpark has no equivalent."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths of the files and folders that match a glob pattern."""
    file_system, glob = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(glob) or []
    ]


def move_if_present(spark: SparkSession, path: str, new_path: str) -> None:
    """Move the file or folder at ``path``, if any, to ``new_path``, which must not already exist."""
    file_system, source = _resolve_hadoop_path(spark, path)
    if file_system.exists(source):
        _, target = _resolve_hadoop_path(spark, new_path)
        file_system.mkdirs(target.getParent())
        if not file_system.rename(source, target):
            raise OSError(f"Could not move {path} to {new_path}.")


def create_marker_file(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path`` if it does not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder. The path must exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the total size of all files under a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def create_scratch_folder(spark: SparkSession, parent: str) -> str:
    """Create an empty temporary folder under ``parent`` that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/scratch-{uuid.uuid4().hex}"
    file_system, folder = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(folder)
    file_system.deleteOnExit(folder)
    return path


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
