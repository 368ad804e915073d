"""Look at paths through Spark's own file systems, so that local folders, HDFS
and object stores behave alike."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there."""
    system, where = _file_system(spark, path)
    return system.exists(where)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether the path is there and is a folder."""
    system, where = _file_system(spark, path)
    return system.exists(where) and system.getFileStatus(where).isDirectory()


def matching_files(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, in name order."""
    system, where = _file_system(spark, pattern)
    return sorted(status.getPath().toString() for status in system.globStatus(where) or [])
