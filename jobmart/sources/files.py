"""Looking at folders on any store that Spark reaches, through Hadoop's file system interface."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def exists(spark: SparkSession, path: str) -> bool:
    store, location = _open(spark, path)
    return store.exists(location)


def is_file(spark: SparkSession, path: str) -> bool:
    store, location = _open(spark, path)
    return store.exists(location) and store.getFileStatus(location).isFile()


def names(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder; none if it is absent."""
    store, location = _open(spark, path)
    return sorted(x.getPath().getName() for x in store.listStatus(location)) if store.exists(location) else []


def create(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file; fails if it is there already."""
    store, location = _open(spark, path)
    target = store.create(location, False)
    target.write(bytearray(text.encode()))
    target.close()
