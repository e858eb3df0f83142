"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Collection

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    child_paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    # Join the paths in the JVM so that a listing of any size is fetched in a single Py4J call.
    listing = (
        _get_java_class(spark, "scala.Predef")
        .genericWrapArray(child_paths)
        .mkString("\n")
    )
    return sorted(child.rpartition("/")[2] for child in listing.splitlines())


def list_existing_children(
    spark: SparkSession, directory: str, names: Collection[str]
) -> list[str]:
    """Return the paths of the entries in ``names`` that exist in ``directory``."""
    return [
        f"{directory}/{name}"
        for name in list_child_names(spark, directory)
        if name in names
    ]


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)
