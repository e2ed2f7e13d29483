"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given an escaped URI as listed by ``DataFrame.inputFiles``."""
    fs, hadoop_path = _resolve_hadoop_path(
        spark, getattr(spark._jvm, "java.net.URI")(uri)
    )
    return fs.getFileStatus(hadoop_path).getLen()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted on application exit. Raises if the path already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} exists already.")
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """List the entry names in a directory; empty if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    # Join the paths in the JVM, since one Py4J call per entry would be slow for a large directory.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
    uris = joined_paths.split(f",{hadoop_path.toUri().getScheme()}:/")
    return [uri.rpartition("/")[2] for uri in uris if uri]


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, including its file system scheme."""
    return _resolve_hadoop_path(spark, path)[1].toUri().toASCIIString()


def claim_output_path(spark: SparkSession, path: str) -> None:
    """Verify that this library owns ``path`` before it is overwritten.

    A missing or empty path gets a hidden sibling marker file. A non-empty path without one raises.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, marker_path = _resolve_hadoop_path(
        spark, f"{hadoop_path.getParent()}/.{hadoop_path.getName()}.plumbline"
    )
    if fs.exists(marker_path):
        return
    if fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)):
        raise FileExistsError(
            f"{path} holds data that Plumbline did not write; not replacing it."
        )
    fs.createNewFile(marker_path)


def _resolve_hadoop_path(
    spark: SparkSession, path: str | JavaObject
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)
