"""File system operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Resolve ``path`` to its Hadoop ``FileSystem`` and ``Path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def is_smaller_than(spark: SparkSession, pattern: str, n_bytes: int) -> bool:
    """Return whether the total size of the files at or under a path or glob pattern is less than ``n_bytes``."""
    file_system, hadoop_path = locate(spark, pattern)
    for status in file_system.globStatus(hadoop_path) or []:
        n_bytes -= file_system.getContentSummary(status.getPath()).getLength()
        if n_bytes <= 0:
            return False
    return True


def matching_uris(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified URIs matching a path or glob pattern, without recursing into directories."""
    file_system, hadoop_path = locate(spark, pattern)
    return [
        status.getPath().toUri().toASCIIString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path`` so that it resolves identically on every node."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    file_system, hadoop_path = locate(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as job progress or model metrics, overwriting any existing file."""
    file_system, hadoop_path = locate(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())
