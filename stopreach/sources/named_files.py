"""Executor-side file operations that Spark's data sources lack: writing named files and listing empty files."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from stopreach.session import task_count
from stopreach.sources import files
from stopreach.sources.arrow_batches import limit_batch_bytes

_ENTRY_SCHEMA = pa.schema(
    {"root": pa.string(), "path": pa.string(), "modified": pa.timestamp("us", "UTC")}
)


def write_files(df: DataFrame, output_dir: str) -> None:
    """Write each row's ``content`` to the relative path ``name`` under ``output_dir``, overwriting any existing file.

    Files are renamed into place only once fully written, so failed or duplicate task attempts are safe.
    """
    write_partition = partial(
        _write_partition, folder_uri=files.full_uri(df.sparkSession, output_dir)
    )
    written = df.selectExpr("name", "binary(content) AS content").mapInArrow(
        write_partition, "name string"
    )
    with limit_batch_bytes(df.sparkSession):
        written.write.format("noop").mode("append").save()


def list_empty_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the ``path`` and ``modified`` time of each zero-byte file at or under a path or glob pattern.

    Each matching directory is listed by one task; its subdirectories are then repartitioned and traversed in parallel.
    """
    schema = "root string, path string, modified timestamp"
    roots = pa.Table.from_pylist(
        [{"root": uri} for uri in files.matching_uris(spark, pattern)], _ENTRY_SCHEMA
    )
    entries = spark.createDataFrame(roots).mapInArrow(
        partial(_list_entries, to_the_end=False), schema
    )
    listing = entries.repartition(task_count(spark), "path").mapInArrow(
        partial(_list_entries, to_the_end=True), schema
    )
    return listing.drop("root")


def open_folder(folder_uri: str) -> fs.SubTreeFileSystem:
    """Open a PyArrow file system rooted at a URI from ``files.full_uri``, for use within a task."""
    file_system, base_path = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", folder_uri))
    return fs.SubTreeFileSystem(base_path, file_system)


def write_file_atomically(
    output_fs: fs.SubTreeFileSystem, name: str, *chunks: bytes
) -> None:
    """Write a file from within a task, using a temporary path and renaming it on completion."""
    file_system = output_fs.base_fs
    path = posixpath.join(output_fs.base_path, name)
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.part")
    file_system.create_dir(posixpath.dirname(path))
    with file_system.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
        stream.writelines(chunks)
    file_system.move(temp_path, path)


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    output_fs = open_folder(folder_uri)
    for batch in batches:
        for name, content in zip(batch["name"], batch["content"]):
            write_file_atomically(output_fs, name.as_py(), content.as_py())
        yield batch.select(["name"])


def _list_entries(
    batches: Iterator[pa.RecordBatch], to_the_end: bool
) -> Iterator[pa.RecordBatch]:
    """Expand each directory into its empty files and subdirectories, skipping hidden entries as Spark does.

    With ``to_the_end``, recurse into subdirectories and yield only files.
    """
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        root = open_folder(entry["root"])
        stack = [
            root.base_fs.get_file_info(entry["path"] or root.base_path.rstrip("/"))
        ]
        while stack:
            current = stack.pop()
            listing = (
                [current]
                if current.is_file
                else root.base_fs.get_file_info(fs.FileSelector(current.path))
            )
            matches = [
                info
                for info in listing
                if not info.size and not info.base_name.startswith(("_", "."))
            ]
            if to_the_end:
                stack += [info for info in matches if not info.is_file]
                matches = [info for info in matches if info.is_file]
            records = [
                {**entry, "path": info.path, "modified": info.mtime} for info in matches
            ]
            yield pa.RecordBatch.from_pylist(records, _ENTRY_SCHEMA)
