"""Path utilities for any Hadoop file system the session is configured to use."""

import re
from collections.abc import Iterator
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def folder_name(label: str) -> str:
    """Convert a label from the data into a safe folder name.

    Plain labels are unchanged. Others are percent-encoded to prevent path traversal, names that
    Spark treats as hidden, and collisions.
    """
    encoded = re.sub(
        r"^[._]", lambda match: f"%{ord(match[0]):02X}", quote(label, safe="")
    )
    return encoded or "%"


def reserve_output_dir(spark: SparkSession, folder: str) -> str:
    """Reserve ``folder`` for output, so that later runs may overwrite it, and return it.

    A hidden marker file next to the folder records ownership. Existing data without a marker was
    not written by this package and raises ``FileExistsError``.
    """
    fs, path = resolve_hadoop_path(spark, folder)
    _, marker = resolve_hadoop_path(
        spark, f"{path.getParent().toString()}/.{path.getName()}.acquaint"
    )
    if not fs.exists(marker):
        if fs.exists(path) and fs.listStatusIterator(path).hasNext():
            raise FileExistsError(
                f"{folder} was not written by this package and is left as it is"
            )
        fs.create(marker).close()
    return folder


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, in ascending order."""
    fs, path = resolve_hadoop_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def iter_entry_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily yield the names of the entries in a folder."""
    fs, path = resolve_hadoop_path(spark, folder)
    entries = fs.listStatusIterator(path)
    while entries.hasNext():
        yield entries.next().getPath().getName()


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a ``_SUCCESS`` marker regardless of the cluster default."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites a reserved folder and creates a ``_SUCCESS`` marker."""
    return writer_with_success_marker(df).mode("overwrite")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether Spark finished writing ``folder``, based on its ``_SUCCESS`` marker."""
    fs, marker = resolve_hadoop_path(spark, f"{folder}/_SUCCESS")
    return fs.exists(marker)


def get_root_folders(spark: SparkSession, location: str) -> list[str]:
    """Return the path segments of the base folder of a file, folder or glob pattern."""
    fs, path = resolve_hadoop_path(spark, location)
    segments = [
        segment
        for segment in fs.makeQualified(path).toUri().getPath().split("/")
        if segment
    ]
    for depth, segment in enumerate(segments):
        if re.search(r"[*?\[{]", segment):
            return segments[:depth]
    return segments[:-1] if fs.isFile(path) else segments


def set_modification_time(
    spark: SparkSession, file_path: str, epoch_millis: int
) -> None:
    """Set a file's modification time."""
    fs, path = resolve_hadoop_path(spark, file_path)
    fs.setTimes(path, epoch_millis, -1)


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
