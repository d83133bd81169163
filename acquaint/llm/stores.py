"""File access from within Spark tasks, using Arrow filesystems."""

from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from acquaint.sources.files import resolve_hadoop_path

# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
ARROW_SCHEMES = {"s3a": "s3"}


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop URI, which must include a scheme."""
    scheme, rest = uri.split(":", 1)
    return FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def reachable(spark: SparkSession, location: str) -> str | None:
    """Return the qualified URI for ``resolve_filesystem``, or None if Arrow cannot access it."""
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, location)
    qualified_uri = hadoop_fs.makeQualified(hadoop_path).toString()
    try:
        arrow_fs, arrow_path = resolve_filesystem(qualified_uri)
        arrow_fs.get_file_info(arrow_path)
    except (OSError, pa.ArrowException):
        return None
    return qualified_uri
