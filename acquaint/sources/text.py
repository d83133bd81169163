"""Read text files recursively as one row per line.

A file's name is its path relative to the input folder. A folder of Spark part files is treated as
a single file, so results can be read back under the name they were written with.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acquaint.sources.files import get_root_folders

# Partition column used by ``unpack_lines``, with one partition per original file.
UNPACKED_COLUMN = "unpacked"
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# By default a file stream skips files over a week older than the newest, which can affect files
# that were moved in and kept their modification time.
UNLIMITED_FILE_AGE = "36500d"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line under a file, folder or glob pattern as ``(file_name, line, file_path)``."""
    text_df = spark.read.option("recursiveFileLookup", True).text(path)
    return _with_file_name(text_df, get_root_folders(spark, path))


def stream_lines(spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
    """Read lines like ``read_lines``, as a stream that picks up new files as they arrive."""
    reader = spark.readStream.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=UNLIMITED_FILE_AGE,
    )
    return _with_file_name(reader.text(path), get_root_folders(spark, path))


def read_split_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory tree with one subfolder per split as ``(split_name, line)``.

    Files outside any split subfolder form a split named after their parent folder.
    """
    root_segments = get_root_folders(spark, path)
    segments = F.split(_relative_path(root_segments), "/")
    split_name = F.when(
        F.size(segments) > 1, _restore_original_name(segments[0])
    ).otherwise("".join(root_segments[-1:]))
    text_df = spark.read.option("recursiveFileLookup", True).text(path)
    return text_df.select(split_name.alias("split_name"), F.expr("value AS line"))


def unpack_lines(lines: DataFrame, name_col: str, path: str) -> str:
    """Write a table with one row per ``line`` back to text files, partitioned by ``name_col``.

    The readers in this module restore each line's ``name_col`` value. Returns ``path``.
    """
    encoded_df = lines.selectExpr(
        "line", f"url_encode({name_col}) AS {UNPACKED_COLUMN}"
    )
    encoded_df.write.partitionBy(UNPACKED_COLUMN).text(path)
    return path


def _with_file_name(text_df: DataFrame, root_segments: list[str]) -> DataFrame:
    file_name = _restore_original_name(
        F.regexp_replace(_relative_path(root_segments), r"/part-\d+[^/]*$", "")
    )
    return text_df.select(
        file_name.alias("file_name"), F.expr("value AS line"), "_metadata.file_path"
    )


def _relative_path(root_segments: list[str]) -> Column:
    prefix = rf"^[^/]*(//[^/]*)?(/[^/]+){{{len(root_segments)}}}/"
    return _percent_decode(F.regexp_replace("_metadata.file_path", prefix, ""))


def _restore_original_name(name: Column) -> Column:
    partition_value = F.regexp_replace(
        name, f"^{UNPACKED_COLUMN}=({HIVE_DEFAULT_PARTITION}$)?", ""
    )
    is_unpacked = name.startswith(f"{UNPACKED_COLUMN}=")
    return F.when(
        is_unpacked, F.url_decode(_percent_decode(partition_value))
    ).otherwise(name)


def _percent_decode(path: Column) -> Column:
    """Percent-decode a path, preserving plus signs rather than converting them to spaces."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
