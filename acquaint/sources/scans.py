"""Parsers for the text formats: edge files, held-out files, id lists and saved recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acquaint.functions.lines import COMMENT_PREFIX
from acquaint.functions.tokens import (
    has_multiple_tokens,
    parse_integer_token,
    is_blank,
    get_space_token,
    split_on_spaces,
)
from acquaint.plans.lineage import checkpoint
from acquaint.sources.tables import write_table
from acquaint.sources.text import read_lines, read_split_lines

# Saved recommendations are named SPLIT/ALGO_result_K, with or without an extension.
RESULT_FILE_PATTERN = r"^([^/]+)/([^/]+)_result_([1-9][0-9]{0,8})"

REJECTED_LINES_SCHEMA = "file_name string, line string, reason string"


class MalformedLineError(ValueError):
    """Raised when an input line cannot be parsed."""


def parse_string_edges(lines: DataFrame) -> DataFrame:
    """Add ``src`` and ``dst`` as opaque strings, and a rejection ``reason`` for malformed lines."""
    reason = F.when(is_blank("line"), "blank line").otherwise("one token")
    return lines.withColumns(
        {"src": get_space_token("line", 0), "dst": get_space_token("line", 1)}
    ).withColumn("reason", F.when(F.isnull("dst"), reason))


def parse_integer_edges(lines: DataFrame) -> DataFrame:
    """Add ``src`` and ``dst`` as integers, and a rejection ``reason`` for malformed lines."""
    reason = (
        F.when(has_multiple_tokens("line"), "not two 64-bit integers")
        .when(is_blank("line"), "blank line")
        .otherwise("one token")
    )
    return lines.withColumns(
        {"src": parse_integer_token("line", 0), "dst": parse_integer_token("line", 1)}
    ).withColumn("reason", F.when(F.expr("src IS NULL OR dst IS NULL"), reason))


def select_valid_arcs(parsed_df: DataFrame) -> DataFrame:
    """Return ``(src, dst)`` for every line that parsed as a valid edge."""
    return parsed_df.select("src", "dst").dropna()


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return ``(file_name, line, reason)`` for every line that failed to parse as an edge."""
    return parsed_df.where("src IS NULL OR dst IS NULL").select(
        "file_name", "line", "reason"
    )


def scan_edges_str(
    spark: SparkSession,
    path: str,
    *,
    quarantine: str | None = None,
    strict: bool | None = None,
) -> DataFrame:
    """Read ``src dst`` lines with opaque string ids, split on single spaces.

    A line with fewer than two tokens raises ``MalformedLineError``, unless a ``quarantine`` path
    is given to write such lines to. Regardless of ``quarantine``, ``strict=True`` always raises
    on such lines and ``strict=False`` never does.
    """
    parsed_df = parse_string_edges(read_lines(spark, path))
    return _validate_lines(parsed_df, ["src", "dst"], quarantine, strict)


def scan_edges_int(
    spark: SparkSession,
    path: str,
    *,
    quarantine: str | None = None,
    strict: bool | None = None,
) -> DataFrame:
    """Read ``src dst`` lines with integer ids, split on any whitespace.

    ``quarantine`` and ``strict`` work as in ``scan_edges_str``.
    """
    parsed_df = parse_integer_edges(read_lines(spark, path))
    return _validate_lines(parsed_df, ["src", "dst"], quarantine, strict)


def scan_ground_truth(spark: SparkSession, path: str) -> DataFrame:
    """Read variable-length ``user friend ...`` lines as ``(split_name, user_id, friend_id)``.

    Duplicates are kept, and a line with only a user id yields a null ``friend_id``.
    """
    return explode_list_entries(read_split_lines(spark, path)).drop("opens_line")


def explode_list_entries(lines: DataFrame) -> DataFrame:
    """Explode ``line`` into one row per listed id: ``user_id``, ``friend_id``, ``opens_line``."""
    other_cols = [name for name in lines.columns if name != "line"]
    return (
        lines.withColumn("tokens", split_on_spaces("line"))
        .where("size(tokens) > 0")
        .selectExpr(
            *other_cols,
            "tokens[0] AS user_id",
            "slice(tokens, 2, size(tokens)) AS listed",
        )
        .selectExpr(
            *other_cols, "user_id", "posexplode_outer(listed) AS (place, friend_id)"
        )
        .selectExpr(
            *other_cols, "user_id", "friend_id", "coalesce(place, 0) = 0 AS opens_line"
        )
    )


def scan_id_list(
    spark: SparkSession,
    path: str,
    *,
    quarantine: str | None = None,
    strict: bool | None = None,
) -> DataFrame:
    """Read the first token of each line as an integer ``id`` with a count ``n`` of 1.

    ``quarantine`` and ``strict`` work as in ``scan_edges_str``.
    """
    reason = F.when(is_blank("line"), "blank line").otherwise("not a 64-bit integer")
    parsed_df = read_lines(spark, path).withColumn("id", parse_integer_token("line", 0))
    parsed_df = parsed_df.withColumn("reason", F.when(F.isnull("id"), reason))
    return _validate_lines(parsed_df, ["id"], quarantine, strict).selectExpr(
        "id", "1L AS n"
    )


def parse_saved_lists(lines: DataFrame, extension: str = ".txt") -> DataFrame:
    """Parse the lines of saved recommendation files, keeping one row per line.

    ``split_name``, ``algo`` and ``k`` come from ``file_name``; ``k`` is null if the name does not
    match the pattern. ``user_id`` and the array ``listed`` are null on blank and comment lines.
    """
    pattern = rf"{RESULT_FILE_PATTERN}\Q{extension}\E\z"
    is_data_line = F.expr(
        f"rtrim(line) != '' AND NOT startswith(line, '{COMMENT_PREFIX}')"
    )
    return lines.withColumn(
        "tokens", F.when(is_data_line, split_on_spaces("line"))
    ).select(
        "file_name",
        F.regexp_extract("file_name", pattern, 1).alias("split_name"),
        F.regexp_extract("file_name", pattern, 2).alias("algo"),
        F.regexp_extract("file_name", pattern, 3).try_cast("int").alias("k"),
        F.expr("tokens[0] AS user_id"),
        F.expr("slice(tokens, 2, array_size(tokens)) AS listed"),
    )


def _validate_lines(
    parsed_df: DataFrame,
    value_cols: list[str],
    quarantine: str | None,
    strict: bool | None,
) -> DataFrame:
    """Return ``value_cols`` for valid lines. Validation checkpoints them to avoid reparsing."""
    should_raise = not quarantine if strict is None else strict
    if quarantine or should_raise:
        error_expr = (
            "if(reason IS NULL, NULL, struct(file_name, line, reason)) AS fault"
        )
        parsed_df = checkpoint(parsed_df.selectExpr(*value_cols, error_expr))
        rejected_df = parsed_df.where("fault IS NOT NULL").select("fault.*")
        if quarantine:
            rejected_df = write_table(rejected_df, quarantine)
        if should_raise and (bad_row := rejected_df.first()):
            raise MalformedLineError(
                f"{bad_row.file_name}: {bad_row.reason}: {bad_row.line!r}"
            )
    return parsed_df.select(*value_cols).dropna()
