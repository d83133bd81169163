"""Column expressions and helpers shared by the corpus operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to a string Python can decode: null becomes empty, invalid UTF-8 U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def text_digest() -> Column:
    """Return the first 16 bytes of the SHA-256 of ``text``, treating null as empty."""
    return F.unhex(F.sha2(sanitize_text(), 256)).substr(1, 16)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z in ``text``, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return F.transform(F.array(value), body)[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate ``struct`` once and append its fields, replacing columns with the same names."""
    fields = F.inline(F.array(struct))
    field_names = df.select(fields).columns
    passthrough_cols = [
        quoted(name) for name in df.columns if name.lower() not in field_names
    ]
    return df.select(*passthrough_cols, fields)


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats it literally, including dots."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    while name in map(str.lower, df.columns):
        name += "_"
    return name
