"""Tokenizers for lines of ids: space-delimited strings and whitespace-delimited integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a whole token of ASCII digits with an optional sign.
INTEGER_TOKEN = r"([+-]?[0-9]+)(?!\S)"


def split_on_spaces(line_col: str) -> Column:
    """Trim trailing spaces and split on each space. Tokens are kept verbatim and may be empty."""
    return F.expr(f"if(rtrim({line_col}) = '', array(), split(rtrim({line_col}), ' '))")


def get_space_token(line_col: str, index: int) -> Column:
    """Return token ``index`` of ``split_on_spaces``, or null, without splitting the whole line."""
    trimmed = f"rtrim({line_col})"
    has_token = f"substring_index({trimmed}, ' ', {index}) != {trimmed}"
    token = f"substring_index(substring_index({line_col}, ' ', {index + 1}), ' ', -1)"
    return F.expr(f"if({has_token}, {token}, NULL)")


def parse_integer_token(line_col: str, index: int) -> Column:
    """Parse ASCII-whitespace-delimited token ``index`` as a bigint, or return null if invalid."""
    pattern = r"^\s*" + r"\S+\s+" * index + INTEGER_TOKEN
    return F.expr(f"try_cast(regexp_extract({line_col}, r'{pattern}', 1) AS bigint)")


def is_blank(line_col: str) -> Column:
    """Check whether the line is empty or contains only ASCII whitespace."""
    return F.expr(rf"NOT {line_col} RLIKE r'\S'")


def has_multiple_tokens(line_col: str) -> Column:
    """Check whether the line has at least two tokens separated by ASCII whitespace."""
    return F.expr(rf"{line_col} RLIKE r'\S\s+\S'")
