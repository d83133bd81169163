"""Column expressions for formatting and parsing the lines of result files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Existing consumers of the result files depend on these formats.
COMMENT_PREFIX = "##"
SUMMARY_FORMAT = (
    "## Evaluation: testTotal: %s, predTotal: %s, correctPredict: %s, "
    "precisions: %s%%, recalls: %s%%"
)
PAIR_FORMAT = "(%s, %s)"

SUMMARY_COLUMNS = ("test_total", "pred_total", "hits", "precision_pct", "recall_pct")


def format_list_line(id_col: str, items_col: str) -> Column:
    """Format a line as ``id item1 item2 ...``, or just the id if the array is empty."""
    return F.expr(
        f"concat_ws(' ', string({id_col}), CAST({items_col} AS array<string>))"
    )


def format_pair_line(first_col: str, second_col: str) -> Column:
    """Format two columns as ``(first, second)``."""
    return F.format_string(PAIR_FORMAT, first_col, second_col)


def format_summary_line() -> Column:
    """Format the evaluation summary line from a row's ``SUMMARY_COLUMNS``."""
    return F.format_string(SUMMARY_FORMAT, *SUMMARY_COLUMNS)


def extract_numbers(line_col: str) -> Column:
    """Extract the numbers in a pair or summary line as an array of strings."""
    return F.expr(f"regexp_extract_all({line_col}, r'-?[0-9][0-9.eE+-]*', 0)")
