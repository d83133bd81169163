"""Column expressions for score arithmetic and ordering."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floating-point sums depend on summation order, so scores are compared at this precision.
RANKING_DECIMALS = 10

# Rounds halves up despite floating-point error, so equal scores stay tied at a rounding boundary.
HALF_UP_EPSILON = 1e-5


def double_literal(value: float) -> str:
    """Format ``value`` as a SQL double literal; a bare ``0.8`` would be parsed as a decimal."""
    return f"{float(value)!r}D"


def desc_rounded(score_col: str = "score", decimals: int = RANKING_DECIMALS) -> Column:
    """Return a descending sort order in which scores equal to ``decimals`` places are tied."""
    return F.expr(f"rint({score_col} * 1e{decimals} + {HALF_UP_EPSILON})").desc()


def is_finite(value_col: str) -> Column:
    """Check whether a value is neither NaN nor infinite. Null input returns null."""
    return F.expr(f"abs({value_col}) < double('Infinity')")


def percentage(numerator: str, denominator: str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or 0 if the denominator is 0."""
    return F.expr(f"coalesce(try_divide({numerator}, {denominator}) * 100, 0D)")
