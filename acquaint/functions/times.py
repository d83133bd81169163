"""Timestamp arithmetic that is independent of the session time zone."""

from datetime import timedelta


def micros_literal(duration: timedelta) -> str:
    """Format ``duration`` as a SQL literal in microseconds."""
    return f"{duration // timedelta(microseconds=1)}L"


def period_offset_sql(timestamp: str, period: timedelta) -> str:
    """Return SQL for the offset of ``timestamp`` within its ``period``, in microseconds."""
    return f"pmod(unix_micros({timestamp}), {micros_literal(period)})"


def period_number_sql(timestamp: str, period: timedelta) -> str:
    """Return SQL for the number of whole periods between the epoch and ``timestamp``."""
    return f"((unix_micros({timestamp}) - {period_offset_sql(timestamp, period)}) DIV {micros_literal(period)})"
