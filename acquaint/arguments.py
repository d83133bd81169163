"""Validation of numeric arguments shared by the recommenders."""


def require_positive(**values: int) -> None:
    """Raise ``ValueError`` unless every value is at least 1."""
    for name, value in values.items():
        if value is None or value < 1:
            raise ValueError(f"{name} must be at least 1, not {value}")


def require_share(**values: float) -> None:
    """Raise ``ValueError`` unless every value is between 0 and 1, inclusive."""
    for name, value in values.items():
        if value is None or not 0 <= value <= 1:
            raise ValueError(f"{name} must lie from 0 to 1, not {value}")
