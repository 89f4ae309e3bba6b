"""Argument validation that fails fast, before any Spark job starts."""


def require_positive(**values: int) -> None:
    """Raise ``ValueError`` unless every value is at least 1."""
    for name, value in values.items():
        if value < 1:
            raise ValueError(f"{name} must be at least 1, got {value}")


def require_fraction(**values: float) -> None:
    """Raise ``ValueError`` unless every value lies strictly between 0 and 1."""
    for name, value in values.items():
        if not 0 < value < 1:
            raise ValueError(f"{name} must lie between 0 and 1, got {value}")
