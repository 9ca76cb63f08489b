"""Exception for invalid job input, and required-column validation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class InputError(ValueError):
    """Raised when a job's input is missing or lacks required columns, or an input or setting fails validation."""


def require_columns(
    df: DataFrame, required: Iterable[str], table_description: str
) -> None:
    """Raise `InputError` listing any required columns missing from `df`."""
    columns = df.columns
    missing = [name for name in required if name not in columns]
    if missing:
        raise InputError(
            f"{table_description} lacks the columns {', '.join(missing)}; it has {', '.join(columns)}"
        )
