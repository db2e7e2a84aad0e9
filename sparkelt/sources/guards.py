"""Input guards: a missing input raises FileNotFoundError, an input with no
rows raises EmptyInputError; the ``skip`` policy reports instead of raising."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

RAISE = "error"
SKIP = "skip"


class EmptyInputError(ValueError):
    """The input exists but holds no rows."""


def open_input(read: Callable[[], DataFrame], what: str) -> DataFrame:
    """Run ``read`` and turn a missing path into FileNotFoundError."""
    try:
        df = read()
    except AnalysisException as ex:
        if "PATH_NOT_FOUND" in str(ex) or "Path does not exist" in str(ex):
            raise FileNotFoundError(f"{what} not found") from ex
        raise
    return df


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Raise EmptyInputError when ``df`` has no rows (reads at most one row)."""
    if df.isEmpty():
        raise EmptyInputError(f"{what} has no rows")
    return df
