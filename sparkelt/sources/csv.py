"""Headed CSV folders read with declared types, binding columns by name.

A schema handed to Spark's CSV reader binds by position. To bind by header
name, every column is read as text and then selected by name and cast, so a
file with reordered or extra columns still reads correctly.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkelt.sinks.csv import NULL_TOKEN
from sparkelt.sources.guards import open_input, require_rows

# Options that keep text intact: doubled quotes, embedded line breaks,
# leading and trailing spaces; NaN is its own token.
READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nanValue": "NaN",
    "mode": "FAILFAST",
}


def read_csv_typed(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    *,
    encoding: str = "UTF-8",
    options: Mapping[str, str] | None = None,
    require_data: bool = True,
    keep_empty: bool = True,
) -> DataFrame:
    """Read a headed CSV folder keeping ``columns`` (name → Spark type).

    Columns bind by header name; a declared column missing from the header
    fails. Raises FileNotFoundError for a missing path and, when
    ``require_data`` is set, EmptyInputError for a file with no rows.
    ``keep_empty`` reads what ``write_csv`` wrote with the same argument; files
    of other origin, where null is an empty field, are read without it.
    """
    opts = {**READ_OPTIONS, "encoding": encoding, **(options or {})}
    if keep_empty:
        opts["nullValue"] = NULL_TOKEN
    raw = open_input(lambda: spark.read.options(**opts).csv(path), path)
    typed = raw.select(*[F.col(f"`{name}`").cast(t).alias(name) for name, t in columns.items()])
    if keep_empty:
        texts = [name for name, t in columns.items() if t == "string"]
        typed = typed.withColumns({c: F.regexp_replace(typed[c], r"^\\(\\+N)$", "$1") for c in texts})
    if require_data:
        require_rows(typed, path)
    return typed


def read_csv_inferred(spark: SparkSession, path: str, *, encoding: str = "UTF-8") -> DataFrame:
    """Read a headed CSV folder inferring column types from the values."""
    opts = {**READ_OPTIONS, "encoding": encoding, "inferSchema": "true"}
    return open_input(lambda: spark.read.options(**opts).csv(path), path)
