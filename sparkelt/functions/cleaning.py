"""Cleaning expressions: domains, relabelling, mean imputation, renames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkelt.functions import _col


def in_domain(c: Column | str, values: Sequence) -> Column:
    """The value if it is exactly one of ``values``, else null."""
    col = _col(c)
    return F.when(col.isin(*values), col)


def relabel(c: Column | str, labels: Mapping) -> Column:
    """Map values through ``labels``; null and unlisted values give null."""
    col = _col(c)
    expr = None
    for key, label in labels.items():
        expr = (F.when(col == F.lit(key), F.lit(label)) if expr is None
                else expr.when(col == F.lit(key), F.lit(label)))
    return expr


def known(c: Column | str) -> Column:
    """The value with NaN turned into null."""
    col = _col(c)
    return F.when(~F.isnan(col), col)


def mean_of_known(df: DataFrame, column: str) -> Column:
    """Whole-table mean of the non-null, non-NaN values, as a scalar subquery.

    Null when there is no known value.
    """
    return df.agg(F.avg(known(column))).scalar()


def fill_with_mean(df: DataFrame, column: str) -> Column:
    """``column`` with null and NaN replaced by the mean of the known values,
    keeping the column's type; an all-unknown column stays null."""
    col_type = dict(df.dtypes)[column]
    m = mean_of_known(df, column).cast(col_type)
    return F.coalesce(known(column), m)


def uppercase_columns(df: DataFrame) -> DataFrame:
    """Upper-case every column name; names that would collide are rejected."""
    upper = [c.upper() for c in df.columns]
    if len(set(upper)) != len(upper):
        raise ValueError(f"upper-cased column names collide: {df.columns}")
    return df.toDF(*upper)
