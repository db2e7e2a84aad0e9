"""Column profiles with exact distinct counts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE_SCHEMA = "table_name string, column_name string, rows bigint, nulls bigint, distinct_values bigint"


def _column_values(df: DataFrame, table: str, column: str) -> DataFrame:
    """One row per distinct value of ``column``, null included."""
    value = F.col(f"`{column}`")
    return df.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        "rows",
        F.when(F.col("value").isNull(), F.col("rows")).otherwise(0).alias("nulls"),
        F.col("value").isNotNull().cast("bigint").alias("distinct_values"),
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, nulls and exact distinct non-null values of every column.

    Each column is grouped on its own: a columnar scan then reads every column
    once, and no row is copied per column, as several distinct counts in one
    aggregation would do. Text compares exactly, and empty text is a value.
    Columns of an empty table are reported with zeros.
    """
    spark = next(iter(tables.values())).sparkSession
    columns = [(table, column) for table, df in tables.items() for column in df.columns]
    # A row of zeros per column keeps the columns of empty tables.
    zeros = spark.createDataFrame([(t, c, 0, 0, 0) for t, c in columns], PROFILE_SCHEMA)
    values = [_column_values(tables[t], t, c) for t, c in columns]
    return reduce(DataFrame.unionByName, values, zeros).groupBy("table_name", "column_name").agg(
        F.sum("rows").alias("row_count"),
        F.sum("nulls").alias("null_count"),
        F.sum("distinct_values").alias("distinct_count"),
    )
