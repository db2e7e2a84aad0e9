"""Scan a named input table from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``.

    Column pruning and filters applied later reach the Parquet scan, so
    callers select only what they need.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
