"""Streaming reads of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_stream(
    spark: SparkSession, path: str, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet table at ``path`` (a folder, or one local file).

    Files are taken oldest first; ``max_files_per_trigger`` bounds each
    micro-batch.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    # The file source reads folders; a single local file is read as its
    # folder filtered to that file name. Remote paths are taken as folders.
    if "://" not in path and os.path.isfile(path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
