"""Publish DataFrames as catalog tables and views.

No transactional table format is assumed. A table is replaced by writing its
new rows to a new folder and only then pointing the catalog entry at it, so a
failed write leaves the previous table readable and unchanged.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


@dataclass(frozen=True)
class Published:
    """Where a table version was written and how many rows it holds."""

    name: str
    location: str
    rows: int


def write_version(
    df: DataFrame,
    location: str,
    *,
    max_records_per_file: int | None = None,
    partition_by: list[str] | None = None,
) -> int:
    """Write ``df`` as Parquet to a folder that must not exist yet.

    Returns the number of rows written, counted from the Parquet footers of
    the new files (no second pass over the data).
    """
    writer = df.write.mode("errorifexists")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location).count()


def point_table(spark: SparkSession, name: str, location: str, df_schema) -> None:
    """Make catalog table ``name`` read the Parquet folder ``location``."""
    _check_name(name)
    if spark.catalog.tableExists(name):
        current = spark.table(name).schema
        if current == df_schema:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)
            return
        # A changed schema needs the table registered again; the data of
        # the old version stays in its own folder.
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=location, source="parquet")


def publish_table(
    df: DataFrame,
    name: str,
    root: str,
    *,
    max_records_per_file: int | None = None,
    partition_by: list[str] | None = None,
) -> Published:
    """Replace table ``name`` with the rows of ``df``, only once complete.

    The rows go to ``<root>/<name>/v-<id>``; the catalog entry moves to
    the new folder after the write succeeded.
    """
    spark = df.sparkSession
    _check_name(name)
    location = f"{root.rstrip('/')}/{name.replace('.', '/')}/v-{uuid.uuid4().hex}"
    rows = write_version(
        df,
        location,
        max_records_per_file=max_records_per_file,
        partition_by=partition_by,
    )
    written = spark.read.parquet(location)
    point_table(spark, name, location, written.schema)
    return Published(name, location, rows)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model as a view: its plan is inlined where it is read."""
    df.createOrReplaceTempView(_check_name(name))
    return df.sparkSession.table(name)
