"""Declared source tables, read from the catalog by schema and table name.

Models name the tables they build on once, as :class:`Sources`. Reading goes
through the declaration, so a table that was never landed fails by name before
any work starts, and tables that nobody declared are never picked up.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sparkelt.sinks.tables import point_table


class MissingSourceError(LookupError):
    """A declared source table is not in its schema."""


@dataclass(frozen=True)
class Sources:
    """The tables that are expected in one catalog schema."""

    schema: str
    tables: tuple[str, ...]

    def missing(self, spark: SparkSession) -> list[str]:
        """Declared tables that the schema lacks, in declared order."""
        return [t for t in self.tables if not spark.catalog.tableExists(f"{self.schema}.{t}")]

    def require(self, spark: SparkSession) -> None:
        """Raise :class:`MissingSourceError` naming every table that is missing."""
        missing = self.missing(spark)
        if missing:
            raise MissingSourceError("missing source tables: " + ", ".join(f"{self.schema}.{t}" for t in missing))

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        """The declared table ``name``."""
        if name not in self.tables:
            raise MissingSourceError(f"not a declared source: {self.schema}.{name}")
        if not spark.catalog.tableExists(f"{self.schema}.{name}"):
            raise MissingSourceError(f"missing source tables: {self.schema}.{name}")
        return spark.table(f"{self.schema}.{name}")

    def read(self, spark: SparkSession) -> dict[str, DataFrame]:
        """All declared tables by name; fails before reading if one is missing."""
        self.require(spark)
        return {t: self.table(spark, t) for t in self.tables}


def register_parquet(spark: SparkSession, schema: str, locations: Mapping[str, str], root: str) -> None:
    """Register Parquet folders as tables of ``schema``, made under ``root`` if
    it is new. A table that is registered already moves to its new location."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{root}/{schema}'")
    for name, location in locations.items():
        point_table(spark, f"{schema}.{name}", location, spark.read.parquet(location).schema)
