"""Checks between tables: do the keys of one table exist in another?

The keys of the checked table are counted before the join, so a key that a
large share of its rows holds costs one row in the join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Relation:
    """``table.column`` refers to the column of the same name in ``parent``."""

    table: str
    column: str
    parent: str

    @property
    def name(self) -> str:
        return f"{self.table}.{self.column}"


def orphan_keys(rows: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Every non-null key of ``rows``: its rows and whether ``parent`` lacks it.

    Keys compare exactly, so case and spaces matter."""
    keys = rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    known = parent.select(column).distinct().withColumn("known", F.lit(True))
    return keys.join(known, column, "left").select(column, "rows", F.col("known").isNull().alias("orphan"))


def check_relations(tables: Mapping[str, DataFrame], relations: Sequence[Relation]) -> DataFrame:
    """One row per relation, also where nothing fails: checked rows (those with
    a key), orphan rows and distinct orphan keys."""
    reports = []
    for relation in relations:
        keys = orphan_keys(tables[relation.table], tables[relation.parent], relation.column)
        total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
        reports.append(
            keys.agg(
                total("rows").alias("checked_rows"),
                total(F.when(F.col("orphan"), F.col("rows"))).alias("orphan_rows"),
                F.count_if("orphan").alias("orphan_keys"),
            ).select(F.lit(relation.name).alias("relation"), "checked_rows", "orphan_rows", "orphan_keys")
        )
    return reduce(DataFrame.unionByName, reports)
