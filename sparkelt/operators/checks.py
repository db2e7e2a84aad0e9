"""Data checks: failing-row predicates evaluated in one pass and graded.

A check names a predicate that is true for a failing row and a severity.
All checks of a table are counted in a single aggregation, then unpivoted
to one row per check: ``(check_name, severity, failures, status)`` where
status is ``pass`` when nothing fails and otherwise the severity.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WARN = "warn"
ERROR = "error"

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Check:
    """A named failing-row predicate with its severity."""

    name: str
    fails: Column
    severity: str = ERROR


class DataCheckError(RuntimeError):
    """Raised when a check graded ``error`` has failing rows."""


def not_null(column: str, severity: str = ERROR) -> Check:
    """Rows where ``column`` is null fail."""
    return Check(f"not_null_{column}", F.col(column).isNull(), severity)


def non_negative(column: str, severity: str = ERROR) -> Check:
    """Rows where ``column`` is below zero fail; a null does not."""
    return Check(f"{column}_non_negative", F.coalesce(F.col(column) < 0, F.lit(False)), severity)


def failing_rows(df: DataFrame, check: Check) -> DataFrame:
    """The rows of ``df`` that fail ``check``."""
    return df.where(check.fails)


def evaluate(df: DataFrame, check_list: Sequence[Check]) -> DataFrame:
    """Count failures of every check in one aggregation over ``df``."""
    counts = df.agg(
        *[F.count_if(c.fails).alias(f"c{i}") for i, c in enumerate(check_list)]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(c.name).alias("check_name"),
                F.lit(c.severity).alias("severity"),
                F.col(f"c{i}").cast("bigint").alias("failures"),
            )
            for i, c in enumerate(check_list)
        ]
    )
    graded = counts.select(F.inline(rows))
    return graded.withColumn(
        "status",
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity")),
    )


def enforce(results: DataFrame) -> DataFrame:
    """Raise :class:`DataCheckError` if any check is graded error.

    The result has one row per check, so bringing it to the driver is
    bounded by the number of checks.
    """
    rows = results.collect()
    spark = results.sparkSession
    graded = spark.createDataFrame(
        [(r.check_name, r.severity, int(r.failures), r.status) for r in rows],
        RESULT_SCHEMA,
    )
    errors = [r.check_name for r in rows if r.status == ERROR]
    if errors:
        raise DataCheckError("checks failed: " + ", ".join(sorted(errors)))
    return graded


def geography_checks() -> tuple[Check, ...]:
    """The six checks of the geography fact: four null checks that only
    warn and two non-negative counts that are errors."""
    return (
        not_null("order_purchase_year", WARN),
        not_null("order_status", WARN),
        not_null("customer_state", WARN),
        not_null("customer_city", WARN),
        non_negative("cnt_distinct_order", ERROR),
        non_negative("cnt_distinct_customer", ERROR),
    )
