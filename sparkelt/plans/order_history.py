"""Every version an order has had, with the time span in which it was current.

The stored history holds each landing of an order, those that repeat the
version before included, with a flag for the ones that open a version. Rows
that land late, between two others, can then still be placed exactly. The
table is partitioned by the month in which an order was first stored, so new
rows, which mostly belong to recent orders, rewrite few partitions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkelt.operators.latest import pick_per_key
from sparkelt.plans.orders import RAW_ORDER_COLUMNS
from sparkelt.sinks.history import read_or_empty
from sparkelt.sinks.tables import write_version

STATE_COLUMNS = tuple(c for c in RAW_ORDER_COLUMNS if c not in ("order_id", "ingested_at"))
SINCE = "stored_month"


def _with_versions(landings: DataFrame) -> DataFrame:
    """``landings`` (one row per order and ``ingested_at``) with ``opens``, true
    if a row begins a version, and ``valid_to``, when the next version begins."""
    newest_first = Window.partitionBy("order_id").orderBy(F.desc("ingested_at"))
    state = F.struct(*STATE_COLUMNS)
    before = F.lead(state).over(newest_first)
    later = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    return landings.withColumn("opens", before.isNull() | ~state.eqNullSafe(before)).withColumn(
        "valid_to", F.min(F.when(F.col("opens"), F.col("ingested_at"))).over(later)
    )


def _one_per_landing(rows: DataFrame) -> DataFrame:
    """One row per order and landing time: the greatest in column order."""
    return pick_per_key(rows.select(*RAW_ORDER_COLUMNS), ["order_id", "ingested_at"], [])


def versions(landings: DataFrame) -> DataFrame:
    """The versions among stored landings, as columns of the history."""
    return landings.where("opens").select(
        "order_id", *STATE_COLUMNS, F.col("ingested_at").alias("valid_from"), "valid_to"
    )


def order_versions(raw_orders: DataFrame) -> DataFrame:
    """The version history of ``raw_orders``, computed in one pass."""
    return versions(_with_versions(_one_per_landing(raw_orders)))


class OrderHistory:
    """A stored version history that new order rows extend."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.location = f"{self.root}/landings"

    def _stored(self) -> DataFrame:
        fields = ", ".join(f"{c} string" for c in ("order_id", *STATE_COLUMNS))
        like = self.spark.createDataFrame(
            [], f"{fields}, ingested_at timestamp, opens boolean, valid_to timestamp, {SINCE} date"
        )
        return read_or_empty(self.spark, self.location, like)

    def read(self) -> DataFrame:
        """The versions stored so far."""
        return versions(self._stored())

    def extend(self, new_rows: DataFrame) -> DataFrame:
        """Add ``new_rows`` and return the history.

        The months that hold their orders are computed anew, kept apart until
        complete, and then replace the stored ones. Adding the same rows again,
        also after a stop, changes nothing.
        """
        new_rows = new_rows.select(*RAW_ORDER_COLUMNS)
        stored = self._stored()
        known = stored.join(new_rows.select("order_id").distinct(), "order_id", "left_semi").select(SINCE)
        landed = F.trunc("ingested_at", "month").alias(SINCE)
        # One row per calendar month reaches the driver.
        months = [r[0] for r in known.union(new_rows.select(landed)).distinct().collect()]
        if not months:
            return self.read()
        touched = stored.where(F.col(SINCE).isin(months))
        # An order stays in the month it was first stored under.
        since = touched.select("order_id", SINCE).distinct()
        first = F.trunc(F.min("ingested_at").over(Window.partitionBy("order_id")), "month")
        rows = _with_versions(_one_per_landing(touched.select(*RAW_ORDER_COLUMNS).union(new_rows)))
        rebuilt = rows.withColumn("first", first).join(since, "order_id", "left")
        rebuilt = rebuilt.withColumn(SINCE, F.coalesce(SINCE, "first")).drop("first")
        pending = f"{self.root}/pending/{uuid.uuid4().hex}"
        write_version(rebuilt, pending)
        (
            self.spark.read.schema(rebuilt.schema).parquet(pending)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(SINCE)
            .parquet(self.location)
        )
        return self.read()
