"""Streaming order jobs: the per-year fact, first arrivals and hourly windows.

* ``stream_fact_orders``: kept orders are reduced to distinct
  (year, status, order) and (year, status, account) keys in the state
  store, then counted per (year, status). Each micro-batch's changed groups
  carry their full counts and replace the stored rows, so a replayed batch
  writes the same values again instead of adding them twice.
* ``stream_first_arrivals``: per micro-batch, each order's least row; orders
  already in the output are skipped, so a replayed batch adds nothing.
* ``stream_hourly_windows``: event time is the UTC purchase instant. A
  row's watermark is the greatest purchase instant among rows that landed
  strictly before it, minus seven days; later rows are late and go to a
  side table. Windows of one hour are emitted once the watermark passes
  their end, and the rest when the input is exhausted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkelt.functions.temporal import local_wall_time, utc_instant
from sparkelt.operators.running import max_before
from sparkelt.operators.upsert import replace_by_key
from sparkelt.plans import marts
from sparkelt.plans.orders import RAW_ORDER_COLUMNS, WATERMARK_DELAY, first_order_arrival
from sparkelt.sinks.history import append_new, read_or_empty

FACT_KEYS = ["order_purchase_year", "order_status"]
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
FACT_SCHEMA = (
    "order_purchase_year int, order_status string, cnt_distinct_order bigint, cnt_distinct_customer bigint"
)


class VersionedTable:
    """A table whose every update is written as a new version folder; a
    small pointer table names the current one."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.pointer_at = f"{self.root}/_current"

    def read(self) -> DataFrame:
        like = self.spark.createDataFrame([], "version long, location string")
        pointer = read_or_empty(self.spark, self.pointer_at, like)
        top = pointer.orderBy(F.col("version").desc()).limit(1).collect()
        if not top:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.parquet(top[0].location)

    def write(self, df: DataFrame, version: int) -> None:
        location = f"{self.root}/v{version:012d}"
        df.write.mode("overwrite").parquet(location)
        self.spark.createDataFrame([(version, location)], "version long, location string").write.mode(
            "append"
        ).parquet(self.pointer_at)


def stream_fact_orders(
    raw_stream: DataFrame, out_root: str, checkpoint: str, *, source_zone: str = "UTC"
) -> VersionedTable:
    """Maintain ``fact_orders`` from a stream of raw orders until it is drained."""
    spark = raw_stream.sparkSession
    # Distinct keys live in the state store; RocksDB keeps them on local
    # disk instead of the executor heap, so state can exceed memory.
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    table = VersionedTable(spark, out_root, FACT_SCHEMA)
    kept = raw_stream.where(marts.kept_status()).select(
        F.year(local_wall_time("order_purchase_timestamp", source_zone)).cast("int").alias("order_purchase_year"),
        "order_status",
        F.explode(
            F.array(
                F.struct(F.lit("o").alias("kind"), F.col("order_id").alias("id")),
                F.struct(F.lit("c").alias("kind"), F.col("customer_id").alias("id")),
            )
        ).alias("k"),
    ).select(*FACT_KEYS, "k.kind", "k.id")
    counts = (
        kept.dropDuplicates([*FACT_KEYS, "kind", "id"])
        .groupBy(*FACT_KEYS)
        .agg(
            F.count_if(F.col("kind") == "o").cast("bigint").alias("cnt_distinct_order"),
            F.count_if(F.col("kind") == "c").cast("bigint").alias("cnt_distinct_customer"),
        )
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        stored = table.read()
        table.write(replace_by_key(stored, batch, FACT_KEYS), batch_id)

    q = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return table


def stream_first_arrivals(raw_stream: DataFrame, out_at: str, checkpoint: str) -> DataFrame:
    """Append each order's first row to ``out_at`` as the stream is drained."""
    spark = raw_stream.sparkSession

    def add(batch: DataFrame, batch_id: int) -> None:
        firsts = first_order_arrival(batch.select(*RAW_ORDER_COLUMNS))
        append_new(firsts, out_at, ["order_id"])

    q = (
        raw_stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(add)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    like = spark.createDataFrame([], raw_stream.select(*RAW_ORDER_COLUMNS).schema)
    return read_or_empty(spark, out_at, like)


WINDOW_ROWS_SCHEMA = "window_start timestamp, order_id string"
WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, raw_rows bigint, orders bigint"


def stream_hourly_windows(
    raw_stream: DataFrame, root: str, checkpoint: str, *, delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Count rows and distinct orders per hourly purchase window.

    State kept under ``root``: the greatest purchase instant seen so far,
    the rows of windows still open, emitted windows and late rows.
    """
    spark = raw_stream.sparkSession
    seen_at, open_at = f"{root}/seen_max", f"{root}/open_rows"
    out_at, late_at = f"{root}/windows", f"{root}/late_rows"
    hour = F.expr("INTERVAL 1 HOUR")

    def process(batch: DataFrame, batch_id: int) -> None:
        seen = read_or_empty(spark, seen_at, spark.createDataFrame([], "batch long, seen timestamp"))
        prior = seen.where(F.col("batch") < batch_id).agg(F.max("seen").alias("m")).first().m
        timed = batch.select(*RAW_ORDER_COLUMNS).withColumn(
            "purchase_at", utc_instant("order_purchase_timestamp")
        )
        marked = max_before(timed, "ingested_at", "purchase_at", "__seen")
        carried = F.greatest(F.col("__seen"), F.lit(prior).cast("timestamp"))
        marked = marked.withColumn("watermark", carried - F.expr(f"INTERVAL {delay}"))
        late = F.coalesce(F.col("purchase_at") < F.col("watermark"), F.lit(False))
        staged_at = f"{root}/batches/{batch_id}"
        # A batch that was stopped half-way leaves a folder of its own to replace.
        marked.withColumn("__late", late).write.mode("overwrite").parquet(staged_at)
        staged = spark.read.parquet(staged_at)
        staged.where("__late").select(
            "order_id", "order_purchase_timestamp", "ingested_at", "watermark"
        ).write.mode("overwrite").parquet(f"{late_at}/batch={batch_id}")
        on_time = staged.where(~F.col("__late") & F.col("purchase_at").isNotNull()).select(
            F.window("purchase_at", "1 hour").start.alias("window_start"), "order_id"
        )
        # Sorted by window, so Parquet row-group statistics let the emission
        # of newly closed windows skip the rows of older windows.
        on_time.sortWithinPartitions("window_start").write.mode("overwrite").parquet(
            f"{open_at}/batch={batch_id}"
        )
        batch_max = staged.agg(F.max("purchase_at").alias("m")).first().m
        newest = max([x for x in (prior, batch_max) if x is not None], default=None)
        _record_seen(spark, seen_at, batch_id, newest)
        if newest is not None:
            lag = F.expr(f"INTERVAL {delay}")
            previous = None if prior is None else F.lit(prior).cast("timestamp") - lag
            _emit_closed(spark, open_at, out_at, F.lit(newest).cast("timestamp") - lag, hour, after=previous)

    q = (
        raw_stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(process)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    # Windows still open are part of the result but not stored: rows that arrive
    # in a later run may still belong to them.
    stored = read_or_empty(spark, out_at, spark.createDataFrame([], WINDOW_SCHEMA))
    rows = read_or_empty(spark, open_at, spark.createDataFrame([], WINDOW_ROWS_SCHEMA + ", batch long"))
    pending = rows.join(stored.select("window_start"), "window_start", "left_anti")
    return stored.unionByName(_count_windows(pending, hour))


def _record_seen(spark: SparkSession, seen_at: str, batch_id: int, newest) -> None:
    rows = spark.createDataFrame([(batch_id, newest)], "batch long, seen timestamp")
    append_new(rows, seen_at, ["batch"])


def _count_windows(rows: DataFrame, hour) -> DataFrame:
    """Rows and distinct orders per window."""
    return rows.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.countDistinct("order_id").alias("orders")
    ).select("window_start", (F.col("window_start") + hour).alias("window_end"), "raw_rows", "orders")


def _emit_closed(spark: SparkSession, open_at: str, out_at: str, watermark, hour, *, after=None) -> None:
    """Aggregate and emit windows whose end the ``watermark`` (a Column)
    has passed. Only windows ending after
    ``after`` (the previous watermark) can be newly closed, so older days
    are skipped by row-group statistics; windows already emitted are
    skipped."""
    like = spark.createDataFrame([], WINDOW_ROWS_SCHEMA + ", batch long")
    rows = read_or_empty(spark, open_at, like)
    # Column-versus-constant comparisons, so they reach the Parquet reader.
    rows = rows.where(F.col("window_start") <= watermark - hour)
    if after is not None:
        rows = rows.where(F.col("window_start") > after - hour)
    append_new(_count_windows(rows, hour), out_at, ["window_start"])
