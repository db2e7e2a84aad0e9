"""Streaming and incremental jobs: results equal the batch definitions
whatever the batch boundaries, and restarts neither lose nor repeat rows."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import duck
from conftest import bag
from sparkelt.plans import marts_sql, orders_sql
from sparkelt.plans import weather as w
from sparkelt.streaming import orders as order_streams
from sparkelt.streaming import weather as weather_stream
from sparkelt.streaming.sources import table_stream


def _split(spark, src: str, out: str, order_col: str, parts: int) -> None:
    """Copy a table into ``parts`` files in ``order_col`` order, oldest first.

    Rows sharing an order value stay in one file.
    """
    df = spark.read.parquet(src)
    keys = df.select(order_col).distinct()
    ranked = keys.withColumn("__b", F.ntile(parts).over(Window.orderBy(order_col)))
    tagged = df.join(ranked, order_col)
    for b in range(1, parts + 1):
        tagged.where(F.col("__b") == b).drop("__b").coalesce(1).write.parquet(f"{out}/part-{b:03d}")


@pytest.fixture(scope="module")
def order_files(spark, sf001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("orders_stream"))
    _split(spark, f"{sf001}/raw_orders.parquet", out, "ingested_at", 4)
    return out


def _stream(spark, folder):
    return table_stream(spark, f"{folder}/*", max_files_per_trigger=1)


def test_stream_fact_equals_batch_fact_and_survives_restart(spark, sf001, order_files, tmp_path):
    root, cp = str(tmp_path / "fact"), str(tmp_path / "cp")
    table = order_streams.stream_fact_orders(_stream(spark, order_files), root, cp)
    want = bag(duck.rows(marts_sql.FACT_ORDERS_SQL, sf001))
    assert bag(table.read().collect()) == want
    # A restart over the same input with the same checkpoint adds nothing.
    again = order_streams.stream_fact_orders(_stream(spark, order_files), root, cp)
    assert bag(again.read().collect()) == want


def test_first_arrivals(spark, sf001, order_files, tmp_path):
    out, cp = str(tmp_path / "firsts"), str(tmp_path / "cp")
    got = order_streams.stream_first_arrivals(_stream(spark, order_files), out, cp)
    want = bag(duck.rows(orders_sql.FIRST_ORDER_ARRIVAL_SQL, sf001))
    assert bag(got.collect()) == want
    got = order_streams.stream_first_arrivals(_stream(spark, order_files), out, cp)
    assert bag(got.collect()) == want


def test_hourly_windows_over_several_batches(spark, sf001, order_files, tmp_path):
    got = order_streams.stream_hourly_windows(_stream(spark, order_files), str(tmp_path / "w"), str(tmp_path / "cp"))
    assert bag(got.collect()) == bag(duck.rows(orders_sql.HOURLY_PURCHASE_WINDOWS_SQL, sf001))
    late = spark.read.parquet(str(tmp_path / "w" / "late_rows")).drop("batch")
    assert bag(late.collect()) == bag(duck.rows(orders_sql.LATE_ORDER_ARRIVALS_SQL, sf001))


def test_weather_stream_equals_snapshot_rows(spark, sf001, tmp_path):
    files = str(tmp_path / "payloads")
    _split(spark, f"{sf001}/weather_payloads.parquet", files, "requested_at", 3)
    table_at, rejects_at, cp = str(tmp_path / "t"), str(tmp_path / "r"), str(tmp_path / "cp")
    got = weather_stream.stream_weather(_stream(spark, files), table_at, rejects_at, cp)
    want = w.flatten_snapshot(w.checked(spark.read.parquet(f"{sf001}/weather_payloads.parquet")))
    assert bag(got.collect()) == bag(want.collect())
    got = weather_stream.stream_weather(_stream(spark, files), table_at, rejects_at, cp)
    assert got.count() == want.count()
    assert spark.read.parquet(rejects_at).count() == spark.read.parquet(f"{sf001}/weather_payloads.parquet").count() - want.count()
