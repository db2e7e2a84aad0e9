"""Sales reports against DuckDB SQL; joins in time and ranks against plain loops."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

import duck
from conftest import bag, data_dir
from sparkelt.functions.text import folded_key
from sparkelt.jobs import sales as jobs
from sparkelt.jobs.weather import weather_history_append
from sparkelt.operators.asof import asof_join
from sparkelt.operators.running import count_before
from sparkelt.plans import sales_sql

REPORTS = {
    "order_item_revenue_by_category": sales_sql.ORDER_ITEM_REVENUE_BY_CATEGORY_SQL,
    "seller_delivery_performance": sales_sql.SELLER_DELIVERY_PERFORMANCE_SQL,
    "payment_mix_by_month": sales_sql.PAYMENT_MIX_BY_MONTH_SQL,
    "review_score_by_delivery_delay": sales_sql.REVIEW_SCORE_BY_DELIVERY_DELAY_SQL,
    "customer_value_scores": sales_sql.CUSTOMER_VALUE_SCORES_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_duckdb_sql(spark, folder, name):
    d = data_dir(folder)
    assert bag(getattr(jobs, name)(spark, d).collect()) == bag(duck.rows(REPORTS[name], d))


@pytest.mark.parametrize("buckets", [3, None])
def test_count_before_matches_a_plain_count(spark, buckets):
    values = [(i * 37) % 50 for i in range(300)]
    got = count_before(spark.createDataFrame([(v,) for v in values], "v int"), "v", "lower", buckets=buckets).collect()
    assert sorted(map(tuple, got)) == sorted((v, sum(x < v for x in values)) for v in values)


def test_asof_join_matches_a_plain_search(spark):
    # Made-up times a few seconds apart, with ties, unknown keys and times.
    draw = random.Random(5)
    at = lambda: draw.choice([None, *(dt.datetime(2018, 1, 1) + dt.timedelta(seconds=draw.randint(0, 300)) for _ in range(9))])
    left = [(i, draw.choice(["a", "b", "none", None]), at()) for i in range(200)]
    right = [(draw.choice(["a", "b", None]), at(), draw.randint(0, 5)) for _ in range(90)]
    got = asof_join(
        spark.createDataFrame(left, "id int, k string, t timestamp"), spark.createDataFrame(right, "k string, seen timestamp, n int"),
        "k", "t", "seen", 20, tie="n",
    )
    assert got.columns == ["id", "k", "t", "seen", "n"]
    wanted = []
    for i, k, t in left:
        near = [(s, n) for key, s, n in right if k and t and s and key == k and dt.timedelta(0) <= t - s < dt.timedelta(seconds=20)]
        wanted.append((i, k, t, *max(near, default=(None, None))))
    assert bag(got.collect()) == bag(wanted)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delivery_weather_matches_a_plain_join(spark, folder):
    d = data_dir(folder)
    got = jobs.delivery_weather(spark, d)
    history = weather_history_append(spark, d).withColumn("k", folded_key("CITY"))
    near = (F.col("k") == folded_key("customer_city")) & (F.col("TIMESTAMP") <= F.col("delivered_at"))
    near &= F.col("TIMESTAMP") > F.col("delivered_at") - F.expr("INTERVAL 24 HOURS")
    best = F.max(F.struct("TIMESTAMP", "CITY_ID", "TEMPERATURE", "HUMIDITY", "WEATHER_DESCRIPTION")).alias("best")
    keys = ["order_id", "delivered_at", "customer_city"]
    plain = got.select(*keys).join(history, near, "left").groupBy(*keys).agg(best)
    fields = [f"best.{c}" for c in ("TIMESTAMP", "TEMPERATURE", "HUMIDITY", "WEATHER_DESCRIPTION")]
    assert bag(got.collect()) == bag(plain.select(*keys, *fields).collect())
    orders = spark.read.parquet(f"{d}/raw_orders.parquet")
    assert got.count() == got.select("order_id").distinct().count() > 0
    assert got.where("observed_at IS NOT NULL").count() > 0
    assert got.join(orders, "order_id", "left_anti").count() == 0
