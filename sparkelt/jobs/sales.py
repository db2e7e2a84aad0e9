"""Jobs for the sales, delivery and customer reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkelt.plans import freight, marketplace, marts, order_volume, sales
from sparkelt.plans import weather as w
from sparkelt.session import configure, new_workspace
from sparkelt.sinks.tables import write_version
from sparkelt.sources.tables import read_table


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    configure(spark)
    return [read_table(spark, data_dir, name) for name in names]


def order_item_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, items, *catalogue = _tables(spark, data_dir, "raw_orders", "raw_order_items", "raw_products", "raw_category_names")
    return sales.order_item_revenue_by_category(orders, items, marketplace.stg_products(*catalogue))


def seller_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.seller_delivery_performance(*_tables(spark, data_dir, "raw_orders", "raw_order_items", "raw_sellers"))


def payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.payment_mix_by_month(*_tables(spark, data_dir, "raw_orders", "raw_order_payments"))


def review_score_by_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.review_score_by_delivery_delay(*_tables(spark, data_dir, "raw_orders", "raw_order_reviews"))


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every person. What each has spent is stored once, since the scores
    rank the persons three times."""
    orders, customers, items, *catalogue = _tables(
        spark, data_dir, "raw_orders", "raw_customers", "raw_order_items", "raw_products", "raw_category_names"
    )
    mart = marketplace.fact_order_items(
        marketplace.int_current_orders(orders, customers), marketplace.stg_order_items(items), marketplace.stg_products(*catalogue)
    )
    location = new_workspace(spark, "sales") + "/spending"
    write_version(sales.customer_spending(mart), location)
    return sales.customer_value_scores(spark.read.parquet(location))


def delivery_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather at each delivery, from the observations of the weather responses."""
    orders, customers, payloads = _tables(spark, data_dir, "raw_orders", "raw_customers", "weather_payloads")
    checked = w.stage_checked(payloads, new_workspace(spark, "weather") + "/checked")
    return sales.delivery_weather(orders, customers, w.distinct_observations(w.observations(checked)))


def freight_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freight and lead time by distance; places come from the landed files."""
    landed, *tables = _tables(spark, data_dir, "landed_files", "raw_orders", "raw_customers", "raw_order_items", "raw_sellers")
    return freight.freight_by_distance(*tables, freight.landed_places(landed))


def order_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly orders per state, the last four weeks and the next four. The weekly
    counts are stored once, since the forecast reads them several times."""
    purchases = marts.build_marts(*_tables(spark, data_dir, "raw_orders", "raw_customers"))["int_orders_join_customers"]
    weekly = order_volume.weekly_orders(purchases)
    location = new_workspace(spark, "sales") + "/weekly_orders"
    write_version(weekly, location)
    return order_volume.forecast_orders(spark.read.parquet(location))
