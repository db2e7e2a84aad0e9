"""Jobs for the order and customer reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkelt.plans import orders
from sparkelt.session import configure
from sparkelt.sources.tables import read_table


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "raw_orders")


def _customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_customers")


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.kept_pairs(_orders(spark, data_dir), _customers(spark, data_dir))


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.orphan_orders(_orders(spark, data_dir), _customers(spark, data_dir))


def duplicate_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.duplicate_order_rows(_orders(spark, data_dir))


def customer_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return orders.customer_id_conflicts(_customers(spark, data_dir))


def order_status_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_status_spellings(_orders(spark, data_dir))


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return orders.city_name_variants(_customers(spark, data_dir))


def customer_current_record(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return orders.customer_current_record(_customers(spark, data_dir))


def order_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_sample(_orders(spark, data_dir))


def latest_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.latest_order_state(_orders(spark, data_dir))


def order_timeline_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_timeline_violations(_orders(spark, data_dir))


def late_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.late_order_arrivals(_orders(spark, data_dir))


def monthly_orders_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.monthly_orders_by_state(_pairs(spark, data_dir))


def distinct_customers_by_month_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.distinct_customers_by_month_approx(_pairs(spark, data_dir))


def repeat_customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.repeat_customers_by_state(_pairs(spark, data_dir))


def top_customers_by_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.top_customers_by_orders(_pairs(spark, data_dir))


def delivery_performance_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = orders.delivered_pairs(_orders(spark, data_dir), _customers(spark, data_dir))
    return orders.delivery_performance_by_state(pairs)


def delivery_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = orders.delivered_pairs(_orders(spark, data_dir), _customers(spark, data_dir))
    return orders.delivery_lead_time_quantiles(pairs)
