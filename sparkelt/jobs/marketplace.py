"""Jobs over the marketplace tables: items, payments, products and histories."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkelt.operators import checks
from sparkelt.operators.profile import profile_columns
from sparkelt.operators.relationships import check_relations
from sparkelt.plans import delivery_model
from sparkelt.plans import marketplace as m
from sparkelt.plans.order_history import OrderHistory
from sparkelt.session import configure, new_workspace
from sparkelt.sinks.tables import publish_table, publish_view
from sparkelt.sources.catalog import Sources, register_parquet
from sparkelt.sources.tables import read_table

log = logging.getLogger(__name__)

# The landed tables, as declared in the catalog.
MARKETPLACE = Sources("marketplace", m.MARKETPLACE_TABLES)

# Rows landed from this instant on extend a history stored before.
EXTEND_FROM = "2018-07-01T00:00:00Z"


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    configure(spark)
    return [read_table(spark, data_dir, name) for name in names]


def order_items_mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging and intermediate models as views, store the item
    mart as a table and return it. Unknown dates, statuses, cities and states
    are logged as warnings."""
    orders, customers, items, products, names = _tables(
        spark, data_dir, "raw_orders", "raw_customers", "raw_order_items", "raw_products", "raw_category_names"
    )
    fact = m.fact_order_items(
        publish_view(m.int_current_orders(orders, customers), "int_current_orders"),
        publish_view(m.stg_order_items(items), "stg_order_items"),
        publish_view(m.stg_products(products, names), "stg_products"),
    )
    mart = spark.table(publish_table(fact, "fact_order_items", new_workspace(spark, "marts")).name)
    for check in checks.evaluate(mart, m.order_item_checks()).where("failures > 0").collect():
        log.warning("fact_order_items: %s fails for %d rows", check.check_name, check.failures)
    return mart


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history of the orders landed first, extend it by those landed
    since, and return it as the view ``order_version_history``."""
    (orders,) = _tables(spark, data_dir, "raw_orders")
    history = OrderHistory(spark, new_workspace(spark, "history"))
    since = F.to_timestamp(F.lit(EXTEND_FROM))
    history.extend(orders.where(F.col("ingested_at") < since))
    return publish_view(history.extend(orders.where(F.col("ingested_at") >= since)), "order_version_history")


def _declared(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The declared tables, registered from ``data_dir`` and read by name."""
    configure(spark)
    locations = {t: f"{data_dir.rstrip('/')}/{t}.parquet" for t in MARKETPLACE.tables}
    register_parquet(spark, MARKETPLACE.schema, locations, new_workspace(spark, "catalog"))
    return MARKETPLACE.read(spark)


def source_catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls and distinct values of every column of the declared tables."""
    return profile_columns(_declared(spark, data_dir))


def marketplace_relationship_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and keys that refer to nothing, for every key between the tables."""
    return check_relations(_declared(spark, data_dir), m.RELATIONS)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.products_bought_together(*_tables(spark, data_dir, "raw_order_items"))


def order_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.order_payment_reconciliation(*_tables(spark, data_dir, "raw_order_items", "raw_order_payments"))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.customer_cohort_retention(*_tables(spark, data_dir, "raw_orders", "raw_customers"))


def late_delivery_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_model.late_delivery_forecast(*_tables(spark, data_dir, "raw_orders"))
