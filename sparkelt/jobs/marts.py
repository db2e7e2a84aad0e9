"""Jobs that build, store and check the order marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkelt.operators import checks
from sparkelt.plans import marts
from sparkelt.session import configure, new_workspace
from sparkelt.sinks.tables import publish_table, publish_view
from sparkelt.sources.tables import read_table


def _raw(spark: SparkSession, data_dir: str):
    configure(spark)
    return read_table(spark, data_dir, "raw_orders"), read_table(
        spark, data_dir, "raw_customers"
    )


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged orders, published as the view ``stg_orders``."""
    orders, _ = _raw(spark, data_dir)
    return publish_view(marts.stg_orders(orders), "stg_orders")


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged customers, published as the view ``stg_customers``."""
    _, customers = _raw(spark, data_dir)
    return publish_view(marts.stg_customers(customers), "stg_customers")


def int_orders_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept staged orders, published as the view ``int_orders_clean``."""
    orders, _ = _raw(spark, data_dir)
    return publish_view(
        marts.int_orders_clean(marts.stg_orders(orders)), "int_orders_clean"
    )


def int_orders_join_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept orders with customer geography, as the view ``int_orders_join_customers``."""
    orders, customers = _raw(spark, data_dir)
    model = marts.int_orders_join_customers(
        marts.stg_orders(orders), marts.stg_customers(customers)
    )
    return publish_view(model, "int_orders_join_customers")


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``fact_orders`` and store it as a table, swapped in when complete."""
    orders, _ = _raw(spark, data_dir)
    fact = marts.fact_orders(marts.int_orders_clean(marts.stg_orders(orders)))
    published = publish_table(fact, "fact_orders", new_workspace(spark, "marts"))
    return spark.table(published.name)


def _sorted_geography(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name).orderBy(
        *[F.col(k).asc_nulls_last() for k in marts.GEOGRAPHY_KEYS]
    )


def fact_orders_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store ``fact_orders_geography``; return it in key order."""
    orders, customers = _raw(spark, data_dir)
    joined = marts.int_orders_join_customers(
        marts.stg_orders(orders), marts.stg_customers(customers)
    )
    fact = marts.fact_orders_geography(joined, sort=False)
    published = publish_table(
        fact, "fact_orders_geography", new_workspace(spark, "marts")
    )
    return _sorted_geography(spark, published.name)


def fact_orders_geography_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The geography fact with sketch-based distinct counts."""
    orders, customers = _raw(spark, data_dir)
    joined = marts.int_orders_join_customers(
        marts.stg_orders(orders), marts.stg_customers(customers)
    )
    return marts.fact_orders_geography_approx(joined)


def order_marts_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four staging and intermediate views, store both facts,
    and return the geography fact in key order."""
    orders, customers = _raw(spark, data_dir)
    models = marts.build_marts(orders, customers)
    for name in ("stg_orders", "stg_customers", "int_orders_clean", "int_orders_join_customers"):
        publish_view(models[name], name)
    root = new_workspace(spark, "marts")
    # The facts read the published views, as a model reads its parents.
    fact = marts.fact_orders(spark.table("int_orders_clean"))
    geography = marts.fact_orders_geography(
        spark.table("int_orders_join_customers"), sort=False
    )
    publish_table(fact, "fact_orders", root)
    published = publish_table(geography, "fact_orders_geography", root)
    return _sorted_geography(spark, published.name)


def order_marts_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geography fact, run its six checks and grade them.

    Every check is evaluated; the job then raises if any is graded error.
    """
    orders, customers = _raw(spark, data_dir)
    joined = marts.int_orders_join_customers(
        marts.stg_orders(orders), marts.stg_customers(customers)
    )
    fact = marts.fact_orders_geography(joined, sort=False)
    published = publish_table(
        fact, "fact_orders_geography", new_workspace(spark, "marts")
    )
    results = checks.evaluate(spark.table(published.name), checks.geography_checks())
    return checks.enforce(results)
