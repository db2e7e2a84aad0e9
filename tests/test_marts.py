"""Order marts: hand-worked example, DuckDB SQL over the tables, the
salted join, filter pushdown and safe table replacement."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import duck
from conftest import bag
from sparkelt.operators import checks
from sparkelt.operators.skew import skew_join
from sparkelt.plans import marts, marts_sql
from sparkelt.sinks.tables import publish_table

# Invented orders and customers: a New Year crossing, a repeated row, an
# orphan, other spellings and a null status, two accounts of one person.
ORDERS = [
    ("o1", "c1", "delivered", "2018-01-01 01:30:00"),
    ("o2", "c2", "delivered", "2017-06-10 12:00:00"),
    ("o2", "c2", "delivered", "2017-06-10 12:00:00"),
    ("o3", "c3", "shipped", "2018-07-01 02:30:00"),
    ("o4", "c3", "canceled", "2018-03-01 12:00:00"),
    ("o5", "c9", "approved", "2018-03-02 12:00:00"),
    ("o6", "c4", "delivered", None),
    ("o7", "c1", "Delivered", "2018-04-01 12:00:00"),
    ("o8", "c1", None, "2018-04-02 12:00:00"),
]
CUSTOMERS = [
    ("c1", "u1", "01310", "sao paulo", "SP"),
    ("c2", "u1", "01311", "sao paulo", "SP"),
    ("c3", "u2", "30110", "belo horizonte", "MG"),
    ("c4", "u3", None, None, "RJ"),
]


@pytest.fixture(scope="module")
def small(spark):
    orders = spark.createDataFrame(
        [(o, c, s, p, None, None, None, None) for o, c, s, p in ORDERS],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
        "order_approved_at string, order_delivered_carrier_date string, "
        "order_delivered_customer_date string, order_estimated_delivery_date string",
    )
    customers = spark.createDataFrame(
        CUSTOMERS,
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
        "customer_city string, customer_state string",
    )
    return orders, customers


def test_hand_worked_facts(small):
    models = marts.build_marts(*small)
    assert bag(models["fact_orders"].collect()) == bag(
        [(2017, "delivered", 2, 2), (2018, "approved", 1, 1), (2018, "shipped", 1, 1), (None, "delivered", 1, 1)]
    )
    geo = models["fact_orders_geography"].collect()
    assert [tuple(r) for r in geo] == [
        (2017, "delivered", "SP", "sao paulo", 2, 1),
        (2018, "shipped", "MG", "belo horizonte", 1, 1),
        (None, "delivered", "RJ", None, 1, 1),
    ]


def test_local_time_crosses_new_year(small):
    staged = {r.order_id: r.order_purchase_timestamp for r in marts.stg_orders(small[0]).collect()}
    assert str(staged["o1"]) == "2017-12-31 23:30:00"


def test_zip_prefix_loses_leading_zero(small):
    zips = {r.customer_id: r.customer_zip_code_prefix for r in marts.stg_customers(small[1]).collect()}
    assert zips == {"c1": 1310, "c2": 1311, "c3": 30110, "c4": None}


def test_checks_warn_and_error(small, spark):
    geo = marts.build_marts(*small)["fact_orders_geography"]
    graded = {r.check_name: (r.failures, r.status) for r in checks.enforce(checks.evaluate(geo, checks.geography_checks())).collect()}
    assert graded["not_null_order_purchase_year"] == (1, "warn")
    assert graded["not_null_customer_city"] == (1, "warn")
    assert graded["not_null_order_status"] == (0, "pass")
    assert graded["cnt_distinct_order_non_negative"] == (0, "pass")
    bad = geo.withColumn("cnt_distinct_order", F.when(F.col("customer_state") == "MG", -1).otherwise(F.col("cnt_distinct_order")))
    with pytest.raises(checks.DataCheckError):
        checks.enforce(checks.evaluate(bad, checks.geography_checks()))


MART_SQL = {
    "stg_orders": (lambda o, c: marts.stg_orders(o), marts_sql.STG_ORDERS_SQL),
    "stg_customers": (lambda o, c: marts.stg_customers(c), marts_sql.STG_CUSTOMERS_SQL),
    "int_orders_clean": (lambda o, c: marts.int_orders_clean(marts.stg_orders(o)), marts_sql.INT_ORDERS_CLEAN_SQL),
    "int_orders_join_customers": (
        lambda o, c: marts.int_orders_join_customers(marts.stg_orders(o), marts.stg_customers(c)),
        marts_sql.INT_ORDERS_JOIN_CUSTOMERS_SQL,
    ),
    "fact_orders": (lambda o, c: marts.build_marts(o, c)["fact_orders"], marts_sql.FACT_ORDERS_SQL),
    "fact_orders_geography": (
        lambda o, c: marts.build_marts(o, c)["fact_orders_geography"], marts_sql.FACT_ORDERS_GEOGRAPHY_SQL
    ),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(MART_SQL))
def test_models_match_duckdb_sql(spark, folder, name):
    from conftest import data_dir

    d = data_dir(folder)
    orders = spark.read.parquet(f"{d}/raw_orders.parquet")
    customers = spark.read.parquet(f"{d}/raw_customers.parquet")
    build, sql = MART_SQL[name]
    got = build(orders, customers).collect()
    want = duck.rows(sql, d)
    assert bag(got) == bag(want)
    if name == "fact_orders_geography":
        assert [tuple(r)[:4] for r in got] == [tuple(r)[:4] for r in want]


def test_hot_join_key_is_split(spark):
    """One key holds nearly all rows; its partition is read in several parts."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        rows = spark.range(0, 60_000, 1, 6).selectExpr("if(id % 10 = 0, id, 7) AS k", "uuid() AS v")
        small = spark.range(60_000).selectExpr("id AS k").groupBy("k").count()
        joined = skew_join(rows, small, ["k"])
        assert joined.count() == 60_000
        joined.collect()
        assert "isSkew=true" in joined._jdf.queryExecution().executedPlan().toString().replace("(skew=true)", "isSkew=true")
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_status_filter_reaches_the_scan(spark, sf001):
    orders = spark.read.parquet(f"{sf001}/raw_orders.parquet")
    plan = marts.int_orders_clean(marts.stg_orders(orders))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(order_status" in plan
    assert "ingested_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_failed_replacement_keeps_the_old_table(spark, tmp_path):
    root = str(tmp_path / "tables")
    first = spark.createDataFrame([(1, "a")], "k int, v string")
    publish_table(first, "replace_probe", root)
    bad = spark.createDataFrame([("x",)], "s string").select(F.col("s").cast("int").alias("k"), F.lit("b").alias("v"))
    with pytest.raises(Exception):
        publish_table(bad, "replace_probe", root)
    assert [tuple(r) for r in spark.table("replace_probe").collect()] == [(1, "a")]
    publish_table(spark.createDataFrame([(2, "c")], "k int, v string"), "replace_probe", root)
    assert [tuple(r) for r in spark.table("replace_probe").collect()] == [(2, "c")]
