"""Order marts: staging, intermediate and fact models of orders and customers.

The models form one chain::

    raw_orders ──> stg_orders ──┬──> int_orders_clean ──> fact_orders
                                └──┐
    raw_customers ─> stg_customers ┴──> int_orders_join_customers ──> fact_orders_geography

Each model is a function of DataFrames, so calling a fact builds one plan:
the status filter and column pruning reach the Parquet scans, and the
staging views are inlined. Raw timestamps are wall-clock text of
``source_zone`` (UTC by default) and are converted to Sao Paulo local time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkelt.functions.temporal import LOCAL_ZONE, local_wall_time
from sparkelt.operators.skew import skew_join

# Order statuses the marts keep, compared exactly (case and spaces matter).
KEPT_STATUSES = ("shipped", "approved", "delivered")

# The five order timestamps converted to local time by the staging model.
ORDER_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

GEOGRAPHY_KEYS = ("order_purchase_year", "order_status", "customer_state", "customer_city")


def kept_status(c: str = "order_status"):
    """True for the kept statuses; null and other spellings are false."""
    return F.col(c).isin(*KEPT_STATUSES)


def stg_orders(
    raw_orders: DataFrame, source_zone: str = "UTC", target_zone: str = LOCAL_ZONE
) -> DataFrame:
    """One row per raw order: ids, status and the five local timestamps."""
    return raw_orders.select(
        "order_id",
        "customer_id",
        "order_status",
        *[
            local_wall_time(c, source_zone, target_zone).alias(c)
            for c in ORDER_TIMESTAMPS
        ],
    )


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    """One row per raw customer, the zip prefix as a whole number.

    Leading zeros are lost ('01310' gives 1310); text that is not an
    integer fails the query.
    """
    return raw_customers.select(
        "customer_id",
        "customer_unique_id",
        F.col("customer_zip_code_prefix").cast("bigint").alias("customer_zip_code_prefix"),
        "customer_city",
        "customer_state",
    )


def int_orders_clean(stg: DataFrame) -> DataFrame:
    """Staged orders in the kept statuses; repeated rows stay."""
    return stg.where(kept_status())


def int_orders_join_customers(
    stg_orders_df: DataFrame,
    stg_customers_df: DataFrame,
) -> DataFrame:
    """Kept orders paired with every customer row of the same account.

    Unmatched orders drop out and repeated customer rows multiply orders.
    A buyer account holding a large share of all orders is spread over
    tasks (see :func:`sparkelt.operators.skew.skew_join`).
    """
    orders = stg_orders_df.where(kept_status()).select(
        "order_id",
        "customer_id",
        "order_status",
        F.to_date("order_purchase_timestamp").alias("order_purchase_date"),
    )
    customers = stg_customers_df.select(
        "customer_id", "customer_unique_id", "customer_city", "customer_state"
    )
    joined = skew_join(
        orders, customers, ["customer_id"]
    )
    return joined.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_date",
        "customer_unique_id",
        "customer_city",
        "customer_state",
    )


def fact_orders(orders_clean: DataFrame) -> DataFrame:
    """Per purchase year and status: distinct orders and distinct accounts."""
    return orders_clean.groupBy(
        F.year("order_purchase_timestamp").cast("int").alias("order_purchase_year"),
        "order_status",
    ).agg(
        F.countDistinct("order_id").alias("cnt_distinct_order"),
        F.countDistinct("customer_id").alias("cnt_distinct_customer"),
    )


def fact_orders_geography(orders_join: DataFrame, *, sort: bool = True) -> DataFrame:
    """Per year, status, state and city: distinct orders and distinct persons.

    Null keys form their own groups. When ``sort`` is set, rows come in key
    order with nulls last.
    """
    fact = orders_join.groupBy(
        F.year("order_purchase_date").cast("int").alias("order_purchase_year"),
        "order_status",
        "customer_state",
        "customer_city",
    ).agg(
        F.countDistinct("order_id").alias("cnt_distinct_order"),
        F.countDistinct("customer_unique_id").alias("cnt_distinct_customer"),
    )
    if sort:
        fact = fact.orderBy(*[F.col(k).asc_nulls_last() for k in GEOGRAPHY_KEYS])
    return fact


def fact_orders_geography_approx(orders_join: DataFrame, lg_k: int = 14) -> DataFrame:
    """The geography fact with HyperLogLog distinct counts.

    A sketch per group is cheap to shuffle (no per-value expansion) and
    exact for small counts; ``lg_k`` = 14 gives about 0.8 % relative error.
    """
    return orders_join.groupBy(
        F.year("order_purchase_date").cast("int").alias("order_purchase_year"),
        "order_status",
        "customer_state",
        "customer_city",
    ).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", lg_k)).alias("cnt_distinct_order"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_unique_id", lg_k)).alias(
            "cnt_distinct_customer"
        ),
    )


def build_marts(
    raw_orders: DataFrame,
    raw_customers: DataFrame,
    source_zone: str = "UTC",
) -> dict[str, DataFrame]:
    """All six models as DataFrames, keyed by model name."""
    so = stg_orders(raw_orders, source_zone)
    sc = stg_customers(raw_customers)
    clean = int_orders_clean(so)
    joined = int_orders_join_customers(so, sc)
    return {
        "stg_orders": so,
        "stg_customers": sc,
        "int_orders_clean": clean,
        "int_orders_join_customers": joined,
        "fact_orders": fact_orders(clean),
        "fact_orders_geography": fact_orders_geography(joined),
    }
