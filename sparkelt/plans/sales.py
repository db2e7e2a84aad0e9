"""Sales, delivery and customer reports over orders, items, payments and reviews.

Each order counts in its current state, and exact repeats of landed rows count
once. Keys that many rows share, such as a product that sells well, are added up
before they meet the table that describes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkelt.functions.temporal import local_wall_time, month_start, utc_instant
from sparkelt.functions.text import folded_key
from sparkelt.operators.asof import asof_join
from sparkelt.operators.latest import pick_per_key
from sparkelt.operators.running import count_before
from sparkelt.operators.skew import skew_join
from sparkelt.plans.marketplace import cents, stg_order_items
from sparkelt.plans.marts import kept_status
from sparkelt.plans.orders import RAW_CUSTOMER_COLUMNS, delivered_orders, latest_order_state

# How old an observation may be and still tell the weather at a delivery.
WEATHER_SECONDS = 86_400


def _amount(c: str) -> Column:
    return F.sum(F.coalesce(c, F.lit(0.0)))


def _purchase_months(orders: DataFrame) -> DataFrame:
    """Local month of purchase of each order; null without a purchase time."""
    return orders.select("order_id", month_start(F.to_date(local_wall_time("order_purchase_timestamp"))).alias("purchase_month"))


def order_item_revenue_by_category(raw_orders: DataFrame, raw_order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Items, revenue and freight per local purchase month and product category,
    of kept orders. ``products`` holds one row per product with its category."""
    months = _purchase_months(latest_order_state(raw_orders).where(kept_status()))
    sold = skew_join(stg_order_items(raw_order_items), months, ["order_id"])
    per_product = sold.groupBy("purchase_month", "product_id").agg(
        F.count(F.lit(1)).alias("items"), _amount("price").alias("revenue"), _amount("freight_value").alias("freight")
    )
    named = per_product.join(products, "product_id", "left").withColumnRenamed("product_category", "category")
    return named.groupBy("purchase_month", "category").agg(*[F.sum(c).alias(c) for c in ("items", "revenue", "freight")])


def seller_delivery_performance(raw_orders: DataFrame, raw_order_items: DataFrame, raw_sellers: DataFrame) -> DataFrame:
    """Lead time and share of deliveries on time per seller state. An order
    counts once for each state that it was sold from."""
    sellers = raw_sellers.select("seller_id", "seller_state").distinct()
    sold = skew_join(raw_order_items.select("order_id", "seller_id").distinct(), sellers, ["seller_id"])
    pairs = sold.select("order_id", "seller_state").distinct().join(delivered_orders(raw_orders), "order_id")
    on_time = F.count_if(~F.col("late"))
    return pairs.groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("lead_days").alias("avg_lead_days"),
        on_time.alias("on_time_orders"),
        (on_time / F.count(F.lit(1))).alias("on_time_share"),
    )


def payment_mix_by_month(raw_orders: DataFrame, raw_order_payments: DataFrame) -> DataFrame:
    """Payments, orders, value and instalments per local purchase month and
    payment type. Payments of orders that never landed have no month."""
    payments = skew_join(raw_order_payments.distinct(), _purchase_months(latest_order_state(raw_orders)), ["order_id"], how="left")
    return payments.groupBy("purchase_month", "payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("payment_value").alias("total_value"),
        F.avg("payment_installments").alias("avg_installments"),
    )


def review_score_by_delivery_delay(raw_orders: DataFrame, raw_order_reviews: DataFrame) -> DataFrame:
    """How review scores spread by the days that an order came late, where any
    part of a day counts as one."""
    late = F.unix_seconds(utc_instant("order_delivered_customer_date")) - F.unix_seconds(utc_instant("order_estimated_delivery_date"))
    orders = latest_order_state(raw_orders).where("order_status = 'delivered'")
    orders = orders.select("order_id", F.greatest(F.ceil(late / 86_400), F.lit(0)).cast("bigint").alias("days_late"), late.alias("known"))
    reviews = skew_join(raw_order_reviews.distinct(), orders.where("known IS NOT NULL"), ["order_id"])
    counts = reviews.groupBy("days_late", "review_score").agg(F.count(F.lit(1)).alias("reviews"))
    return counts.withColumn("share", F.col("reviews") / F.sum("reviews").over(Window.partitionBy("days_late")))


def customer_spending(order_items: DataFrame) -> DataFrame:
    """Per person of the item mart: last purchase, orders, and what was spent,
    exact in cents."""
    return order_items.where("order_purchase_date IS NOT NULL").groupBy("customer_unique_id").agg(
        F.max("order_purchase_date").alias("last_purchase"),
        F.countDistinct("order_id").alias("orders"),
        F.sum(cents("price") + cents("freight_value")).cast("decimal(18,2)").alias("spend"),
    )


def customer_value_scores(persons: DataFrame) -> DataFrame:
    """Scores from 1 to 5 for how recently, how often and for how much each
    person bought: by the share of persons with a lower value, so equals score
    the same."""
    everybody = persons.agg(F.count(F.lit(1))).scalar()
    scored = persons
    for score, value in (("recency_score", "last_purchase"), ("frequency_score", "orders"), ("spend_score", "spend")):
        scored = count_before(scored, value, "lower").withColumn(score, (1 + F.floor(5 * F.col("lower") / everybody)).cast("int")).drop("lower")
    return scored.select(*persons.columns, "recency_score", "frequency_score", "spend_score")


def delivery_weather(raw_orders: DataFrame, raw_customers: DataFrame, observations: DataFrame) -> DataFrame:
    """Every delivered order with the last weather observed in the buyer's city
    within a day before delivery. City names match whatever their case, accents
    and spacing; orders without an observation stay."""
    orders = latest_order_state(raw_orders).where("order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL")
    orders = orders.select("order_id", "customer_id", utc_instant("order_delivered_customer_date").alias("delivered_at"))
    accounts = pick_per_key(raw_customers.select(*RAW_CUSTOMER_COLUMNS), ["customer_id"], []).select("customer_id", "customer_city")
    placed = skew_join(orders, accounts, ["customer_id"], how="left").drop("customer_id")
    weather = observations.select(
        folded_key("CITY").alias("city_key"),
        F.col("TIMESTAMP").alias("observed_at"),
        F.col("CITY_ID").alias("city_id"),
        F.col("TEMPERATURE").alias("temperature"),
        F.col("HUMIDITY").alias("humidity"),
        F.col("WEATHER_DESCRIPTION").alias("weather_description"),
    )
    found = asof_join(
        placed.withColumn("city_key", folded_key("customer_city")), weather, "city_key", "delivered_at", "observed_at", WEATHER_SECONDS, tie="city_id"
    )
    return found.drop("city_key", "city_id")
