"""Models and reports over the item, payment and product tables.

They start from each order's current row and each account's one customer row,
so repeated raw rows never multiply items or amounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkelt.functions.temporal import local_wall_time
from sparkelt.operators.checks import WARN, Check, not_null
from sparkelt.operators.latest import pick_per_key
from sparkelt.operators.relationships import Relation
from sparkelt.operators.skew import skew_join
from sparkelt.plans.marts import kept_status
from sparkelt.plans.orders import RAW_CUSTOMER_COLUMNS, latest_order_state

# The landed tables that models are built on.
MARKETPLACE_TABLES = (
    "raw_orders",
    "raw_customers",
    "raw_order_items",
    "raw_products",
    "raw_category_names",
    "raw_sellers",
    "raw_order_payments",
    "raw_order_reviews",
)

RELATIONS = (
    Relation("raw_orders", "customer_id", "raw_customers"),
    Relation("raw_order_items", "order_id", "raw_orders"),
    Relation("raw_order_payments", "order_id", "raw_orders"),
    Relation("raw_order_reviews", "order_id", "raw_orders"),
    Relation("raw_order_items", "product_id", "raw_products"),
    Relation("raw_order_items", "seller_id", "raw_sellers"),
    Relation("raw_products", "product_category_name", "raw_category_names"),
)

ITEM_COLUMNS = ("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")


# -- item mart -------------------------------------------------------------------


def stg_order_items(raw_order_items: DataFrame) -> DataFrame:
    """Landed order lines without their exact repeats."""
    return raw_order_items.distinct()


def stg_products(raw_products: DataFrame, raw_category_names: DataFrame) -> DataFrame:
    """One row per product with its category in English, or as stored where no
    translation exists."""
    products = pick_per_key(
        raw_products.select("product_id", "product_category_name"), ["product_id"], []
    )
    names = pick_per_key(
        raw_category_names.select("product_category_name", "product_category_name_english"),
        ["product_category_name"], [],
    )
    return products.join(names, "product_category_name", "left").select(
        "product_id",
        F.coalesce("product_category_name_english", "product_category_name").alias("product_category"),
    )


def int_current_orders(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Each kept order once, in its current state, with its one customer row.

    Of an account's differing customer rows the greatest counts, comparing
    columns in table order with null lowest. Orders without one drop out.
    """
    orders = latest_order_state(raw_orders).where(kept_status()).select(
        "order_id",
        "customer_id",
        "order_status",
        F.to_date(local_wall_time("order_purchase_timestamp")).alias("order_purchase_date"),
    )
    accounts = pick_per_key(raw_customers.select(*RAW_CUSTOMER_COLUMNS), ["customer_id"], [])
    accounts = accounts.select("customer_id", "customer_unique_id", "customer_city", "customer_state")
    return skew_join(orders, accounts, ["customer_id"]).drop("customer_id")


def fact_order_items(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Every item of a kept order with its order, customer and product details.

    ``orders`` and ``products`` hold one row per key, so prices add up to those
    of the items. A few products make up most lines; their lines are spread
    over tasks.
    """
    sold = skew_join(items.select(*ITEM_COLUMNS), orders, ["order_id"])
    return skew_join(sold, products, ["product_id"], how="left").select(
        "order_id",
        "order_item_id",
        "order_status",
        "order_purchase_date",
        "customer_unique_id",
        "customer_city",
        "customer_state",
        "product_id",
        "product_category",
        "seller_id",
        "price",
        "freight_value",
    )


def order_item_checks() -> tuple[Check, ...]:
    """Warnings of items whose date, status, city or state is unknown."""
    return tuple(
        not_null(c, WARN) for c in ("order_purchase_date", "order_status", "customer_city", "customer_state")
    )


# -- baskets -----------------------------------------------------------------------

# Products of one order that are paired within one task.
BASKET_BLOCK = 1_000


def products_bought_together(raw_order_items: DataFrame, block: int = BASKET_BLOCK) -> DataFrame:
    """Pairs of products held by a common order, with the number of such orders
    and how much more often than by chance they meet (lift).

    The pairs of an order grow with the square of its size. The products of an
    order with more than ``block`` of them are dealt into blocks, and each pair
    of blocks is matched apart, so that a very large order is spread over tasks
    and no pair is left out.
    """
    held = raw_order_items.select("order_id", "product_id").distinct()
    sizes = held.groupBy("order_id").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / block).cast("int")
    baskets = skew_join(held, sizes, ["order_id"]).select(
        "order_id", "product_id", blocks.alias("blocks"), F.pmod(F.xxhash64("product_id"), blocks).cast("int").alias("own")
    )
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    first = baskets.select("order_id", F.col("product_id").alias("product_id_a"), F.col("own").alias("block_a"), others.alias("block_b"))
    second = baskets.select("order_id", F.col("product_id").alias("product_id_b"), others.alias("block_a"), F.col("own").alias("block_b"))
    pairs = (
        first.join(second, ["order_id", "block_a", "block_b"])
        .where("product_id_a < product_id_b")
        .groupBy("product_id_a", "product_id_b")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    totals = held.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("held_by"))
    all_orders = held.agg(F.countDistinct("order_id").cast("double")).scalar()
    for side in ("a", "b"):
        side_totals = totals.select(F.col("product_id").alias(f"product_id_{side}"), F.col("held_by").alias(f"total_{side}"))
        pairs = skew_join(pairs, side_totals, [f"product_id_{side}"])
    lift = F.col("orders") * all_orders / (F.col("total_a") * F.col("total_b"))
    return pairs.select("product_id_a", "product_id_b", "orders", lift.alias("lift"))


# -- payments ----------------------------------------------------------------------


def cents(amount: str) -> Column:
    """An amount to the nearest cent, exact from here on; null counts as 0."""
    return F.coalesce(F.round(F.col(amount).cast("decimal(24,8)"), 2), F.lit(0)).cast("decimal(18,2)")


def order_payment_reconciliation(raw_order_items: DataFrame, raw_order_payments: DataFrame) -> DataFrame:
    """Orders whose payments differ from the price and freight of their items.

    Orders found on one side only count as 0 on the other. Both sides are
    totalled in one aggregation, which is a full outer join of the two totals
    with a single shuffle that combines amounts first.
    """
    none = F.lit(0).cast("decimal(18,2)")
    owed = raw_order_items.distinct().select("order_id", (cents("price") + cents("freight_value")).alias("owed"), none.alias("paid"))
    paid = raw_order_payments.distinct().select("order_id", none.alias("owed"), cents("payment_value").alias("paid"))
    totals = owed.union(paid).groupBy("order_id").agg(
        F.sum("owed").cast("decimal(18,2)").alias("items_total"),
        F.sum("paid").cast("decimal(18,2)").alias("paid_total"),
    )
    difference = (F.col("paid_total") - F.col("items_total")).cast("decimal(18,2)")
    return totals.withColumn("difference", difference).where("difference != 0")


# -- customers -----------------------------------------------------------------------


def customer_cohort_retention(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """How many persons buy again, by month of first purchase and months since.

    A person is reduced to the set of months with a purchase. Such sets merge,
    and they are no longer than the calendar, so one pass gives the first month
    and every return. Purchases are cut to one row per account and month before
    they meet the customers, because one account can hold many orders.
    """
    purchased = F.to_date(local_wall_time("order_purchase_timestamp"))
    months = (
        raw_orders.where(kept_status())
        .select("customer_id", (F.year(purchased) * 12 + F.month(purchased) - 1).alias("month"))
        .where(F.col("month").isNotNull())
        .distinct()
    )
    persons = skew_join(months, raw_customers.select("customer_id", "customer_unique_id").distinct(), ["customer_id"])
    active = persons.groupBy("customer_unique_id").agg(F.collect_set("month").alias("months"))
    first = F.array_min("months").alias("first")
    visits = active.select(first, F.explode("months").alias("month")).groupBy("first", "month").agg(
        F.count(F.lit(1)).alias("persons")
    )
    # Everybody is there in the first month, so its persons are the cohort.
    sizes = visits.where("first = month").select("first", F.col("persons").alias("cohort_size"))
    return visits.join(sizes, "first").select(
        F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("cohort_month"),
        (F.col("month") - F.col("first")).alias("months_since"),
        "cohort_size",
        "persons",
        (F.col("persons") / F.col("cohort_size")).alias("retention"),
    )
