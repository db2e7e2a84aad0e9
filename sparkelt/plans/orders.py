"""Order and customer reports over the raw tables: data profiles, current
order state, delivery performance and customer activity.

Every report is one Spark plan. Orders are joined to customers with the
salted join, because one shared buyer account can hold a large share of all
orders, and per-key picks use mergeable aggregates instead of windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkelt.functions.temporal import month_start, utc_instant
from sparkelt.functions.text import folded_key, trim_space
from sparkelt.operators.latest import pick_per_key
from sparkelt.operators.running import max_before
from sparkelt.operators.skew import skew_join
from sparkelt.plans import marts

RAW_ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    *marts.ORDER_TIMESTAMPS,
    "ingested_at",
)
RAW_CUSTOMER_COLUMNS = (
    "customer_id",
    "customer_unique_id",
    "customer_zip_code_prefix",
    "customer_city",
    "customer_state",
)

# How far event time may lag behind the newest event before a row is late.
WATERMARK_DELAY = "7 days"


def _sorted_set(c: str):
    return F.array_sort(F.collect_set(c))


# -- profiles ----------------------------------------------------------------


def orphan_orders(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Distinct (order_id, customer_id) whose account has no customer row."""
    pairs = raw_orders.groupBy("order_id", "customer_id").agg(
        F.count(F.lit(1)).alias("raw_rows")
    )
    known = raw_customers.select("customer_id").distinct().withColumn("__known", F.lit(True))
    matched = skew_join(pairs, known, ["customer_id"], how="left")
    return matched.where(F.col("__known").isNull()).select("order_id", "customer_id", "raw_rows")


def duplicate_order_rows(raw_orders: DataFrame) -> DataFrame:
    """Order ids landed more than once: rows, distinct versions, statuses."""
    whole_row = F.struct(*[F.col(c) for c in RAW_ORDER_COLUMNS])
    return (
        raw_orders.groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.countDistinct(whole_row).alias("distinct_rows"),
            _sorted_set("order_status").alias("statuses"),
        )
        .where(F.col("raw_rows") >= 2)
    )


def customer_id_conflicts(raw_customers: DataFrame) -> DataFrame:
    """Accounts whose customer rows disagree in some column."""
    whole_row = F.struct(*[F.col(c) for c in RAW_CUSTOMER_COLUMNS])
    return (
        raw_customers.groupBy("customer_id")
        .agg(
            F.countDistinct(whole_row).alias("variants"),
            _sorted_set("customer_city").alias("cities"),
        )
        .where(F.col("variants") >= 2)
    )


def order_status_spellings(raw_orders: DataFrame) -> DataFrame:
    """Each stored status value with its canonical form, rows and kept flag."""
    return raw_orders.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("raw_rows")
    ).select(
        "order_status",
        F.lower(trim_space("order_status")).alias("canonical"),
        "raw_rows",
        F.coalesce(marts.kept_status(), F.lit(False)).alias("kept"),
    )


def city_name_variants(raw_customers: DataFrame) -> DataFrame:
    """City spellings within a state that differ only by case, accents or spacing."""
    return (
        raw_customers.where(F.col("customer_city").isNotNull())
        .groupBy("customer_state", folded_key("customer_city").alias("city_key"))
        .agg(
            _sorted_set("customer_city").alias("spellings"),
            F.count(F.lit(1)).alias("raw_rows"),
        )
        .where(F.size("spellings") >= 2)
    )


def customer_current_record(raw_customers: DataFrame) -> DataFrame:
    """One current record per account when its landed rows conflict.

    The record is the account's most frequent row; ties go to the row with
    more filled columns, then to the greatest row in column order. Also
    reported: how many distinct rows and raw rows the account has.
    """
    counted = raw_customers.groupBy(*RAW_CUSTOMER_COLUMNS).agg(
        F.count(F.lit(1)).alias("__rows")
    )
    filled = sum(F.col(c).isNotNull().cast("int") for c in RAW_CUSTOMER_COLUMNS[1:])
    ranked = F.struct(
        F.col("__rows"),
        filled.alias("__filled"),
        *[F.col(c) for c in RAW_CUSTOMER_COLUMNS[1:]],
    )
    best = counted.groupBy("customer_id").agg(
        F.max(ranked).alias("__best"),
        F.count(F.lit(1)).alias("variants"),
        F.sum("__rows").alias("raw_rows"),
    )
    return best.select(
        "customer_id",
        *[F.col(f"__best.{c}").alias(c) for c in RAW_CUSTOMER_COLUMNS[1:]],
        "variants",
        "raw_rows",
    )


def order_sample(raw_orders: DataFrame, fraction: float = 0.01, seed: int = 20181001) -> DataFrame:
    """Bernoulli sample of raw rows; a fixed seed repeats the sample."""
    return raw_orders.sample(withReplacement=False, fraction=fraction, seed=seed)


# -- current state -------------------------------------------------------------


def latest_order_state(raw_orders: DataFrame) -> DataFrame:
    """Each order's most recently landed row (ties: greatest row)."""
    return pick_per_key(raw_orders.select(*RAW_ORDER_COLUMNS), ["order_id"], ["ingested_at"])


def first_order_arrival(raw_orders: DataFrame) -> DataFrame:
    """Each order's first landed row (ties: least row)."""
    return pick_per_key(
        raw_orders.select(*RAW_ORDER_COLUMNS), ["order_id"], ["ingested_at"], latest=False
    )


def order_timeline_violations(raw_orders: DataFrame) -> DataFrame:
    """Orders whose current timestamps are out of sequence or missing."""
    cur = latest_order_state(raw_orders)
    purchase = utc_instant("order_purchase_timestamp")
    approved = utc_instant("order_approved_at")
    carrier = utc_instant("order_delivered_carrier_date")
    delivered = utc_instant("order_delivered_customer_date")
    rules = [
        ("approved_before_purchase", approved < purchase),
        ("carrier_before_approved", carrier < approved),
        ("delivered_before_carrier", delivered < carrier),
        (
            "delivered_without_date",
            (F.col("order_status") == "delivered") & delivered.isNull(),
        ),
    ]
    broken = F.array_compact(
        F.array(*[F.when(rule, F.lit(name)) for name, rule in sorted(rules)])
    )
    return cur.select("order_id", broken.alias("violations")).where(F.size("violations") > 0)


# -- late arrivals -------------------------------------------------------------


def with_arrival_watermark(raw_orders: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Add ``purchase_at`` (UTC instant) and each row's ``watermark``.

    A row's watermark is the greatest purchase instant among rows that
    landed strictly earlier, minus ``delay``; the first rows have none.
    """
    timed = raw_orders.withColumn("purchase_at", utc_instant("order_purchase_timestamp"))
    marked = max_before(timed, "ingested_at", "purchase_at", "__seen")
    return marked.withColumn(
        "watermark", F.col("__seen") - F.expr(f"INTERVAL {delay}")
    ).drop("__seen")


def is_late():
    return F.coalesce(F.col("purchase_at") < F.col("watermark"), F.lit(False))


def late_order_arrivals(raw_orders: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Raw rows that arrive after the watermark has passed their purchase time."""
    marked = with_arrival_watermark(raw_orders, delay)
    return marked.where(is_late()).select(
        "order_id", "order_purchase_timestamp", "ingested_at", "watermark"
    )


def hourly_purchase_windows(raw_orders: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Rows and distinct orders per hourly purchase window, late rows left out."""
    marked = with_arrival_watermark(raw_orders, delay)
    on_time = marked.where(F.col("purchase_at").isNotNull() & ~is_late())
    return (
        on_time.groupBy(F.window("purchase_at", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.countDistinct("order_id").alias("orders"),
        )
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "raw_rows",
            "orders",
        )
    )


# -- customer activity ---------------------------------------------------------


def kept_pairs(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Kept orders paired with customer rows, as in int_orders_join_customers."""
    return marts.int_orders_join_customers(
        marts.stg_orders(raw_orders), marts.stg_customers(raw_customers)
    )


def monthly_orders_by_state(pairs: DataFrame) -> DataFrame:
    """Distinct orders and persons per local purchase month and state."""
    return pairs.groupBy(
        month_start("order_purchase_date").alias("purchase_month"), "customer_state"
    ).agg(
        F.countDistinct("order_id").alias("cnt_distinct_order"),
        F.countDistinct("customer_unique_id").alias("cnt_distinct_customer"),
    )


def distinct_customers_by_month_approx(pairs: DataFrame, lg_k: int = 14) -> DataFrame:
    """Sketch estimate of distinct persons per local purchase month."""
    return pairs.groupBy(month_start("order_purchase_date").alias("purchase_month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_unique_id", lg_k)).alias("persons")
    )


def repeat_customers_by_state(pairs: DataFrame) -> DataFrame:
    """Persons per state, and those with two or more distinct kept orders there."""
    per_person = pairs.groupBy("customer_state", "customer_unique_id").agg(
        F.countDistinct("order_id").alias("__orders")
    )
    return per_person.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("persons"),
        F.count_if(F.col("__orders") >= 2).cast("bigint").alias("repeat_persons"),
    )


def top_customers_by_orders(pairs: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` persons with the most distinct kept orders (ties by id)."""
    per_person = pairs.groupBy("customer_unique_id").agg(
        F.countDistinct("order_id").alias("orders")
    )
    order = [F.col("orders").desc(), F.col("customer_unique_id").asc()]
    # A distributed top-n; the window then ranks at most n rows.
    top = per_person.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "customer_unique_id",
        "orders",
    )


# -- delivery ------------------------------------------------------------------


def delivered_orders(raw_orders: DataFrame) -> DataFrame:
    """Current delivered orders with their lead times.

    ``lead_days`` is delivered minus purchase in days, ``late`` whether delivery
    came strictly after the estimate (a null estimate is not late).
    """
    cur = latest_order_state(raw_orders).where(
        (F.col("order_status") == "delivered")
        & F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull()
    )
    purchase = utc_instant("order_purchase_timestamp")
    delivered = utc_instant("order_delivered_customer_date")
    estimate = utc_instant("order_estimated_delivery_date")
    return cur.select(
        "order_id",
        "customer_id",
        ((F.unix_micros(delivered) - F.unix_micros(purchase)) / F.lit(86_400_000_000.0)).alias(
            "lead_days"
        ),
        F.coalesce(delivered > estimate, F.lit(False)).alias("late"),
    )


def delivered_pairs(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """One row per distinct (order_id, customer_state) of the delivered orders,
    with the columns of :func:`delivered_orders`."""
    states = raw_customers.select("customer_id", "customer_state").distinct()
    return skew_join(delivered_orders(raw_orders), states, ["customer_id"])


def delivery_performance_by_state(pairs: DataFrame) -> DataFrame:
    """Delivered orders, mean lead days and late share per customer state."""
    return pairs.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("lead_days").alias("avg_lead_days"),
        F.count_if("late").cast("bigint").alias("late_orders"),
        (F.count_if("late") / F.count(F.lit(1))).alias("late_share"),
    )


def delivery_lead_time_quantiles(pairs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile lead days per state."""
    q = F.percentile_approx("lead_days", [0.5, 0.9], accuracy)
    return pairs.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"), q.alias("__q")
    ).select(
        "customer_state",
        "orders",
        F.col("__q")[0].alias("p50_days"),
        F.col("__q")[1].alias("p90_days"),
    )
