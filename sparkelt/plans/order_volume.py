"""Weekly order volumes per customer state, known and forecast.

Weeks are numbered so that 0 to 3 are the last four known ones and 4 to 7 the
coming ones. Both are forecast in the same way from the weeks before them: a linear
trend of all orders, dealt to the states by their share of a year. A state has too
few orders for a trend of its own, but its share hardly moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEKS = 4
TREND_WEEKS = 26
SHARE_WEEKS = 52


def weekly_orders(purchases: DataFrame) -> DataFrame:
    """Distinct orders per customer state and numbered week, with the last day that
    has a purchase."""
    dated = purchases.where("order_purchase_date IS NOT NULL")
    last = dated.agg(F.max("order_purchase_date")).scalar()
    week = F.floor((F.date_diff("order_purchase_date", last) + 7 * WEEKS - 1) / 7).cast("int")
    counted = dated.groupBy("customer_state", week.alias("week")).agg(F.countDistinct("order_id").alias("orders"))
    return counted.withColumn("last_day", last)


def forecast_orders(weekly: DataFrame) -> DataFrame:
    """Orders and forecast per state for the last four weeks and the next four.

    A forecast reads only the weeks before its own four. Without any, it is 0.
    """
    # Every week counts in the history of each forecast that starts after it.
    history = weekly.withColumn("start", F.explode(F.array(F.lit(0), F.lit(WEEKS)))).withColumn("age", F.col("start") - F.col("week"))
    history = history.where(F.col("age").between(1, SHARE_WEEKS))
    recent = F.when(F.col("age") <= TREND_WEEKS, F.col("orders")).otherwise(0)
    states = history.groupBy("start", "customer_state").agg(
        F.sum("orders").alias("year"), F.sum(recent).alias("recent"), F.sum(recent * F.col("age")).alias("by_age"), F.max("age").alias("oldest")
    )
    # Least squares over weeks of age 1 to n, where weeks without orders count as 0.
    totals = states.groupBy("start").agg(*[F.sum(c).alias(f"all_{c}") for c in ("year", "recent", "by_age")], F.least(F.max("oldest"), F.lit(TREND_WEEKS)).alias("n"))
    n, middle = F.col("n"), (F.col("n") + 1) / 2
    slope = F.coalesce(F.try_divide(F.col("all_by_age") - middle * F.col("all_recent"), n * (n * n - 1) / 12), F.lit(0.0))
    totals = totals.select("start", "all_year", (F.col("all_recent") / n).alias("level"), slope.alias("per_age"), middle.alias("middle"))

    grid = weekly.select("customer_state", "last_day").distinct().withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(2 * WEEKS - 1))))
    grid = grid.withColumn("start", F.when(F.col("week") < WEEKS, 0).otherwise(WEEKS)).alias("g")
    same_state = lambda other: F.col("g.customer_state").eqNullSafe(F.col(f"{other}.customer_state"))
    rows = (
        grid.join(states.alias("s"), same_state("s") & (F.col("g.start") == F.col("s.start")), "left")
        .join(totals.alias("t"), F.col("g.start") == F.col("t.start"), "left")
        .join(weekly.alias("w"), same_state("w") & (F.col("g.week") == F.col("w.week")), "left")
    )
    expected = F.col("level") + F.col("per_age") * (F.col("g.start") - F.col("g.week") - F.col("middle"))
    share = F.col("s.year") / F.col("all_year")
    return rows.select(
        "g.customer_state",
        F.date_add("g.last_day", 7 * F.col("g.week") - (7 * WEEKS - 1)).alias("week_start"),
        F.when(F.col("g.week") < WEEKS, F.coalesce("w.orders", F.lit(0))).alias("orders"),
        F.coalesce(F.greatest(expected, F.lit(0.0)) * share, F.lit(0.0)).alias("forecast"),
    )
