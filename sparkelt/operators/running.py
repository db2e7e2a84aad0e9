"""Distributed running maximum and running count over a global order.

For each row, what lies strictly before it in a global order: the greatest value
seen so far (for example, the largest event time before a row's arrival), or the
number of rows. A window without a partition key would sort everything in one
task; here the distinct order values are cut into buckets of equal size by
approximate quantiles, each bucket is scanned by its own task, and the
per-bucket totals (one row per bucket) are carried forward.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkelt.operators.skew import skew_join


# Distinct order values that one task scans, and how many buckets there are at
# least and at most.
BUCKET_VALUES = 1_000_000
MIN_BUCKETS, MAX_BUCKETS = 64, 4_096


def _bounds(per_key: DataFrame, order_num: str, buckets: int | None) -> list[float]:
    """Bucket limits: as many as asked for, or as the number of values needs."""
    finest = buckets or MAX_BUCKETS
    # One row of at most ``finest - 1`` quantiles reaches the driver.
    probs = [i / finest for i in range(1, finest)]
    row = per_key.agg(
        F.percentile_approx(order_num, probs, 10_000).alias("q"), F.count(F.lit(1)).alias("n")
    ).first()
    wanted = buckets or min(MAX_BUCKETS, max(MIN_BUCKETS, -(-row.n // BUCKET_VALUES)))
    step = finest // wanted
    qs = sorted(set(float(x) for x in (row.q or [])[step - 1 :: step]))
    # An empty table has no quantile; any single bound then makes two buckets.
    return [float("-inf")] + (qs or [0.0]) + [float("inf")]


def _before(df: DataFrame, order_col: str, value: Column, total, combine, out_col: str, buckets: int | None) -> DataFrame:
    """Add ``out_col``: ``total`` of ``value`` over the rows with a smaller
    ``order_col``; ``combine`` joins the totals of two runs of rows."""
    num = "__order_num"
    order_num = (
        F.unix_micros(F.col(order_col).cast("timestamp")).cast("double")
        if dict(df.dtypes)[order_col].startswith(("timestamp", "date"))
        else F.col(order_col).cast("double")
    )
    per_key = df.groupBy(order_col).agg(value.alias("__v")).withColumn(num, order_num)
    splits = _bounds(per_key, num, buckets)
    bucketed = Bucketizer(
        splits=splits, inputCol=num, outputCol="__bucket", handleInvalid="keep"
    ).transform(per_key)
    in_bucket = Window.partitionBy("__bucket").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = bucketed.withColumn("__local", total("__v").over(in_bucket))
    # One row per bucket: a global window over it is bounded by their number.
    per_bucket = bucketed.groupBy("__bucket").agg(total("__v").alias("__all"))
    carry = per_bucket.withColumn(
        "__carry",
        total("__all").over(
            Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select("__bucket", "__carry")
    marks = local.join(F.broadcast(carry), "__bucket", "left").select(
        F.col(order_col),
        combine(F.col("__local"), F.col("__carry")).alias(out_col),
    )
    return skew_join(df, marks, [order_col], how="left")


def max_before(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str,
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``out_col``: max of ``value_col`` over rows with smaller ``order_col``.

    Rows sharing an ``order_col`` value do not see each other. Nulls in
    ``value_col`` are ignored; the first rows get null. ``order_col`` must
    be a date, a timestamp or a number.
    """
    return _before(df, order_col, F.max(value_col), F.max, F.greatest, out_col, buckets)


def count_before(df: DataFrame, order_col: str, out_col: str, *, buckets: int | None = None) -> DataFrame:
    """Add ``out_col``: the number of rows with a smaller ``order_col``, 0 for the
    first ones. Rows sharing a value get the same number. ``order_col`` must be a
    date, a timestamp or a number without nulls."""
    both = lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    return _before(df, order_col, F.count(F.lit(1)), F.sum, both, out_col, buckets)
