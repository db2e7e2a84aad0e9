"""As-of join: each row with the latest earlier row of another table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(
    left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, within_seconds: int, *, tie: str | None = None
) -> DataFrame:
    """``left`` with the columns of the latest row of ``right`` that has the same
    ``key``, is not later, and is less than ``within_seconds`` older; of equally
    late ones, that with the greatest ``tie``.

    Every row of ``left`` comes back once; without such a row, or with a null key
    or time, the columns of ``right`` are null. Time is cut into spans as long as
    the tolerance. Rows of ``right`` count in their own span and the next, so each
    key and span is merged apart: no pair of rows is written out, and a busy key
    is spread over its spans.
    """
    micros = within_seconds * 1_000_000
    added = [c for c in right.columns if c != key]
    order = [right_time] + ([tie] if tie else [])
    order += [c for c in added if c not in order]
    at = F.unix_micros(F.col(left_time))
    rows = left.select(
        F.col(key).alias("key"), at.alias("at"), F.floor(at / micros).alias("span"), F.struct(*left.columns).alias("row")
    )
    at = F.unix_micros(F.col(right_time))
    span = F.floor(at / micros)
    # The struct compares by time first, then by the tie, so that its running
    # maximum is the row to take.
    events = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(key).alias("key"), at.alias("at"), F.explode(F.array(span, span + 1)).alias("span"), F.struct(*order).alias("found")
    )
    usable = F.col("key").isNotNull() & F.col("at").isNotNull()
    # A range frame takes in what happens at the very same time.
    earlier = Window.partitionBy("key", "span").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    merged = rows.where(usable).unionByName(events, allowMissingColumns=True).withColumn("last", F.max("found").over(earlier))
    recent = F.col("at") - F.unix_micros(f"last.{right_time}") < micros
    matched = merged.where("row IS NOT NULL").select("row", F.when(recent, F.col("last")).alias("last"))
    unmatched = rows.where(~usable).select("row", F.lit(None).cast(matched.schema["last"].dataType).alias("last"))
    return matched.unionByName(unmatched).select("row.*", *[F.col(f"last.{c}").alias(c) for c in added])
