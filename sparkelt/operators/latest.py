"""Pick one row per key by an ordering, as a mergeable aggregation.

``max(struct(...))`` is combined map-side before the shuffle, so a key with
very many rows costs one partial row per task instead of one huge group, and
no window sorts all of a key's rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    latest: bool = True,
) -> DataFrame:
    """One row per key: the greatest (or least) row under ``order_by``.

    Rows compare column by column in ``order_by`` order, then by the
    remaining columns in table order; a null compares lowest. The output
    keeps the input's columns and column order.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    ranked = F.struct(*[F.col(c) for c in list(order_by) + rest]).alias("__row")
    agg = F.max(ranked) if latest else F.min(ranked)
    picked = df.groupBy(*keys).agg(agg.alias("__row"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"__row.{c}") for c in df.columns])
