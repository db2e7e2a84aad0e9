"""Merging new rows into stored tables by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sparkelt.operators.latest import pick_per_key


def merge_latest(stored: DataFrame, batch: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Stored rows merged with a batch: per key, the greatest row wins.

    The merge is associative, commutative and idempotent, so merging a
    batch twice, or several batches at once, gives the same table as
    merging them one at a time in order.
    """
    return pick_per_key(stored.unionByName(batch.select(*stored.columns)), keys, order_by)


def replace_by_key(stored: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows whose key is not in ``updates``, plus all of ``updates``.

    Keys compare null-safely, so a null key replaces a null key.
    """
    cond = [stored[k].eqNullSafe(updates[k]) for k in keys]
    kept = stored.join(updates.select(*keys), cond, "left_anti")
    return kept.unionByName(updates.select(*stored.columns))
