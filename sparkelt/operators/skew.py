"""Equi-joins that stay balanced when one key holds a large share of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def skew_join(large: DataFrame, small: DataFrame, keys: Sequence[str], *, how: str = "inner") -> DataFrame:
    """Join ``large`` to ``small`` on ``keys``; ``how`` is ``inner`` or ``left``.

    Adaptive execution cuts an oversized partition of ``large`` into as many
    parts as its size asks for and reads the matching partition of ``small``
    for each. It can do so only where both sides come straight from a shuffle
    made for the join. If ``small`` ends in an aggregation on the same keys, its
    shuffle would be reused, so the hint sets a balancing one in between.
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_join supports inner and left joins")
    return large.join(small.hint("rebalance"), list(keys), how)
