"""Connected components of a graph that no single machine holds.

Alternates two steps until nothing changes: every node hands its larger
neighbours to the smallest node it knows, then every node hands its smaller
neighbours to the smallest of them. Edges never outgrow the input, and the
number of steps grows with the logarithm of the longest chain.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkelt.llm.scratch import Scratch


def _smallest(edges: DataFrame) -> DataFrame:
    """Smallest neighbour of each ``a``. The rebalancing keeps the join that
    follows on two plain shuffles, which adaptive execution can split when
    one node has a large share of the edges."""
    return edges.groupBy("a").agg(F.min("b").alias("low")).hint("rebalance")


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each node of ``edges`` (columns ``a`` and ``b``, any order,
    repeats and self-loops allowed) with the smallest node it reaches.

    Returns ``node`` and ``component``; nodes that only have self-loops and
    edges with a null end are left out.
    """
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    current = scratch.save(edges.where("a != b").select(high, low).distinct(), "edges")
    state = None
    while True:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = _smallest(both).withColumn("low", F.least("a", "low"))
        larger = both.join(near, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        larger = scratch.save(larger, "larger")
        smaller = larger.join(_smallest(larger), "a")
        moved = smaller.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        after = scratch.save(moved.union(smaller.select("a", F.col("low").alias("b"))).distinct(), "edges")
        scratch.drop(larger)
        scratch.drop(current)
        current = after
        # Equal counts and equal order-free hashes mean an unchanged graph.
        now = current.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))"), F.expr("sum(xxhash64(b, a) % 1000003)")).first()
        if now == state or now[0] == 0:
            break
        state = now
    tops = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(tops)


def local_roots(linked: np.ndarray) -> np.ndarray:
    """Smallest position that each position reaches over ``linked``."""
    root = np.arange(len(linked))
    while True:
        near = np.where(linked, root, len(root)).min(1, initial=len(root))
        after = np.minimum(root, near)
        after = after[after]
        if (after == root).all():
            return root
        root = after
