"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the vectors again and again by a random direction near the
median; vectors close to the cut go to both sides. Vectors that are nearly
parallel share a leaf in most trees. Dense groups are not split: each is a leaf of
its own, together with everything that can link with it. All vectors of a leaf are compared, in square
tiles of bounded size, so a leaf of any size is spread over tasks. A vector
carries the list of its leaves, and a pair counts in the first leaf it shares
only. Tiles therefore return one row per vector, never pairs, and links add up.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from sparkelt.llm.components import connected_components, local_roots
from sparkelt.llm.scratch import Scratch, drawn_by

MIN_COSINE = 0.95
TREES = 8
# Vectors that the cuts are fitted on, at most about this many; every vector is
# indexed.
SAMPLE_ROWS = 20_000
LEAF_VECTORS = 400
# Share of a node's vectors on each side of its cut that go both ways.
SPILL = 0.06
# A cut is left out if more than this share of its node would go both ways.
IDLE_CUT = 0.42
# Sampled vectors that a dense group shows at least, and how many times its core
# its ball may hold.
HUB_SAMPLE = 10
HUB_BALL = 4
TILE_VECTORS = 1_000


class Hubs:
    """Centres of dense groups. A cut through such a group would part many linked
    pairs, so the group is compared whole: its core is all within the linked
    angle of the centre, and whatever links with the core is within twice that
    angle, which is the hub's ball."""

    def __init__(self, sample: np.ndarray, rows: int, *, min_cosine: float) -> None:
        self.core = min_cosine
        # Vectors on the rim of a ball stay in it despite rounding.
        self.ball = (2 * min_cosine**2 - 1 if min_cosine > 0 else -1.0) - 1e-9
        least = max(HUB_SAMPLE, LEAF_VECTORS * len(sample) / max(rows, 1))
        free = np.ones(len(sample), bool)
        near = self._linked(sample, sample)
        centres = []
        while len(sample) and near.max() >= least:
            pick = int(near.argmax())
            centre = sample[pick]
            for _ in range(3):  # move to the middle of the group
                middle = sample[free & (sample @ centre >= self.core)].sum(0)
                centre = middle / np.linalg.norm(middle) if middle.any() else centre
            along = sample @ centre
            taken = free & (along >= self.core)
            near[pick] = 0
            # A ball much larger than its core costs more than cuts do.
            if taken.sum() >= least and (along >= self.ball).sum() <= HUB_BALL * taken.sum():
                centres.append(centre)
                free &= ~taken
                near[taken] = 0
                rest = near > 0
                near[rest] -= self._linked(sample[rest], sample[taken])
        self.centres = np.array(centres).reshape(len(centres), sample.shape[1])

    def _linked(self, some: np.ndarray, others: np.ndarray) -> np.ndarray:
        """How many of ``others`` each of ``some`` links with."""
        parts = [(some[i : i + 500] @ others.T >= self.core).sum(1) for i in range(0, len(some), 500)]
        return np.concatenate([np.zeros(0, np.int64), *parts])

    def place(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row and hub of every ball that holds a row, and which rows are in a core."""
        if not len(self.centres):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(unit), bool)
        along = unit @ self.centres.T
        row, hub = np.nonzero(along >= self.ball)
        return row, hub, (along >= self.core).any(1)


class Forest:
    """Directions per tree and level, and for each node of a level the lower and
    upper end of the band around its cut. Vectors in the core of a hub are in no
    tree, as the hubs' balls hold all their links."""

    def __init__(self, sample: np.ndarray, rows: int, *, min_cosine: float = MIN_COSINE, trees: int = TREES, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        self.hubs = Hubs(sample, rows, min_cosine=min_cosine)
        core = self.hubs.place(sample)[2]
        if len(sample):
            rows = rows * (~core).sum() / len(sample)
        sample = sample[~core]
        depth = max(0, math.ceil(math.log2(max(rows, 1) / LEAF_VECTORS)))
        # Linked vectors are no further apart than the band is wide at least.
        reach = math.sqrt(max(0.0, 2 - 2 * min_cosine)) / 2
        self.directions = rng.standard_normal((trees, depth, sample.shape[1]))
        self.low, self.high = [], []
        for tree in range(trees):
            node = np.zeros(len(sample), np.int64)
            for level in range(depth):
                along = sample @ self.directions[tree, level]
                low, high, cut = (np.zeros(1 << level) for _ in range(3))
                order = np.lexsort((along, node))
                edge = np.searchsorted(node[order], np.arange((1 << level) + 1))
                for k, (a, b) in enumerate(zip(edge, edge[1:])):
                    if b > a:
                        low[k], cut[k], high[k] = np.quantile(along[order[a:b]], [0.5 - SPILL, 0.5, 0.5 + SPILL])
                low, high = np.minimum(low, cut - reach), np.maximum(high, cut + reach)
                # A cut that leaves most vectors on both sides saves nothing.
                both = np.bincount(node[(along > low[node]) & (along <= high[node])], minlength=1 << level)
                size = np.diff(edge)
                idle = (size >= HUB_SAMPLE) & (both > IDLE_CUT * size)
                low[idle] = cut[idle] = high[idle] = np.inf
                self.low.append(low)
                self.high.append(high)
                node = 2 * node + (along > cut[node])
        self.depth = depth

    def leaves(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and leaf number of every leaf of every vector, by row; the balls of
        hubs are the first leaves."""
        row, hub, core = self.hubs.place(unit)
        rows, leaves = [row], [hub]
        outside = np.flatnonzero(~core)
        for tree in range(len(self.directions)):
            row, node = outside, np.zeros(len(outside), np.int64)
            for level in range(self.depth):
                along = (unit @ self.directions[tree, level])[row]
                at = tree * self.depth + level
                left, right = along <= self.high[at][node], along > self.low[at][node]
                node = np.concatenate([2 * node[left], 2 * node[right] + 1])
                row = np.concatenate([row[left], row[right]])
            rows.append(row)
            leaves.append(((tree + 1) << 40) + node)
        row, leaf = np.concatenate(rows), np.concatenate(leaves)
        order = np.lexsort((leaf, row))
        return row[order], leaf[order]


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Unit vectors in double precision from a column of equally long lists."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if not len(vectors):
        return np.zeros((0, 1))
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    x = x / np.abs(x).max(1, keepdims=True)  # squares of very small or large numbers stay in range
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _leaves(forest: Forest):
    @F.arrow_udf(ArrayType(LongType()))
    def leaves(vectors: pa.Array) -> pa.Array:
        row, leaf = forest.leaves(_matrix(vectors))
        off = np.searchsorted(row, np.arange(len(vectors) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(off, leaf)

    return leaves


def _compare_tile(min_cosine: float):
    def compare(tile: pa.Table) -> pa.Table:
        tile = tile.take(np.argsort(tile["id"].to_numpy(), kind="stable"))
        ids, copies, block = (tile[c].to_numpy() for c in ("id", "copies", "block"))
        leaf, one, other = (tile[c][0].as_py() for c in ("leaf", "one", "other"))
        unit = _matrix(tile["vector"])
        linked = unit @ unit.T >= min_cosine
        np.fill_diagonal(linked, False)
        if one != other:
            linked &= block[:, None] != block[None, :]
        own = tile["leaves"].combine_chunks()
        flat, size = own.flatten().to_numpy(), np.diff(own.offsets.to_numpy())
        # A pair that shares an earlier leaf has been counted there.
        earlier = flat < leaf
        row = np.repeat(np.arange(len(ids)), size)[earlier]
        column = np.unique(flat[earlier], return_inverse=True)[1]
        counted = linked
        if len(column):
            member = np.zeros((len(ids), column.max() + 1), np.float32)
            member[row, column] = 1
            counted = linked & (member @ member.T == 0)
        return pa.table({"id": ids, "links": (counted @ copies).astype(np.int64), "root": ids[local_roots(linked)]})

    return compare


def embedding_links(
    embeddings: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    *,
    min_cosine: float = MIN_COSINE,
    trees: int = TREES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Link vectors whose cosine is at least ``min_cosine``, in double precision.

    Returns one row per id: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id it reaches, itself included)
    and ``kept`` (whether that is its own).

    Vectors that are null, empty, zero or hold a null or non-finite number link
    with nothing, and vectors of different lengths do not link. Equal vectors
    are compared once and counted as often as they occur. Rows with a null id
    are left out, the smallest vector of a repeated id counts, an empty table
    gives no rows, and other columns are ignored.
    """
    spark = embeddings.sparkSession
    scratch = Scratch(spark, "embedding-links")
    vector = F.col(vector_column).cast("array<double>")
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = embeddings.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.when(fine, vector).alias("vector")
    )
    rows = scratch.save(rows.groupBy("id").agg(F.min("vector").alias("vector")), "rows")
    classes = rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    classes = scratch.save(classes.withColumn("size", F.size("vector")), "classes")

    parts = []
    # Vectors of one length form an index; a table normally has a single length.
    for size, n in classes.groupBy("size").count().orderBy("size").collect():
        own = classes.where(F.col("size") == size)
        sample = own.where(drawn_by(F.xxhash64("id"), min(1.0, sample_rows / n))).select("vector").toArrow()
        forest = Forest(_matrix(sample["vector"]) if len(sample) else np.zeros((0, size)), n, min_cosine=min_cosine, trees=trees)
        parts.append(own.withColumn("leaves", _leaves(forest)("vector")))
    if not parts:
        return rows.select(F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    indexed = parts[0]
    for more in parts[1:]:
        indexed = indexed.union(more)
    indexed = scratch.save(indexed, "indexed")

    found = _tiles(indexed).groupBy("size", "leaf", "one", "other").applyInArrow(_compare_tile(min_cosine), "id long, links long, root long")
    found = scratch.save(found, "found")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    joined = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")), scratch)
    by_class = classes.join(links, "id", "left").join(joined.withColumnRenamed("node", "id"), "id", "left").select(
        "vector", F.coalesce("component", "id").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return rows.join(by_class.hint("rebalance"), "vector", "left").select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"),
    )


def _tiles(indexed: DataFrame) -> DataFrame:
    """Each vector once for every tile of each of its leaves. The tiles of a large
    leaf are dealt over tasks, not left where the leaf is."""
    placed = indexed.withColumn("leaf", F.explode("leaves"))
    blocks = placed.groupBy("size", "leaf").agg(F.ceil(F.count(F.lit(1)) / TILE_VECTORS).alias("blocks"))
    placed = placed.join(blocks.hint("rebalance"), ["size", "leaf"]).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    partner = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("partner")
    return placed.select("*", partner).select(
        "size", "leaf", "id", "copies", "vector", "leaves", "block",
        F.least("block", "partner").alias("one"), F.greatest("block", "partner").alias("other"),
    ).repartition("size", "leaf", "one", "other")
