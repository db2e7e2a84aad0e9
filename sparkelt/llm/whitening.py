"""Embeddings projected on their leading principal components, each scaled to
unit variance.

Entries become whole numbers first. Sums and products of whole numbers that are
centred are exact in any order, so the covariance does not depend on how rows
are spread over tasks. One square matrix of the embedding's dimensions reaches
the driver, whatever the number of rows; its eigenvectors go out to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from sparkelt.llm.eigen import leading_eigenpairs
from sparkelt.llm.scratch import Scratch

COMPONENTS = 16
# Steps of an entry that stay apart, and a number that makes entries positive.
SCALE, OFFSET = 64, 1_000_000
# Entries from here on are no measurements, and their sums would not fit.
TOO_LARGE = float(1 << 40)
# A direction with less than this share of the greatest variance has none.
NO_VARIANCE = 1e-12

_OUT = [
    StructField("component", IntegerType()),
    StructField("n", LongType()),
    StructField("deviation", LongType()),
    StructField("whitened", DoubleType()),
    StructField("explained", DoubleType()),
    StructField("identity_error", DoubleType()),
]


def whole_entries(vector: Column) -> Column:
    """The entries as whole numbers; null if the vector is null or empty, or if
    an entry is null, not finite or too large."""
    sound = lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < TOO_LARGE), F.lit(False))
    usable = (F.size(vector) > 0) & F.forall(vector, sound)
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE).cast("long") + OFFSET))


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _products(centre: np.ndarray):
    """Sums of products of all pairs of centred dimensions, one matrix per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centre), len(centre)))
        for batch in batches:
            x = (_matrix(batch.column("x"), len(centre)) - centre).astype(np.float64)
            total += x.T @ x
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_pydict({"i": i.ravel(), "j": j.ravel(), "v": total.ravel()})

    return run


def covariance(x: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """Covariance of the vectors in column ``x``, with divisor ``n``.

    They are centred on the whole number next to the mean; what is left of the
    mean, at most a half, is taken off the products."""
    centre = np.array([round(int(s) / n) for s in sums], np.int64)
    rest = (sums - n * centre) / n
    parts = x.mapInArrow(_products(centre), "i long, j long, v double").groupBy("i", "j").agg(F.sum("v").alias("v"))
    out = np.zeros((len(sums), len(sums)))
    for i, j, v in parts.collect():  # dimensions squared, not rows
        out[i, j] = v / n
    return out - np.outer(rest, rest)


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Exact squared distance from the mean, times n squared; null beyond 64 bits."""
    apart = x * n - sums
    near = (apart.astype(np.float64) ** 2).sum(1)
    exact = (apart * apart).sum(1)
    return [int(e) if size < 2**62 else _within_long(row) for e, size, row in zip(exact, near, apart)]


def _within_long(apart: np.ndarray) -> int | None:
    total = sum(int(a) ** 2 for a in apart)
    return total if total < 2**63 else None


def _project(n: int, sums: np.ndarray, axes: np.ndarray, explained: np.ndarray, error: float, names: list[str]):
    """Every row times every component; ``axes`` are scaled to unit variance."""
    k = len(axes)
    centre = sums // n
    shift = (sums - n * centre) / n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), len(sums))
            whitened = (x - centre - shift) @ axes.T
            rows = np.repeat(np.arange(len(x)), k)
            deviation = pa.array(_deviations(x, n, sums), pa.int64())
            columns = [
                batch.column("vec_id").take(pa.array(rows)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(rows), n)),
                deviation.take(pa.array(rows)),
                pa.array(whitened.ravel()),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(rows), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return run


def whitened_embeddings(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per usable row of ``vectors`` and component: vec_id, component
    (from 1, by falling variance), n (different vectors that the components were
    fitted on), deviation (n squared times the squared distance from the mean,
    exact; null if it exceeds 64 bits), whitened, explained (share of the total
    variance) and identity_error (greatest difference between the covariance of
    the whitened vectors and the identity).

    Rows whose vector is null, empty, or holds an entry that is null, not finite
    or beyond 2**40 drop out, as do vectors of another length than most. Equal vectors
    count once in the fit, and each gets its rows. Directions without variance
    are no components, so a table without two different vectors gives no rows.
    Other columns are ignored.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "whitening")
    id_field = StructField("vec_id", vectors.schema["vec_id"].dataType)
    schema = StructType([id_field, *_OUT])
    rows = scratch.save(vectors.select("vec_id", whole_entries(F.col(vector)).alias("x")).where("x IS NOT NULL"), "rows")
    fit = scratch.save(rows.select("x").distinct(), "fit")
    # One row per length and dimension.
    entries = fit.select(F.size("x").alias("width"), F.posexplode("x").alias("i", "v"))
    stats = entries.groupBy("width", "i").agg(F.count(F.lit(1)).alias("n"), F.sum("v").alias("s")).collect()
    if not stats:
        return spark.createDataFrame([], schema)
    n, width = max((r.n, r.width) for r in stats)
    sums = np.array([r.s for r in sorted(stats) if r.width == width], np.int64)
    of_width = F.size("x") == width
    v = covariance(fit.where(of_width), n, sums)
    values, axes = leading_eigenpairs(v, components)
    there = values > NO_VARIANCE * max(values[0], 0)
    if not there.any() or n < 2:
        return spark.createDataFrame([], schema)
    values, axes = values[there], axes[there]
    scaled = axes / np.sqrt(values)[:, None]
    error = float(np.abs(scaled @ v @ scaled.T - np.eye(len(scaled))).max())
    names = schema.fieldNames()
    return rows.where(of_width).mapInArrow(_project(n, sums, scaled, values / np.trace(v), error, names), schema)
