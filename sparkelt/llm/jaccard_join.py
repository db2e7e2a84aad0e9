"""Join of documents whose sets of word n-grams overlap (Jaccard similarity).

1. Equal texts form one class, found by digest; the smallest id stands for it.
2. Every class gets MinHash values in bands. Two sets of similarity ``s`` agree
   in a band of ``r`` values with probability ``s**r``; the number of bands is
   chosen so that pairs at the threshold meet in some band with the target
   recall. The shuffle is on band hashes, and each class is tied to the
   smallest class of its band, not to every other one.
3. Tied classes travel together and are compared on their full n-gram sets, in
   square tiles of bounded size, so a group of any size is spread over tasks.
   A tile returns one row per text and the links that connect it, never pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from sparkelt.llm.components import connected_components, local_roots
from sparkelt.llm.hashing import U64, mix, row_slices, shingles, utf8, words
from sparkelt.llm.scratch import Scratch

NGRAM = 5
SIMILARITY = 0.8
RECALL = 0.9999
BAND_ROWS = 5
# Texts and bytes of one side of a comparison tile.
TILE_TEXTS = 512
TILE_BYTES = 8 << 20


def band_count(similarity: float, rows: int, recall: float) -> int:
    """Bands of ``rows`` values that find a pair at ``similarity`` with ``recall``."""
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - min(similarity, 0.999999) ** rows)))


def _band_hashes(ngram: int, rows: int, bands: int):
    seeds = np.random.default_rng(20).integers(0, 2**32, (2, rows * bands), dtype=np.uint32)
    flip, factor = seeds[0], seeds[1] | np.uint32(1)
    number = np.arange(1, bands + 1, dtype=U64)

    @F.arrow_udf(ArrayType(LongType()))
    def hashes(texts: pa.Array) -> pa.Array:
        data, off = utf8(texts)
        values, sizes = [], np.zeros(len(texts), np.int64)
        for i, j in row_slices(off):
            _, _, h, row = words(data[off[i] : off[j]], off[i : j + 1] - off[i])
            grams, row = shingles(h, row, ngram)
            if not len(grams):
                continue
            begin = np.flatnonzero(np.diff(row, prepend=-1))
            low = (grams >> U64(32)).astype(np.uint32)
            least = np.empty((len(begin), rows * bands), np.uint32)
            for k in range(rows * bands):
                least[:, k] = np.minimum.reduceat((low ^ flip[k]) * factor[k], begin)
            key = np.broadcast_to(number, (len(begin), bands)).copy()
            for k in range(rows):
                key = mix(key * U64(0x9E3779B97F4A7C15) + least[:, k::rows])
            values.append(key.ravel().view(np.int64))
            sizes[i + row[begin]] = bands
        flat = np.concatenate(values) if values else np.zeros(0, np.int64)
        return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), flat)

    return hashes


def _overlaps(grams: np.ndarray, row: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sizes of ``n`` sets and of all their pairwise intersections.

    Elements that only one set has are counted but not multiplied; the others
    are multiplied in column blocks, so memory does not grow with the texts.
    """
    order = np.lexsort((row, grams))
    grams, row = grams[order], row[order]
    fresh = np.ones(len(grams), bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])
    grams, row = grams[fresh], row[fresh]
    sizes = np.bincount(row, minlength=n)
    column = np.cumsum(np.diff(grams, prepend=grams[:1]) != 0)
    shared = np.bincount(column, minlength=1)[column] > 1
    column, row = column[shared], row[shared]
    common = np.zeros((n, n), np.float32 if sizes.max(initial=0) < 1 << 24 else np.float64)
    if len(column):
        column = np.cumsum(np.diff(column, prepend=column[0]) != 0)
        width = max(64, (4 << 20) // n)
        for a in range(0, int(column[-1]) + 1, width):
            i, j = np.searchsorted(column, [a, a + width])
            member = np.zeros((n, min(width, int(column[-1]) + 1 - a)), common.dtype)
            member[row[i:j], column[i:j] - a] = 1
            common += member @ member.T
    return sizes, common


def _compare_tile(ngram: int, similarity: float):
    def compare(tile: pa.Table) -> pa.Table:
        order = np.argsort(tile["id"].to_numpy(), kind="stable")
        tile = tile.take(order)
        ids, copies = tile["id"].to_numpy(), tile["copies"].to_numpy()
        block, one, other = (tile[c].to_numpy() for c in ("block", "one", "other"))
        data, off = utf8(tile["text"])
        _, _, h, row = words(data, off)
        grams, row = shingles(h, row, ngram)
        sizes, common = _overlaps(grams, row, len(ids))
        union = sizes[:, None] + sizes[None, :] - common
        linked = (common >= similarity * union - 1e-6) & (common > 0)
        np.fill_diagonal(linked, False)
        if one[0] != other[0]:  # pairs inside a block belong to its own tile
            linked &= block[:, None] != block[None, :]
        return pa.table({"id": ids, "links": (linked @ copies).astype(np.int64), "root": ids[local_roots(linked)]})

    return compare


def jaccard_join(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    ngram: int = NGRAM,
    similarity: float = SIMILARITY,
    recall: float = RECALL,
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """Link documents whose n-gram sets have at least ``similarity``.

    Returns one row per id: ``doc_id``; ``class_id``, the smallest id that the
    document reaches over links; ``n_links``, the other documents it is linked
    to directly, copies included; ``copy_of``, the smallest id of its exact
    text, case aside.

    Text is lower-cased and split at ASCII white space. A text of fewer than
    ``ngram`` words is one n-gram. Null, empty and blank texts link with
    nothing. Rows with a null id are left out; if an id repeats, its smallest
    text counts. An empty table gives no rows. Other columns are ignored.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "jaccard-join")
    text = F.lower(F.col(text_column))
    docs = documents.select(F.col(id_column).cast("long").alias("id"), text.alias("text")).where("id is not null")
    bands = band_count(similarity, band_rows, recall)
    prints = docs.select(
        "id", F.unhex(F.md5("text")).alias("digest"), _band_hashes(ngram, band_rows, bands)("text").alias("bands")
    ).withColumn("digest", F.when(F.size("bands") > 0, F.col("digest")))
    prints = scratch.save(prints, "prints")

    one_text = prints.groupBy("id").agg(F.min("digest").alias("digest"))
    members = scratch.save(one_text, "members")
    classes = members.where("digest is not null").groupBy("digest").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")
    )
    classes = scratch.save(classes, "classes")

    keys = prints.join(classes.select("id", "digest"), ["id", "digest"], "left_semi").select(
        "id", F.explode("bands").alias("band")
    )
    firsts = keys.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    ties = keys.join(firsts.hint("rebalance"), "band").select(F.col("id").alias("a"), F.col("first").alias("b"))
    groups = scratch.save(connected_components(ties, scratch), "groups")

    tiles = _tiles(docs, classes, groups, scratch)
    found = tiles.groupBy("component", "one", "other").applyInArrow(
        _compare_tile(ngram, similarity), "id long, links long, root long"
    )
    found = scratch.save(found, "found")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    joined = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")), scratch)

    by_class = (
        classes.join(links, "id", "left")
        .join(joined.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "digest",
            F.col("id").alias("copy_of"),
            F.coalesce("component", "id").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    return members.join(by_class.hint("rebalance"), "digest", "left").select(
        F.col("id").alias("doc_id"),
        F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("copy_of", "id").alias("copy_of"),
    )


def _tiles(docs: DataFrame, classes: DataFrame, groups: DataFrame, scratch: Scratch) -> DataFrame:
    """The texts of each group, copied to the tiles that compare its blocks. The
    tiles of a large group are dealt over tasks, not left where the group is."""
    chosen = classes.join(groups.withColumnRenamed("node", "id"), "id")
    texts = docs.join(chosen, "id").where(F.unhex(F.md5("text")) == F.col("digest"))
    texts = scratch.save(texts.drop("digest").dropDuplicates(["id"]), "texts")
    sizes = texts.groupBy("component").agg(
        F.greatest(
            F.ceil(F.count(F.lit(1)) / TILE_TEXTS), F.ceil(F.sum(F.octet_length("text")) / TILE_BYTES), F.lit(1)
        ).alias("blocks")
    )
    placed = texts.join(sizes.hint("rebalance"), "component").withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks"))
    )
    partner = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("partner")
    return placed.select("component", "id", "copies", "text", "block", partner).select(
        "component",
        "id",
        "copies",
        "text",
        "block",
        F.least("block", "partner").alias("one"),
        F.greatest("block", "partner").alias("other"),
    ).repartition("component", "one", "other")
