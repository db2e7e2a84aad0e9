"""Documents whose texts are equal once runs of white space are one space.

Texts are cut into pieces, and a piece is hashed as a polynomial over its bytes
modulo a prime. Such hashes combine: moved up by the number of bytes that follow
a piece, the hashes of all pieces add up to that of the whole text. So the
pieces of a huge document are hashed in any order, on any machine, and meet only
as a few numbers.

Equal fingerprints are not taken on trust. The pieces that stand at the same
place in texts of one fingerprint stream through an aggregation that keeps the
least and the greatest; all are equal exactly if those two are. A group of
copies, however large, is reduced to one piece per task before it is shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sparkelt.llm.hashing import row_slices
from sparkelt.llm.scratch import Scratch
from sparkelt.operators.skew import skew_join

# Bytes of a text that are hashed and compared as one piece.
PIECE_BYTES = 1 << 20
# The two greatest primes below 2**31, each with a base of its own. Products of
# two remainders stay within 64 bits.
MODULI = (2_147_483_647, 2_147_483_629)
BASES = (1_103_515_245, 1_664_525_123)

KEY = ["size", "one", "two"]
_powers: dict[tuple[int, int], np.ndarray] = {}


def _power_table(base: int, modulus: int, n: int) -> np.ndarray:
    """The powers 0 to ``n - 1`` of ``base``, doubling the table at each step."""
    table = _powers.get((base, modulus), np.ones(1, np.int64))
    while len(table) < n:
        table = np.concatenate([table, table * pow(base, len(table), modulus) % modulus])
    _powers[base, modulus] = table
    return table


def _shifts(base: int, modulus: int, by: np.ndarray) -> np.ndarray:
    """``base`` to the power of each of ``by``, by repeated squaring."""
    out, square, by = np.ones(len(by), np.int64), base, by.copy()
    while by.any():
        out = np.where(by & 1, out * square % modulus, out)
        square, by = square * square % modulus, by >> 1
    return out


def piece_hashes(pieces: pa.Array, after: np.ndarray, base: int, modulus: int) -> np.ndarray:
    """Hash of each piece, moved up by the ``after`` bytes that follow it."""
    if not len(pieces):
        return np.zeros(0, np.int64)
    pieces = pieces.cast(pa.large_binary())
    _, offsets, data = pieces.buffers()
    ends = np.frombuffer(offsets, np.int64)[pieces.offset : pieces.offset + len(pieces) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    out = np.empty(len(pieces), np.int64)
    for i, j in row_slices(ends):
        off = ends[i : j + 1] - ends[i]
        left = np.repeat(off[1:], np.diff(off)) - np.arange(off[-1]) - 1
        table = _power_table(base, modulus, int(np.diff(off).max()) + 1)
        sums = np.zeros(off[-1] + 1, np.int64)
        np.cumsum((data[ends[i] : ends[j]] + np.int64(1)) * table[left], out=sums[1:])
        out[i:j] = (sums[off[1:]] - sums[off[:-1]]) % modulus
    return out * _shifts(base, modulus, after) % modulus


def _hash_column(moduli: tuple[int, int]):
    @F.arrow_udf(StructType([StructField("one", LongType()), StructField("two", LongType())]))
    def hashed(content: pa.Array, after: pa.Array) -> pa.Array:
        after = after.to_numpy(zero_copy_only=False)
        hashes = [pa.array(piece_hashes(content, after, b, m)) for b, m in zip(BASES, moduli)]
        return pa.StructArray.from_arrays(hashes, ["one", "two"])

    return hashed


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null is empty."""
    # A single space is left alone, which spares most of the replacing.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")


def _pieces(docs: DataFrame, text: str, piece_bytes: int, moduli: tuple[int, int]) -> DataFrame:
    """Every text in pieces, with the hash of each and its place in the text."""
    whole = docs.select("row", "doc_id", normalised(F.col(text)).cast("binary").alias("whole"))
    starts = F.sequence(F.lit(0), F.greatest(F.octet_length("whole") - 1, F.lit(0)), F.lit(piece_bytes))
    cut = whole.select("*", F.octet_length("whole").alias("size"), F.explode(starts).alias("start"))
    cut = cut.select(
        "row",
        "doc_id",
        "size",
        "start",
        F.when(F.col("start") == 0, F.sha2("whole", 256)).alias("sha256"),
        F.expr(f"substring(whole, start + 1, {piece_bytes})").alias("content"),
        F.greatest(F.col("size") - F.col("start") - piece_bytes, F.lit(0)).cast("long").alias("after"),
    )
    return cut.withColumn("hash", _hash_column(moduli)("content", "after"))


def _with_fingerprints(pieces: DataFrame, moduli: tuple[int, int]) -> DataFrame:
    """``pieces`` with the fingerprint of their whole text on each. Only texts of
    several pieces have anything to combine."""
    alone = F.col("size") <= F.octet_length("content")
    combined = pieces.where(~alone).groupBy("row").agg(
        *[(F.sum(f"hash.{name}") % modulus).alias(name) for name, modulus in zip(KEY[1:], moduli)]
    )
    return pieces.where(alone).select("*", "hash.one", "hash.two").unionByName(
        pieces.where(~alone).join(combined, "row").select(*pieces.columns, "one", "two")
    )


def _told_apart(pieces: DataFrame, scratch: Scratch) -> DataFrame | None:
    """Which of the texts with equal fingerprints are equal: ``row`` and
    ``content_class`` of every text whose fingerprint different texts share, or
    None if there is no such fingerprint."""
    places = pieces.groupBy(*KEY, "start").agg(F.min("content").alias("least"), F.max("content").alias("greatest"))
    shared = scratch.save(places.where("least != greatest").select(*KEY).distinct(), "shared")
    if shared.isEmpty():
        return None
    # Number the different pieces of each place; equal texts have equal numbers.
    doubtful = pieces.join(shared, KEY, "left_semi").select("row", *KEY, "start", "content")
    distinct = doubtful.select(*KEY, "start", "content").distinct().withColumn("number", F.monotonically_increasing_id())
    numbered = doubtful.join(scratch.save(distinct, "distinct"), [*KEY, "start", "content"])
    return numbered.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "number"))).alias("content_class"))


def exact_copies(
    docs: DataFrame, text: str = "text", *, piece_bytes: int = PIECE_BYTES, moduli: tuple[int, int] = MODULI
) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id (the least doc_id among equal
    texts), group_size, kept and text_sha256 (of the normalised text).

    Null and empty texts are equal to each other. Repeated rows, also with the
    same id or none, count one by one, and one of them is kept; a row with an id
    goes before one without. Other columns are ignored, and an empty table gives
    no rows. Smaller ``moduli`` make fingerprints clash more often, which costs
    time but no correctness.
    """
    scratch = Scratch(docs.sparkSession, "exact_copies")
    rows = docs.select("doc_id", text).withColumn("row", F.monotonically_increasing_id())
    pieces = _with_fingerprints(scratch.save(_pieces(rows, text, piece_bytes, moduli), "pieces"), moduli)
    texts = pieces.where("start = 0").select("row", "doc_id", *KEY, "sha256")
    key = list(KEY)
    classes = _told_apart(pieces, scratch)
    if classes is not None:
        texts, key = texts.join(classes, "row", "left"), [*KEY, "class"]
        texts = texts.withColumn("class", F.coalesce(F.to_json("content_class"), F.lit("")))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    groups = texts.groupBy(*key).agg(first, F.count(F.lit(1)).alias("group_size"))
    return skew_join(texts, groups, key).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        F.col("sha256").alias("text_sha256"),
    )
