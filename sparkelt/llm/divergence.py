"""How far the sources of a language differ in the words they use.

Every (language, source) group gives each common term of its language a smoothed
share. The distance of two groups is the sum of the differences of their shares
over all those terms, most of which neither group has. It is found without ever
writing out a pair of groups per term:

* Terms are dealt into shards. A shard holds, for each of its terms, the groups
  that have it (the term-major index), and the share that every group of the
  language gives to a term it lacks (its baseline).
* Group by group, the shard takes the terms of the group and scatters them
  through the index into one dense row, with a place for every other group. A
  term that the other group lacks counts by its baseline.
* Only these rows leave the shard, and are added up over the shards.

All shares are whole numbers, so results are exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkelt.llm.scratch import Scratch
from sparkelt.operators.skew import skew_join

MIN_DOCUMENTS = 30
TOP_TERMS = 50
# Added to every count, and the whole that shares are parts of.
SMOOTHING, WHOLE = 5, 1_000_000_000
# Entries of the term-major index that one task takes.
SHARD_POSTINGS = 50_000
# Counts held in a worker before they are handed on.
_HELD = 500_000

# Upper-case letters become lower case, other ASCII bytes but letters a blank.
# Bytes from 0x80 on belong to letters beyond ASCII and stay.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))

GROUP = ["lang", "source"]
_COUNTS = "lang string, source string, term string, n long, documents long"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term per group, added up in the task.
    Each group also has a row without a term, so that it shows if it has none."""
    held: dict = defaultdict(lambda: [0, 0])

    def handed_on() -> pa.RecordBatch:
        lang, source, term = zip(*held)
        n, documents = zip(*held.values())
        held.clear()
        columns = [pa.array(lang, pa.string()), pa.array(source, pa.string()), pa.array(term, pa.binary()).cast(pa.string())]
        return pa.RecordBatch.from_arrays([*columns, pa.array(n), pa.array(documents)], names=_COUNTS.split()[::2])

    for batch in batches:
        for lang, source, text in zip(batch.column("lang"), batch.column("source"), batch.column("text")):
            lang, source = lang.as_py(), source.as_py()
            held[lang, source, None][1] += 1
            for term, n in Counter(text.as_buffer().to_pybytes().translate(_FOLD).split()).items():
                count = held[lang, source, term]
                count[0] += n
                count[1] += 1
            if len(held) > _HELD:
                yield handed_on()
    if held:
        yield handed_on()


def _share(count: str, total: str) -> Column:
    """The smoothed share of a term that has ``count`` of ``total`` occurrences,
    in a language of ``terms`` terms; 0 where the language has none."""
    part = f"CAST({WHOLE} AS DECIMAL(10, 0)) * CAST({count} + {SMOOTHING} AS DECIMAL(19, 0))"
    return F.expr(f"CASE WHEN terms > 0 THEN 1 + ({part}) div CAST({total} + {SMOOTHING} * terms AS DECIMAL(19, 0)) ELSE 0L END")


def _against_baselines(shares: np.ndarray, base: np.ndarray) -> np.ndarray:
    """For each baseline, the sum of its differences to all ``shares``."""
    shares = np.sort(shares)
    sums = np.append(0, np.cumsum(shares))
    below = np.searchsorted(shares, base)
    return sums[-1] - 2 * sums[below] + base * (2 * below - len(shares))


def _scatter(key: tuple, rows: pa.Table) -> pa.Table:
    """The part that the terms of one shard have in the distance of each two
    groups of the language.

    Two groups with baselines x and y are |x - y| apart in every term. A term
    that one of them has corrects this, and one that both have does so again.
    Rows without a term list the groups with their baselines.
    """
    term = rows.column("term").combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy()
    group, share, terms = (rows.column(c).to_numpy() for c in ("group", "share", "terms"))
    lists = np.flatnonzero(term < 0)
    lists = lists[np.argsort(group[lists])]
    groups, base = group[lists], share[lists]
    everywhere = terms[lists] if key[1].as_py() == 0 else np.zeros(len(lists), np.int64)

    # The term-major index: which groups have a term, and with what share.
    index = np.argsort(term, kind="stable")[len(lists) :]
    owner, share, term = np.searchsorted(groups, group[index]), share[index], term[index]
    begin = np.searchsorted(term, term)
    length = np.searchsorted(term, term, "right") - begin
    by_owner = np.argsort(owner, kind="stable")
    cuts = np.searchsorted(owner[by_owner], np.arange(len(groups) + 1))

    block = max(1, _HELD // max(1, len(groups)))  # terms scattered at once
    ones, others, values = [], [], []
    for g, own in enumerate(base):
        mine, apart = by_owner[cuts[g] : cuts[g + 1]], np.abs(own - base)
        alone = _against_baselines(share[mine], base) - apart * len(mine)
        row = np.zeros(len(base), np.int64)
        for i in range(0, len(mine), block):
            part = mine[i : i + block]
            ends = np.cumsum(length[part])
            near = np.repeat(begin[part] - ends + length[part], length[part]) + np.arange(ends[-1])
            peer, p, q = owner[near], np.repeat(share[part], length[part]), share[near]
            np.add.at(row, peer, np.abs(p - q) - np.abs(p - base[peer]) - np.abs(own - q) + apart[peer])
        # What holds for both directions is counted in the row of the first.
        row = alone + np.where(np.arange(len(base)) > g, row + apart * everywhere, 0)
        ones.append(np.minimum(groups[g], groups))
        others.append(np.maximum(groups[g], groups))
        values.append(row)
    one, other, value = (np.concatenate(c) if c else np.zeros(0, np.int64) for c in (ones, others, values))
    different = one != other
    return pa.table({"one": one[different], "other": other[different], "value": value[different]})


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    """``rows`` (lang, source, item, value) ranked within their group."""
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    return rows.select(*GROUP, F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def source_divergence(
    docs: DataFrame, *, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS, shard_postings: int = SHARD_POSTINGS
) -> DataFrame:
    """How the (lang, source) groups of ``docs`` differ, ranked by ``value``.

    Part ``pair``: the distance to each other source (``item``) of the language,
    over all terms in at least ``min_documents`` documents of the language. Part
    ``term``: the ``top`` terms that the group uses more than its language does.

    Terms are runs of letters, and of any characters beyond ASCII, with A to Z in
    lower case. Null lang, source and text count as empty; an empty language is
    one like the others. Every row counts, repeated ones too. Groups without
    terms are listed with their distances, which are 0 in a language without
    common terms. An empty table gives no rows, and other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "divergence")
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = texts.mapInArrow(_count_terms, _COUNTS).groupBy(*GROUP, "term")
    counts = scratch.save(counts.agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")), "counts")

    common = counts.where("term IS NOT NULL").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("found_in"))
    common = scratch.save(common.where(F.col("found_in") >= min_documents).drop("found_in"), "common")
    postings = scratch.save(counts.drop("documents").join(common, ["lang", "term"]), "postings")
    langs = common.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = postings.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    groups = counts.where("term IS NULL").select(*GROUP).join(totals, GROUP, "left").join(langs, "lang", "left").na.fill(0)
    groups = groups.withColumn("group", F.monotonically_increasing_id()).withColumn("base", _share("0", "total"))
    groups = scratch.save(groups, "groups")

    shared = skew_join(postings, groups, GROUP).withColumn("share", _share("n", "total"))
    more = (F.col("share") - _share("lang_n", "lang_total")).alias("value")
    terms = _ranked(shared.select(*GROUP, F.col("term").alias("item"), more).where("value > 0"), "term").where(F.col("rank") <= top)

    shards = max(1, -(-postings.count() // shard_postings))
    index = shared.select("lang", F.pmod(F.xxhash64("term"), F.lit(shards)).cast("int").alias("shard"), "group", "term", "share", F.lit(0).cast("long").alias("terms"))
    listed = groups.select("lang", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "group", F.lit(None).cast("string").alias("term"), F.col("base").alias("share"), "terms")
    parts = index.union(listed).groupBy("lang", "shard").applyInArrow(_scatter, "one long, other long, value long")
    distances = parts.groupBy("one", "other").agg(F.sum("value").alias("value"))
    both_ways = distances.union(distances.select("other", "one", "value"))
    named = groups.select(F.col("group").alias("one"), *GROUP).join(both_ways, "one")
    peers = groups.select(F.col("group").alias("other"), F.col("source").alias("item"))
    return _ranked(named.join(peers, "other"), "pair").union(terms)
