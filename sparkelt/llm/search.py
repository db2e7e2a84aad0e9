"""Exact top-k search by BM25 over an inverted index in shards.

The index is a table of shards, each a few thousand documents with the postings of
all their words. Queries are searched in blocks of bounded size: every task opens its
shards one after the other and carries the best results of each query along.

Within a shard, many queries are scored together in single precision: words that many
documents have by a product of matrices, the others along their postings. These sums
tell, up to a known rounding error, which documents can be among the best. Only those
are scored again in double precision. Scores use document frequencies and lengths of
the whole corpus, so results of shards merge exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkelt.llm.hashing import row_slices, utf8, words
from sparkelt.llm.scratch import Scratch

TOP = 10
K1, B = 1.2, 0.75
SHARD_DOCUMENTS = 8_192
# A shard being searched takes about 60 bytes a posting in a Python worker, and a
# matrix of up to 64 MB.
SHARD_POSTINGS = 1_000_000
# A shard is one long row. Without these, Parquet keeps a hundred rows in memory before
# it looks at their size, and a reader gets them all at once.
SHARD_FILES = {"parquet.page.size.row.check.min": "1", "parquet.page.size.row.check.max": "1", "parquet.block.size": str(8 << 20)}
# Words of all queries that are searched together; they go to every task.
BLOCK_WORDS = 3_000_000
QUERIES = 128  # scored together
# Words in at least one of so many documents of a shard are scored as a matrix, of at
# most so many words; for rarer ones, following their postings is faster.
COMMON_ONE_IN, COMMON_WORDS = 32, 2_048
WORDS = 4_096  # words of queries whose postings are followed at once

_TO_SPACE = np.arange(256, dtype=np.uint8)
_TO_SPACE[[c for c in range(128) if not chr(c).isalnum()]] = 32


def _distinct_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of a column: first row, then row, word and count of every
    distinct word of a row, and the number of words of each row."""
    data, off = utf8(texts)
    for i, j in row_slices(off):
        _, _, h, row = words(_TO_SPACE[data[off[i] : off[j]]], off[i : j + 1] - off[i])
        order = np.lexsort((h, row))
        h, row = h[order], row[order]
        new = np.ones(len(h), bool)
        new[1:] = (h[1:] != h[:-1]) | (row[1:] != row[:-1])
        at = np.flatnonzero(new)
        yield i, row[at], h[at].view(np.int64), np.diff(at, append=len(h)), np.bincount(row, minlength=j - i)


_SHARD = "documents long, words long, ids binary, lengths binary, vocabulary binary, row binary, word binary, count binary"
_BLOBS = [f.split()[0] for f in _SHARD.split(", ") if f.endswith("binary")]


def _shard(parts: list[tuple]) -> pa.RecordBatch:
    ids, lengths, row, word, count = (np.concatenate(c) for c in zip(*parts))
    vocabulary, word = np.unique(word, return_inverse=True)
    blobs = [ids.astype("<i8"), lengths.astype("<i4"), vocabulary.astype("<i8"), row.astype("<i4"), word.astype("<i4"), count.astype("<i4")]
    arrays = [pa.array([len(ids)]), pa.array([int(lengths.sum())]), *[pa.array([b.tobytes()], pa.binary()) for b in blobs]]
    return pa.RecordBatch.from_arrays(arrays, names=[f.split()[0] for f in _SHARD.split(", ")])


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts, documents, postings = [], 0, 0
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for first, row, word, count, lengths in _distinct_words(batch.column(1)):
            row = (row + documents).astype(np.int32)
            parts.append((ids[first : first + len(lengths)], lengths, row, word, count.astype(np.int32)))
            documents += len(lengths)
            postings += len(row)
            if documents >= SHARD_DOCUMENTS or postings >= SHARD_POSTINGS:
                yield _shard(parts)
                parts, documents, postings = [], 0, 0
    if parts:
        yield _shard(parts)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for vocabulary, word in zip(*(batch.column(c).to_pylist() for c in (0, 1))):
            vocabulary = np.frombuffer(vocabulary, "<i8")
            n = np.bincount(np.frombuffer(word, "<i4"), minlength=len(vocabulary))
            yield from pa.table({"word": vocabulary, "n": n}).to_batches(max_chunksize=100_000)


class _Shard:
    """A shard opened for search: postings by document and by word."""

    def __init__(self, shard: dict, mean_length: float) -> None:
        read = lambda name, kind: np.frombuffer(shard[name], kind)
        self.ids, lengths = read("ids", "<i8"), read("lengths", "<i4")
        self.vocabulary, row, self.word = read("vocabulary", "<i8"), read("row", "<i4"), read("word", "<i4")
        # What a posting adds to the score of its document, for a word of weight 1.
        self.impact = read("count", "<i4").astype(np.float64)
        damping = (K1 * (1 - B + B * lengths / mean_length))[row]
        damping += self.impact
        self.impact *= K1 + 1
        self.impact /= damping
        del damping
        self.begin = _edges(row, len(self.ids))
        self.first = _edges(self.word, len(self.vocabulary))
        order = self.word.astype(np.int64) << 32
        order |= np.arange(len(row))
        order.sort()
        order &= 0xFFFFFFFF
        self.row = row[order]
        self.by_word = self.impact.astype(np.float32)[order]
        del order
        size = np.diff(self.first)
        common = np.flatnonzero(size * COMMON_ONE_IN >= len(self.ids))
        common = common[np.argsort(-size[common], kind="stable")[:COMMON_WORDS]]
        self.column = np.full(len(size), -1, np.int32)
        self.column[common] = np.arange(len(common))
        self.common = np.zeros((len(common), len(self.ids)), np.float32)
        at, each = _ranges(self.first, common)
        self.common[np.repeat(np.arange(len(common)), each), self.row[at]] = self.by_word[at]
        self.weight, self.asked = np.zeros(len(size)), np.zeros(len(size), bool)

    def rough_scores(self, query: np.ndarray, word: np.ndarray, weight: np.ndarray, queries: int) -> np.ndarray:
        """Single-precision scores of all documents, a row for each query."""
        column, weight = self.column[word], weight.astype(np.float32)
        common = column >= 0
        asked = np.zeros((queries, len(self.common)), np.float32)
        asked[query[common], column[common]] = weight[common]
        scores = asked @ self.common
        flat = scores.reshape(-1)
        start, word, weight = query[~common] * len(self.ids), word[~common], weight[~common]
        for i in range(0, len(word), WORDS):
            at, each = _ranges(self.first, word[i : i + WORDS])
            np.add.at(flat, np.repeat(start[i : i + WORDS], each) + self.row[at], self.by_word[at] * np.repeat(weight[i : i + WORDS], each))
        return scores

    def scores(self, documents: np.ndarray, word: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Scores of some documents for one query, summed in the order of their words."""
        self.weight[word], self.asked[word] = weight, True
        begin, end = self.begin[documents], self.begin[documents + 1]
        words = np.concatenate([self.word[i:j] for i, j in zip(begin.tolist(), end.tolist())])
        common = np.flatnonzero(self.asked.take(words))
        ends = np.cumsum(end - begin)
        one = np.searchsorted(ends, common, "right")
        at = common + (end - ends)[one]
        full = np.bincount(one, self.weight[words[common]] * self.impact[at], len(documents))
        self.asked[word] = False
        return full


def _edges(key: np.ndarray, n: int) -> np.ndarray:
    """Where the entries of each of ``n`` keys begin once sorted, and the end."""
    return np.append(0, np.cumsum(np.bincount(key, minlength=n)))


def _ranges(first: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the entries of some words, and how many each has."""
    n = first[word + 1] - first[word]
    return np.repeat(first[word] - (np.cumsum(n) - n), n) + np.arange(n.sum()), n


def _search_shard(shard: _Shard, edge: np.ndarray, word: np.ndarray, weight: np.ndarray, top: int, floor: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Query, ids and scores of all documents that may be among the ``top`` best of
    a query, given that each has results of at least its ``floor`` already. Query ``i``
    has the words from ``edge[i]`` to ``edge[i + 1]``; those below 0 are not in the shard."""
    n, sizes = len(shard.ids), np.diff(edge)
    query, known = np.repeat(np.arange(len(sizes)), sizes), word >= 0
    rough = shard.rough_scores(query[known], word[known], weight[known], len(sizes))
    # A sum of m positive terms is off by less than m + 3 roundings; twice that for
    # the document that sets the bar and the one held against it.
    slack = np.maximum(1 - (sizes + 8) * 2.0**-22, 0)
    bar = floor * slack
    many = np.flatnonzero(np.count_nonzero(rough >= bar[:, None].astype(np.float32), axis=1) > top)
    if n > top and len(many):
        bar[many] = np.maximum(bar[many], np.partition(rough[many], n - top, axis=1)[:, n - top] * slack[many])
    # Rounded down, so that the comparison stays in single precision.
    bar = np.nextafter(np.maximum(bar, 1e-30).astype(np.float32), np.float32(0))
    found, able = np.nonzero(rough >= bar[:, None])
    cut = np.searchsorted(found, np.arange(len(sizes) + 1))
    for q in np.flatnonzero(np.diff(cut)):
        documents, own = able[cut[q] : cut[q + 1]], slice(edge[q], edge[q + 1])
        yield q, shard.ids[documents], shard.scores(documents, word[own][known[own]], weight[own][known[own]])


def _best(ids: np.ndarray, scores: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:top]
    return ids[order], scores[order]


def _searcher(queries: np.ndarray, edge: np.ndarray, word: np.ndarray, vocabulary: np.ndarray, weight: np.ndarray, mean_length: float, top: int):
    """Search of a block of queries: query ``i`` has the words from ``edge[i]``
    to ``edge[i + 1]``, given as positions in ``vocabulary``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0))] * len(queries)
        floor = np.zeros(len(queries))
        for batch in batches:
            for k in range(len(batch)):
                shard = None  # let go of the last one before the next is opened
                shard = _Shard({name: batch.column(name)[k].as_buffer() for name in _BLOBS}, mean_length)
                if not len(shard.vocabulary):
                    continue
                at = np.minimum(np.searchsorted(shard.vocabulary, vocabulary), len(shard.vocabulary) - 1)
                at[shard.vocabulary[at] != vocabulary] = -1
                for i in range(0, len(queries), QUERIES):
                    ends = edge[i : i + QUERIES + 1]
                    own = word[ends[0] : ends[-1]]
                    for q, ids, scores in _search_shard(shard, ends - ends[0], at[own], weight[own], top, floor[i : i + QUERIES]):
                        ids, scores = np.concatenate([best[i + q][0], ids]), np.concatenate([best[i + q][1], scores])
                        best[i + q] = _best(ids, scores, top)
                        if len(ids) >= top:
                            floor[i + q] = best[i + q][1][-1]
        size = [len(ids) for ids, _ in best]
        if sum(size):
            ids, scores = (np.concatenate(c) for c in zip(*best))
            yield from pa.table({"query_id": np.repeat(queries, size), "doc_id": ids, "score": scores}).to_batches(max_chunksize=100_000)

    return search


def top_documents(
    documents: DataFrame,
    is_query: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    top: int = TOP,
) -> DataFrame:
    """The ``top`` documents for each document that ``is_query`` picks, by BM25.

    A query is the set of distinct words of its whole text, and it is searched
    against all documents, itself included. Words are lower-cased runs of ASCII
    letters and digits and of all other non-ASCII characters.

    Returns ``query_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores
    are ranked by id. Documents without a common word are no results, so a null
    or empty text neither finds nor is found. Rows with a null id are left out,
    repeated rows are documents of their own, an empty table gives no rows, and
    other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession, "search")
    docs = documents.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.lower(F.col(text_column)).alias("text"), is_query.alias("is_query")
    )
    index = scratch.save(docs.select("id", "text").mapInArrow(_build, _SHARD), "index", SHARD_FILES)
    total, length = index.agg(F.sum("documents"), F.sum("words")).first()
    frequency = index.select("vocabulary", "word").mapInArrow(_frequencies, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))

    asked = docs.where("is_query").select("id", "text").dropDuplicates(["id"]).mapInArrow(_query_words, "id long, word long")
    asked = scratch.save(asked, "queries")
    blocks = math.ceil(asked.count() / BLOCK_WORDS)
    weighted = scratch.save(asked.select("word").distinct().join(frequency, "word"), "frequencies")
    found = []
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)
        pairs = own.toArrow()
        known = (weighted if blocks == 1 else weighted.join(own.select("word").distinct(), "word")).toArrow()
        order = np.argsort(known["word"].to_numpy())
        vocabulary, n = known["word"].to_numpy()[order], known["n"].to_numpy()[order]
        ids, word = pairs["id"].to_numpy(), pairs["word"].to_numpy()
        order = np.lexsort((word, ids))
        queries, edge = np.unique(ids[order], return_index=True)
        at = np.searchsorted(vocabulary, word[order]).astype(np.int32)
        weight = np.log1p((total - n + 0.5) / (n + 0.5))
        search = _searcher(queries, np.append(edge, len(at)), at, vocabulary, weight, length / total, top)
        found.append(scratch.save(index.mapInArrow(search, "query_id long, doc_id long, score double"), "found"))
    if not found:
        return asked.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("doc_id"), F.lit(0.0).alias("score"))
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "doc_id"))
    return out.withColumn("rank", ranked).where(F.col("rank") <= top).select("query_id", "rank", "doc_id", "score")


def _query_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for first, row, word, _, _ in _distinct_words(batch.column(1)):
            yield pa.RecordBatch.from_arrays([pa.array(ids[first + row]), pa.array(word)], names=["id", "word"])
