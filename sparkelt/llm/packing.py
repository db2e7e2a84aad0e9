"""Packing of tokenised documents into as few fixed-length sequences as possible.

Documents are dealt to partitions, and each partition is packed best-fit
decreasing. Dual feasible functions then give a number of sequences that no
packing of the partition can go below; a partition that meets it is certified.
The others hand over the documents of their emptiest sequences, which are dealt anew
among half as many partitions and packed again. They hand over no more than these
can take, so no task packs more than its share, the last one included.
"""

from __future__ import annotations

import itertools
import math
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from sparkelt.llm.scratch import Scratch

CAPACITY = 2048
END_ID = 0
# Pieces that one task packs; a piece takes about 100 bytes there.
PIECES_PER_TASK = 60_000
# Words whose ids a Python worker remembers; the first half is never forgotten.
CACHE_WORDS = 300_000
# Marks that the tokenizer parts from the letters before them.
_MARKS = ".,;:!?%*&$#|)\"-"
# Place of sequences that are never packed again.
_KEPT = 1 << 62


class WordIds:
    """Ids of words as little-endian 32-bit numbers, remembered by word.

    No token of the vocabulary spans white space, so the ids of a text are
    those of its words in order. A word of plain letters goes straight to the
    merging model; any other one takes the tokenizer's whole way.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        # The model reads bytes as characters: printable Latin-1 ones stand for
        # themselves, the others for characters from U+0100 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = [b for b in range(256) if b not in printable]
        self.as_text = {b: 256 + i for i, b in enumerate(others)}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, word: str) -> bytes:
        letters = word.rstrip(_MARKS)
        # Lower-casing U+0130 ends in a combining dot, which joins the marks after it.
        if letters != word and letters[-1:].isalpha() and letters[-1] != "\u0130":
            ids = self[letters] + self[word[len(letters) :]]
        elif word.isalpha() and max(word) < "\u0100":
            lower = word.lower()
            if lower != word:
                return self[lower]
            plain = word.encode().decode("latin-1").translate(self.as_text)
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(plain)], "<u4").tobytes()
        else:
            ids = self._whole(word)
        self.known[word] = ids
        return ids

    def __getitem__(self, word: str) -> bytes:
        return self.known.get(word) or self._learn(word)

    def encode(self, text: str) -> bytes:
        # Python also splits at four control characters that the tokenizer keeps.
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return self._whole(text)
        known, words = self.known, text.split()
        found = list(map(known.get, words))
        if None in found:
            if len(known) > CACHE_WORDS:
                for word in list(islice(known, CACHE_WORDS // 2, None)):
                    del known[word]
            found = [ids if ids is not None else self[word] for ids, word in zip(found, words)]
        return b"".join(found)


@lru_cache(maxsize=2)
def _word_ids(definition: str) -> WordIds:
    """One table of known words per tokenizer and Python worker."""
    return WordIds(definition)


def token_pieces(text: Column, definition: str, *, capacity: int = CAPACITY, end_id: int = END_ID) -> Column:
    """Length and CRC-32 of each piece of a text's ids, the end id included.

    ``definition`` is the content of a tokenizer file. A null text reads as
    empty and is one piece that holds the end id alone.
    """
    end = np.array([end_id], "<u4").tobytes()
    piece = StructType([StructField("length", LongType()), StructField("ids_crc32", LongType())])

    @F.arrow_udf(ArrayType(piece))
    def pieces(texts: pa.Array) -> pa.Array:
        sizes, lengths, sums = [0], [], []
        encode = _word_ids(definition).encode
        for i in range(0, len(texts), 64):
            for text in texts.slice(i, 64).to_pylist():
                ids = encode(text or "") + end
                for at in range(0, len(ids), 4 * capacity):
                    part = ids[at : at + 4 * capacity]
                    lengths.append(len(part) // 4)
                    sums.append(zlib.crc32(part))
                sizes.append(len(lengths))
        made = pa.StructArray.from_arrays([pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())], ["length", "ids_crc32"])
        return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), made)

    return pieces(text)


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of ``lengths`` can go below.

    Each dual feasible function maps lengths so that whatever fits a sequence
    still fits after it; the rounded-up total of the mapped lengths is then a
    bound. Used are the functions that lift lengths over ``capacity - k`` and
    drop those under ``k``, and those that round to multiples of ``1/k``.
    """
    if not len(lengths):
        return 0
    n = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1)
    count, volume = np.cumsum(n), np.cumsum(n * size)
    k = np.arange(0, capacity // 2 + 1)
    below = np.where(k > 0, volume[np.maximum(k - 1, 0)], 0)
    lifted = capacity * (count[-1] - count[capacity - k]) + volume[capacity - k] - below
    best = int(-(-lifted.max() // capacity))
    for k in range(1, 24):
        scaled = (k + 1) * size
        # In units of capacity * k, to stay in whole numbers.
        rounded = np.where(scaled % capacity == 0, size * k, scaled // capacity * capacity)
        best = max(best, int(-(-int((rounded * n).sum()) // (capacity * k))))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack lengths given in falling order, each into the fullest sequence that
    has room. Returns the sequence and offset of each, and what each sequence holds."""
    open_by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some sequence has room r
    sequence, offset, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), []
    for i, length in enumerate(lengths.tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(used)
            used.append(0)
        sequence[i], offset[i] = at, used[at]
        used[at] += length
        left = room - length
        if left:
            open_by_room[left].append(at)
            rooms |= 1 << left
    return sequence, offset, np.array(used, np.int64)


def _pack_partition(capacity: int, round_: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if len(b)]
        if not batches:
            return
        rows = pa.Table.from_batches(batches).select(["doc_id", "piece", "start", "length", "ids_crc32"])
        # A fixed order gives the same packing when a lost task runs again.
        rows = rows.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        lengths = rows["length"].to_numpy()
        sequence, offset, used = best_fit_decreasing(lengths, capacity)
        certified = len(used) <= fewest_sequences(lengths, capacity)
        gap = used < capacity
        # A certified partition still shares its emptiest sequence.
        give = (gap & (used == used.min())) if certified else gap
        # Pieces in emptier sequences of this partition.
        order, held = np.argsort(used, kind="stable"), np.bincount(sequence, minlength=len(used))
        emptier = np.empty(len(used), np.int64)
        emptier[order] = np.cumsum(held[order]) - held[order]
        emptier[~give] = _KEPT
        number = (round_ << 56) + (TaskContext.get().partitionId() << 32)
        for name, values in (("sequence_id", number + sequence), ("offset", offset), ("emptier", emptier[sequence])):
            rows = rows.append_column(name, pa.array(values))
        yield from rows.to_batches(max_chunksize=50_000)

    return pack


def pack_pieces(pieces: DataFrame, scratch: Scratch, *, capacity: int = CAPACITY) -> DataFrame:
    """Place pieces (``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``)
    into sequences; adds ``sequence_id`` and ``offset``.

    Sequences with room are packed again, the emptiest first, in at most half as
    many partitions each time, until a single partition saves no sequence. However
    many partitions there are, each gets about ``PIECES_PER_TASK`` pieces at most."""
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, emptier long"
    sequences = lambda df: df.agg(F.count(F.when(F.col("offset") == 0, 1)), F.count(F.lit(1))).first()

    def pack(rows: DataFrame, tasks: int, round_: int) -> DataFrame:
        dealt = rows.withColumn("deal", F.xxhash64("doc_id", "piece", F.lit(round_))).repartition(tasks, "deal")
        return scratch.save(dealt.mapInArrow(_pack_partition(capacity, round_), schema), "packed")

    made_by = max(1, math.ceil(pieces.count() / PIECES_PER_TASK))
    last, done, tasks = pack(pieces, made_by, 0), [], max(1, made_by // 2)
    for round_ in itertools.count(1):
        handed_on = F.col("emptier") < max(1, PIECES_PER_TASK * tasks // made_by)
        waiting = last.where(handed_on)
        before, left = sequences(waiting)
        if before < 2:
            break
        tasks = min(tasks, math.ceil(left / PIECES_PER_TASK))
        packed = pack(waiting, tasks, round_)
        if sequences(packed)[0] < before:
            done.append(last.where(~handed_on))
            last, made_by = packed, tasks
        elif tasks == 1:  # the exchange saved nothing, so the packing before it stays
            break
        tasks = max(1, tasks // 2)
    out = last
    for more in done:
        out = out.union(more)
    return out.drop("emptier")


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = CAPACITY,
) -> DataFrame:
    """Tokenise whole documents and pack them into sequences of ``capacity`` ids.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (ids of the
    document before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``. Only documents longer than a sequence are cut. Null and empty
    texts hold the end id alone; repeated rows and null ids are packed like any
    other row; an empty table gives no rows; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    scratch = Scratch(documents.sparkSession, "packing")
    cut = documents.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.posexplode(token_pieces(F.col(text_column), definition, capacity=capacity)).alias("piece", "p"),
    )
    pieces = cut.select(
        "doc_id", "piece", (F.col("piece").cast("long") * capacity).alias("start"), "p.length", "p.ids_crc32"
    )
    return pack_pieces(scratch.save(pieces, "pieces"), scratch, capacity=capacity)
