"""Byte-level BPE encoding and decoding over whole columns.

Texts are cut into slices (words, numbers, runs of marks, white space, English
contractions) without a regular expression. Every character becomes a function
from the state before it to the state after it. Such functions compose
associatively, so the state at each character of a batch comes from a scan over
arrays; with the classes of its neighbours it says where slices begin. Bytes of
a slice are then merged pair by pair, and the result is remembered.
"""

from __future__ import annotations

import base64
import heapq
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

# Slices whose ids a Python worker remembers; the first half is never forgotten.
CACHE_SLICES = 250_000
_CHARS = 1 << 19
_NO_RANK = 1 << 40

OTHER, LETTER, NUMBER, SPACE, EDGE = range(5)
# How the tokenizer's own pattern names these classes.
_CLASSES = {LETTER: r"\p{L}", NUMBER: r"\p{N}", SPACE: r"\s"}

# States before a character: inside a run of marks; elsewhere; one or two
# letters of a contraction still to come.
MARKS, FREE, ONE_MORE, TWO_MORE = range(4)


def _function(marks: int, free: int, one_more: int, two_more: int) -> int:
    """A state for each state, two bits each."""
    return marks | free << 2 | one_more << 4 | two_more << 6


_TO_MARKS = _function(MARKS, MARKS, MARKS, MARKS)
_TO_FREE = _function(FREE, FREE, FREE, FREE)
_LETTER = _function(FREE, FREE, FREE, ONE_MORE)
_SHORT = _function(MARKS, ONE_MORE, MARKS, MARKS)  # 's 't 'm 'd
_LONG = _function(MARKS, TWO_MORE, MARKS, MARKS)  # 're 've 'll


def _members(pattern: str) -> np.ndarray:
    """Code points that the tokenizer library counts as ``pattern``. What it
    knows of a character depends on its version of Unicode, so it is asked: with
    single bytes as tokens, it gives back the bytes of all that matches."""
    single = {bytes([b]): b for b in range(256)}
    library = tiktoken.Encoding("classes", pat_str=pattern, mergeable_ranks=single, special_tokens={})
    valid = np.r_[0:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    found = bytes(library.encode_ordinary(valid)).decode()
    return np.frombuffer(found.encode("utf-32-le"), "<u4")


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Class of every code point, and the composition of any two functions."""
    kind = np.full(0x110000, OTHER, np.uint8)
    for number, pattern in _CLASSES.items():
        kind[_members(pattern)] = number
    first, second = np.arange(256)[:, None], np.arange(256)[None, :]
    then = np.zeros((256, 256), np.uint8)
    for state in range(4):
        then |= ((second >> (2 * (first >> 2 * state & 3)) & 3) << 2 * state).astype(np.uint8)
    return kind, then.ravel()


def scan_states(functions: np.ndarray, state: int = FREE) -> np.ndarray:
    """State before each position, given the function of every position.

    The array is folded into rows; all rows are composed side by side, the
    totals of the rows are scanned the same way, and each row then starts from
    the state that the rows before it lead to.
    """
    n = len(functions)
    if n <= 64:
        out = np.empty(n, np.uint8)
        for i, f in enumerate(functions.tolist()):
            out[i] = state
            state = f >> 2 * state & 3
        return out
    _, then = _tables()
    width = max(8, int(n**0.5) // 4)
    rows = -(-n // width)
    same = _function(0, 1, 2, 3)
    padded = np.full(rows * width, same, np.uint8)
    padded[:n] = functions
    column = np.ascontiguousarray(padded.reshape(rows, width).T)
    before = np.full((width, rows), same, np.uint8)
    for k in range(1, width):
        before[k] = then[before[k - 1].astype(np.uint16) << 8 | column[k - 1]]
    total = then[before[-1].astype(np.uint16) << 8 | column[-1]]
    start = scan_states(total, state)
    return (before >> (2 * start) & 3).T.reshape(-1)[:n]


def slice_starts(points: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Where slices begin in code points of several texts; ``edges`` are the
    positions of the separators before, between and after the texts."""
    classes, _ = _tables()
    kind = classes[points]
    kind[edges] = EDGE
    after1, after2 = np.append(points[1:], 0), np.append(points[2:], [0, 0])
    next_kind = np.append(kind[1:], EDGE)
    functions = np.full(len(points), _TO_FREE, np.uint8)
    functions[kind == LETTER] = _LETTER
    functions[kind == OTHER] = _TO_MARKS
    blank = points == 32
    functions[blank & (next_kind == OTHER)] = _TO_MARKS
    quote = np.flatnonzero((points == 39) & (kind == OTHER))
    one, two = after1[quote], after2[quote]
    inside = next_kind[quote] == LETTER
    is_ = lambda a, c: a == ord(c)
    short = inside & (is_(one, "s") | is_(one, "t") | is_(one, "m") | is_(one, "d"))
    long = inside & ((is_(one, "r") | is_(one, "v")) & is_(two, "e") | is_(one, "l") & is_(two, "l"))
    functions[quote[short]], functions[quote[long]] = _SHORT, _LONG
    taken = scan_states(functions) >= ONE_MORE

    last = np.append(EDGE, kind[:-1])
    joined = np.append(False, blank[:-1] & (last[1:] == SPACE))  # a blank leads the slice after it
    same = (kind == last) & ~np.append(False, taken[:-1])
    start = ~joined & ~same & ~taken
    # White space before another slice gives its last character away.
    white = kind == SPACE
    start[white] = (last[white] != SPACE) | ((next_kind[white] != SPACE) & (next_kind[white] != EDGE))
    start[edges] = True
    return np.flatnonzero(start)


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge neighbouring parts, the lowest rank and then the leftmost first."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) <= 48:
        parts = [piece[i : i + 1] for i in range(len(piece))]
        found = [ranks.get(a + b, _NO_RANK) for a, b in zip(parts, parts[1:])]
        while found and (least := min(found)) != _NO_RANK:
            i = found.index(least)
            parts[i] += parts.pop(i + 1)
            del found[i]
            if i < len(found):
                found[i] = ranks.get(parts[i] + parts[i + 1], _NO_RANK)
            if i:
                found[i - 1] = ranks.get(parts[i - 1] + parts[i], _NO_RANK)
        return [ranks[p] for p in parts]
    # Long slices: a linked list of parts and a heap of possible merges.
    end = list(range(1, len(piece) + 1))
    before = list(range(-1, len(piece)))
    heap = [(r, i, i + 2) for i in range(len(piece) - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
    heapq.heapify(heap)
    alive = [True] * len(piece) + [False]
    while heap:
        _, i, stop = heapq.heappop(heap)
        j = end[i] if alive[i] else len(piece)
        if j >= len(piece) or end[j] != stop:
            continue
        alive[j], end[i] = False, stop
        before[stop] = i
        if stop < len(piece) and (r := ranks.get(piece[i : end[stop]])) is not None:
            heapq.heappush(heap, (r, i, end[stop]))
        if i and (r := ranks.get(piece[before[i] : stop])) is not None:
            heapq.heappush(heap, (r, before[i], stop))
    out, i = [], 0
    while i < len(piece):
        out.append(ranks[piece[i : end[i]]])
        i = end[i]
    return out


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks from lines of a base64 token and its id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


class _Vocabulary:
    """Ranks, remembered slices, and the bytes of every id end to end."""

    def __init__(self, content: bytes) -> None:
        self.ranks = read_ranks(content)
        self.known: dict[str, bytes] = {}
        size = max(self.ranks.values()) + 1
        token = [b""] * size
        for t, i in self.ranks.items():
            token[i] = t
        self.length = np.array([len(t) for t in token], np.int64)
        self.begin = np.cumsum(self.length) - self.length
        self.bytes = np.frombuffer(b"".join(token), np.uint8)

    def _learn(self, piece: str) -> bytes:
        ids = np.array(merge_pairs(piece.encode(), self.ranks), "<u4").tobytes()
        self.known[piece] = ids
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as little-endian 32-bit numbers."""
        joined = "\n".join(["", *texts, ""])
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        edges = np.cumsum([0, *[len(t) + 1 for t in texts]])
        starts = slice_starts(points, edges)
        first = np.searchsorted(starts, edges).tolist()
        at = starts.tolist()
        if len(self.known) > CACHE_SLICES:
            for piece in list(islice(self.known, CACHE_SLICES // 2, None)):
                del self.known[piece]
        pieces = [joined[a:b] for a, b in zip(at, at[1:])]
        found = list(map(self.known.get, pieces))
        known, learn = self.known, self._learn
        out = []
        for a, b in zip(first, first[1:]):
            ids = found[a + 1 : b]
            if None in ids:
                ids = [x if x is not None else known.get(p) or learn(p) for x, p in zip(ids, pieces[a + 1 : b])]
            out.append(b"".join(ids))
        return out

    def encode_column(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text, some texts at a time; null reads as empty."""
        out, waiting, size = [], [], 0
        for text in texts:
            waiting.append(text.as_py() or "")
            size += len(waiting[-1])
            if size > _CHARS:
                out += self.encode(waiting)
                waiting, size = [], 0
        return out + self.encode(waiting)

    def decode_column(self, rows: list[bytes | None]) -> list[bytes | None]:
        """Text bytes of each row of ids; null stays null."""
        return [None if x is None else self.decode(np.frombuffer(x, "<u4")).tobytes() for x in rows]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """Bytes of all ids, end to end."""
        length = self.length[ids]
        move = np.repeat(self.begin[ids] - (np.cumsum(length) - length), length)
        return self.bytes[np.arange(len(move)) + move]


@lru_cache(maxsize=2)
def _vocabulary(ranks: bytes) -> _Vocabulary:
    """One vocabulary per rank file and Python worker."""
    return _Vocabulary(ranks)


def encode_bytes(text: Column, ranks: bytes) -> Column:
    """Ids of a text as binary, little-endian 32-bit numbers; ``ranks`` is the
    content of a rank file. Null reads as an empty text, which has no ids. No
    special tokens: their names in a text are ordinary text."""

    @F.arrow_udf(BinaryType())
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(_vocabulary(ranks).encode_column(texts), pa.binary())

    return encode(text)


def decode_bytes(ids: Column, ranks: bytes) -> Column:
    """The text bytes behind binary ids, exactly as they were encoded. An id
    outside the vocabulary fails the task."""

    @F.arrow_udf(BinaryType())
    def decode(column: pa.Array) -> pa.Array:
        return pa.array(_vocabulary(ranks).decode_column(column.to_pylist()), pa.binary())

    return decode(ids)


def encode_and_decode(text: Column, ranks: bytes) -> Column:
    """``ids`` of a text and the bytes ``decoded`` from them, as a struct. One
    function does both, as Spark would run a separate encoder once for the ids
    and once more for the decoder."""

    @F.arrow_udf(StructType([StructField("ids", BinaryType()), StructField("decoded", BinaryType())]))
    def code(texts: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(ranks)
        ids = vocabulary.encode_column(texts)
        columns = [pa.array(c, pa.binary()) for c in (ids, vocabulary.decode_column(ids))]
        return pa.StructArray.from_arrays(columns, names=["ids", "decoded"])

    return code(text)


def encoded_documents(documents: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text and decode its ids again: ``doc_id``, ``ids`` and
    ``decoded``. Repeated rows and null ids are encoded like any other row; an
    empty table gives no rows; other columns are ignored."""
    with open(rank_file, "rb") as f:
        ranks = f.read()
    coded = documents.select(F.col(id_column).alias("doc_id"), encode_and_decode(F.col(text_column), ranks).alias("coded"))
    return coded.select("doc_id", "coded.ids", "coded.decoded")
