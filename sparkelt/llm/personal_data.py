"""Personal data in text: exact patterns, and a character-level tagger that
finds what they miss.

The tagger is a bidirectional LSTM whose outputs feed a linear-chain CRF. It is
trained in numpy on windows around the spans that the patterns settle. None of
the four kinds can do without a digit or an ``@``, so windows are laid wherever
such a character stands, in every text and however long it is. Windows overlap;
each character takes its tag from the window in which it is central, and spans
are put together over the whole text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from sparkelt.llm.hashing import utf8
from sparkelt.llm.scratch import drawn_by

KINDS = ("email", "ip", "card", "phone")
WINDOW = 64
STRIDE = WINDOW // 2
HIDDEN = 16
# Windows to learn from, at most about this many.
TRAIN_WINDOWS = 2_000
STEPS, BATCH, RATE = 250, 64, 0.02

Span = tuple[str, int, int]

# Each pattern takes a whole run of the characters a match can begin with, so a
# run that leads nowhere is read once.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]++(\.[0-9]+\.[0-9]+\.[0-9]+)?")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NO_DIGIT = re.compile("[^0-9]+")


def _is_byte(number: str) -> bool:
    """Whether a run of digits, however long, is at most 255."""
    number = number.lstrip("0")
    return len(number) < 4 and int(number or 0) < 256


def _luhn(digits: str) -> bool:
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in twice)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans that the patterns settle, by kind and then by start."""
    out: list[Span] = []
    if "@" in text:
        out += [("email", *m.span()) for m in _EMAIL.finditer(text) if m[1]]
    out += [("ip", *m.span()) for m in _IP.finditer(text) if m[1] and all(map(_is_byte, m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = _NO_DIGIT.sub("", m[0])
        if 16 <= len(digits) <= 19 and _luhn(digits):
            out.append(("card", *m.span()))
    if "+" in text:
        out += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_NO_DIGIT.sub("", m[0])) <= 15]
    return out


# Tags: 0 outside; for each kind one for its first character and one for others.
TAGS = 1 + 2 * len(KINDS)
_MARKS = "@.-+() _=\"':/%#\n,"
SYMBOLS = 6 + len(_MARKS)


def _symbols(text: str) -> np.ndarray:
    """Small code of every character: padding is 0, then digits, letters by
    case, other characters, and single marks."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    table = np.full(128, 5, np.uint8)
    table[48:58], table[97:123], table[65:91] = 1, 2, 3
    table[[ord(c) for c in _MARKS]] = np.arange(6, SYMBOLS)
    return np.where(points < 128, table[np.minimum(points, 127)], 4).astype(np.uint8)


def _windows(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and symbols of the windows that hold a digit or an ``@``. The
    first window starts early, so that every character is central in one."""
    lead = STRIDE // 2
    at = np.flatnonzero((symbols == 1) | (symbols == 6)) + lead
    number = np.unique(np.concatenate([at // STRIDE, np.maximum(at // STRIDE - 1, 0)]))
    padded = np.zeros(lead + len(symbols) + 2 * WINDOW, np.uint8)
    padded[lead : lead + len(symbols)] = symbols
    start = number * STRIDE
    return start - lead, padded[start[:, None] + np.arange(WINDOW)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


@dataclass
class Tagger:
    """Weights: per direction input and recurrent ones, then output and CRF."""

    w: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, seed: int = 3) -> Tagger:
        rng = np.random.default_rng(seed)
        draw = lambda *s: (rng.standard_normal(s) * 0.25).astype(np.float32)
        w = {"out": draw(2 * HIDDEN, TAGS), "out0": np.zeros(TAGS, np.float32), "next": np.zeros((TAGS, TAGS), np.float32)}
        for d in "fb":
            w |= {f"in_{d}": draw(SYMBOLS, 4 * HIDDEN), f"re_{d}": draw(HIDDEN, 4 * HIDDEN)}
            w[f"in_{d}"][:, HIDDEN : 2 * HIDDEN] += 1  # start by remembering
        return cls(w)

    def _run(self, x: np.ndarray, d: str) -> tuple[np.ndarray, list]:
        """States over time (first axis) of one direction, and what training needs."""
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        states, kept = np.empty((*x.shape, HIDDEN), np.float32), []
        for t in range(len(x)) if d == "f" else range(len(x) - 1, -1, -1):
            z = self.w[f"in_{d}"][x[t]] + h @ self.w[f"re_{d}"]
            gates, new = _sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
            i, f, o = np.split(gates, 3, 1)
            before, c0 = h, c
            c = f * c + i * new
            squashed = np.tanh(c)
            h = o * squashed
            states[t] = h
            kept.append((t, before, c0, i, f, o, new, squashed))
        return states, kept

    def _back(self, x: np.ndarray, d: str, kept: list, slope: np.ndarray, g: dict[str, np.ndarray]) -> None:
        to_h = to_c = np.zeros((x.shape[1], HIDDEN), np.float32)
        for t, before, c0, i, f, o, new, squashed in reversed(kept):
            to_h = to_h + slope[t]
            to_c = to_c + to_h * o * (1 - squashed**2)
            to_o = to_h * squashed
            z = np.concatenate([to_c * new * i * (1 - i), to_c * c0 * f * (1 - f), to_o * o * (1 - o), to_c * i * (1 - new**2)], 1)
            np.add.at(g[f"in_{d}"], x[t], z)
            g[f"re_{d}"] += before.T @ z
            to_h, to_c = z @ self.w[f"re_{d}"].T, to_c * f

    def slopes(self, x: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the negative log-likelihood of ``tags`` (both by time)."""
        (ahead, kept_f), (back, kept_b) = self._run(x, "f"), self._run(x, "b")
        states = np.concatenate([ahead, back], 2)
        emit, move = states @ self.w["out"] + self.w["out0"], self.w["next"]
        n, size = x.shape
        alpha, beta = np.empty_like(emit), np.zeros_like(emit)
        alpha[0] = emit[0]
        for t in range(1, n):
            alpha[t] = emit[t] + _log_sum(alpha[t - 1][:, :, None] + move, 1)
        for t in range(n - 2, -1, -1):
            beta[t] = _log_sum(move + (emit[t + 1] + beta[t + 1])[:, None, :], 2)
        total = _log_sum(alpha[-1], 1)
        to_emit = np.exp(alpha + beta - total[:, None])
        pairs = np.exp(alpha[:-1, :, :, None] + move + (emit[1:] + beta[1:])[:, :, None, :] - total[:, None, None])
        g = {k: np.zeros_like(v) for k, v in self.w.items()}
        g["next"] = pairs.sum((0, 1))
        np.subtract.at(g["next"], (tags[:-1], tags[1:]), 1)
        to_emit[np.arange(n)[:, None], np.arange(size), tags] -= 1
        g["out"], g["out0"] = np.einsum("tbh,tbk->hk", states, to_emit), to_emit.sum((0, 1))
        to_states = to_emit @ self.w["out"].T
        self._back(x, "f", kept_f, to_states[..., :HIDDEN], g)
        self._back(x, "b", kept_b, to_states[..., HIDDEN:], g)
        return {k: v / size for k, v in g.items()}

    def decode(self, x: np.ndarray) -> np.ndarray:
        """Most likely tags of windows (one per row)."""
        x = x.T
        states = np.concatenate([self._run(x, "f")[0], self._run(x, "b")[0]], 2)
        emit, move = states @ self.w["out"] + self.w["out0"], self.w["next"]
        best, came = emit[0], np.zeros(emit.shape, np.int64)
        for t in range(1, len(x)):
            options = best[:, :, None] + move
            came[t] = options.argmax(1)
            best = emit[t] + options.max(1)
        tags = np.empty(x.shape, np.int64)
        tags[-1] = best.argmax(1)
        for t in range(len(x) - 1, 0, -1):
            tags[t - 1] = came[t][np.arange(x.shape[1]), tags[t]]
        return tags.T

    def spans(self, text: str) -> list[Span]:
        """Spans over a whole text, from overlapping windows."""
        symbols = _symbols(text)
        starts, x = _windows(symbols)
        tags = np.zeros(len(symbols) + 2 * WINDOW, np.int64)
        centre = slice(STRIDE // 2, STRIDE // 2 + STRIDE)
        for a in range(0, len(x), 512):
            at = starts[a : a + 512, None] + np.arange(WINDOW)[None, centre]
            tags[at] = self.decode(x[a : a + 512])[:, centre]
        out, marked = [], np.flatnonzero(tags[: len(symbols)])
        for i in marked.tolist():
            kind, begins = KINDS[(tags[i] - 1) // 2], tags[i] % 2 == 1
            if out and out[-1][0] == kind and out[-1][2] == i and not begins:
                out[-1] = (kind, out[-1][1], i + 1)
            elif begins:
                out.append((kind, i, i + 1))
        return out


def train_tagger(windows: np.ndarray, tags: np.ndarray, *, seed: int = 3) -> Tagger:
    """Fit a tagger to windows and their tags, one row each."""
    model, rng = Tagger.fresh(seed), np.random.default_rng(seed)
    first = {k: np.zeros_like(v) for k, v in model.w.items()}
    second = {k: np.zeros_like(v) for k, v in model.w.items()}
    order = np.concatenate([rng.permutation(len(windows)) for _ in range(-(-STEPS * BATCH // len(windows)))])
    for step in range(1, STEPS + 1):
        pick = order[(step - 1) * BATCH : step * BATCH]
        for k, g in model.slopes(windows[pick].T, tags[pick].T).items():
            g = np.clip(g, -5, 5)
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            model.w[k] -= RATE * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return model


_WINDOW = StructType([StructField("x", StringType()), StructField("tags", StringType())])


def _suspects(texts: pa.Array):
    """Row and text of each text with a digit or an ``@``."""
    data, off = utf8(texts)
    at = np.flatnonzero(((data >= 48) & (data <= 57)) | (data == 64))
    for i in np.unique(np.searchsorted(off, at, "right") - 1).tolist():
        yield i, texts[i].as_py()


@F.arrow_udf(ArrayType(_WINDOW))
def _labelled_windows(texts: pa.Array) -> pa.Array:
    """Windows of each text with the tags that the patterns give, as digits."""
    out: list[list] = [[] for _ in range(len(texts))]
    as_text = lambda row: (row + 48).astype(np.uint8).tobytes().decode()
    for i, text in _suspects(texts):
        symbols = _symbols(text)
        tags = np.zeros(len(symbols), np.uint8)
        for kind, a, b in pattern_spans(text):
            tags[a:b] = 2 + 2 * KINDS.index(kind)
            tags[a] -= 1
        starts, x = _windows(symbols)
        padded = np.zeros(len(tags) + 3 * WINDOW, np.uint8)
        padded[WINDOW : WINDOW + len(tags)] = tags
        rows = padded[starts[:, None] + WINDOW + np.arange(WINDOW)]
        out[i] = [{"x": as_text(a), "tags": as_text(b)} for a, b in zip(x, rows)]
    return pa.array(out, pa.list_(pa.struct([("x", pa.string()), ("tags", pa.string())])))


def fit_tagger(documents: DataFrame, text: Column, *, train_windows: int = TRAIN_WINDOWS) -> Tagger | None:
    """Train on about ``train_windows`` windows, from texts drawn by a hash.

    Without any window (no text has a digit or an ``@``) there is no tagger."""
    texts = documents.select(text.alias("text")).where(F.col("text").rlike("[0-9@]"))
    share = min(1.0, train_windows / max(texts.count(), 1))  # a text has one window at least
    drawn = texts.where(drawn_by(F.xxhash64("text"), share))
    rows = drawn.select(F.explode(_labelled_windows("text")).alias("w")).select("w.*", F.xxhash64("w").alias("h"))
    got = rows.orderBy("h", "x", "tags").limit(train_windows).collect()
    if not got:
        return None
    as_rows = lambda name: np.array([np.frombuffer(r[name].encode(), np.uint8) - 48 for r in got]).astype(np.int64)
    return train_tagger(as_rows("x"), as_rows("tags"))


def _possible(kind: str, part: str) -> bool:
    """Whether a span of the tagger can be of its kind at all."""
    digits = _NO_DIGIT.sub("", part)
    if kind == "email":
        return "@" in part.strip("@")
    if kind == "ip":
        return len(digits) >= 4 and all(map(_is_byte, _NO_DIGIT.sub(" ", part).split()))
    if kind == "card":
        return 12 <= len(digits) <= 19 and _luhn(digits)
    return 7 <= len(digits) <= 15


def all_spans(text: str, tagger: Tagger | None) -> list[tuple[str, int, int, bool]]:
    """Pattern spans, and those of the tagger that touch none of them and can
    be of their kind at all; the last field tells pattern spans."""
    base = pattern_spans(text)
    out = [(*s, True) for s in base]
    for kind, a, b in tagger.spans(text) if tagger else ():
        part = text[a:b]
        if _possible(kind, part) and not any(a <= y and x <= b for _, x, y in base):
            out.append((kind, a, b, False))
    return sorted(out, key=lambda s: (KINDS.index(s[0]), s[1]))


_SPAN = StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType()), StructField("by_pattern", BooleanType())])


def find_spans(text: Column, tagger: Tagger | None) -> Column:
    """Spans of personal data in a text, in code points with the end exclusive,
    by kind and start. Null and empty texts have none."""

    @F.arrow_udf(ArrayType(_SPAN))
    def find(texts: pa.Array) -> pa.Array:
        out: list[list] = [[] for _ in range(len(texts))]
        names = [f.name for f in _SPAN]
        for i, whole in _suspects(texts):
            out[i] = [dict(zip(names, s)) for s in all_spans(whole, tagger)]
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())])
        return pa.array(out, pa.list_(kind))

    return find(text)


def personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``found`` (see ``find_spans``) of every row.

    Repeated rows and null ids are searched like any other row; an empty table
    gives no rows; other columns are ignored."""
    tagger = fit_tagger(documents, F.col(text_column))
    return documents.select(F.col(id_column).alias("doc_id"), find_spans(F.col(text_column), tagger).alias("found"))
