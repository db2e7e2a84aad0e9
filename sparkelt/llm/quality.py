"""Document quality by attention over passages (multiple-instance learning).

A document is a bag of passages and only the bag has a label. Each passage is
encoded from its own bytes and words. A gated attention layer learns from the
document labels which passages decide, and the score is that of the weighted
mean of the encoded passages. The model is trained in numpy on a bounded sample
of labelled documents; every passage of every document is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from sparkelt.llm.hashing import U64, row_slices, utf8, words
from sparkelt.llm.scratch import drawn_by

PASSAGE_BYTES = 512
# Labelled documents to learn from, at most about this many, each with all its
# passages.
TRAIN_ROWS = 6_000
HIDDEN, GATE = 24, 12
STEPS = 250
THRESHOLD = 0.7

# Byte classes: space, line end, lower case, upper case, digit, sentence
# punctuation, other symbol, part of a non-ASCII letter.
_CLASS = np.full(256, 6, np.uint8)
_CLASS[:33] = 0
_CLASS[[10, 13]] = 1
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58] = 2, 3, 4
_CLASS[[ord(c) for c in ".,;:?'\"()-"]] = 5
_CLASS[128:] = 7
_WORD_FEATURES = 5
FEATURES = 64 + _WORD_FEATURES


def _encode(data: np.ndarray, off: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of each passage, and how many passages each row has.

    A passage is ``PASSAGE_BYTES`` of a row, its last one shorter; an empty
    row has one passage without content. Features are the shares of byte-class
    transitions and, over the words that start in the passage, how many are
    distinct, how many repeat the word before, their mean length and number.
    """
    size = np.diff(off)
    count = np.maximum(1, -(-size // PASSAGE_BYTES))
    first = np.cumsum(count) - count
    total = int(count.sum())
    x = np.zeros((total, FEATURES), np.float32)
    if not len(data):
        return x, count
    row = np.repeat(np.arange(len(size)), size)
    passage = (first[row] + (np.arange(len(data)) - off[row]) // PASSAGE_BYTES).astype(np.int64)
    kind = _CLASS[data].astype(np.int64)
    pair = passage[:-1] * 64 + kind[:-1] * 8 + kind[1:]
    x[:, :64] = np.bincount(pair, minlength=total * 64).reshape(total, 64)
    length = np.maximum(np.bincount(passage, minlength=total), 1)
    x[:, :64] /= length[:, None]
    start, end, h, _ = words(data, off)
    if len(start):
        at = passage[start]
        n = np.bincount(at, minlength=total)
        key = np.sort((at.astype(U64) << U64(44)) | (h >> U64(20)))
        new = np.ones(len(key), bool)
        new[1:] = key[1:] != key[:-1]
        again = np.zeros(len(h))
        again[1:] = (h[1:] == h[:-1]) & (at[1:] == at[:-1])
        some = np.maximum(n, 1)
        x[:, 64] = np.bincount((key[new] >> U64(44)).astype(np.int64), minlength=total) / some
        x[:, 65] = np.bincount(at, again, total) / some
        x[:, 66] = np.bincount(at, end - start, total) / some / 10
        x[:, 67] = n / length
        x[:, 68] = np.log1p(n) / 5
    return x, count


@dataclass
class QualityModel:
    """Weights of the passage encoder, the gated attention and the score."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def _forward(self, x: np.ndarray, begin: np.ndarray, count: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        h = np.tanh(x @ w["encode"] + w["encode0"])
        view, gate = np.tanh(h @ w["view"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        raw = (view * gate) @ w["attend"]
        a = np.exp(raw - np.repeat(np.maximum.reduceat(raw, begin), count))
        a /= np.repeat(np.add.reduceat(a, begin), count)
        z = np.add.reduceat(h * a[:, None], begin)
        return {"h": h, "view": view, "gate": gate, "a": a, "z": z, "logit": z @ w["score"] + w["score0"]}

    def scores(self, x: np.ndarray, count: np.ndarray) -> np.ndarray:
        f = self._forward((x - self.mean) * self.scale, np.cumsum(count) - count, count)
        return 1 / (1 + np.exp(-f["logit"].astype(np.float64)))


def train(x: np.ndarray, count: np.ndarray, label: np.ndarray, *, steps: int = STEPS, seed: int = 7) -> QualityModel:
    """Fit the model to bags: ``count`` passages each, labels 0 or 1."""
    rng = np.random.default_rng(seed)
    weight = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    w = {
        "encode": weight(FEATURES, HIDDEN), "encode0": np.zeros(HIDDEN, np.float32),
        "view": weight(HIDDEN, GATE), "gate": weight(HIDDEN, GATE), "attend": weight(GATE),
        "score": weight(HIDDEN), "score0": np.zeros(1, np.float32),
    }
    model = QualityModel(x.mean(0), 1 / (x.std(0) + 1e-2), w)
    x = (x - model.mean) * model.scale
    begin = np.cumsum(count) - count
    first = {k: np.zeros_like(v) for k, v in w.items()}
    second = {k: np.zeros_like(v) for k, v in w.items()}
    for step in range(1, steps + 1):
        f = model._forward(x, begin, count)
        h, a = f["h"], f["a"]
        error = ((1 / (1 + np.exp(-f["logit"])) - label) / len(label)).astype(np.float32)
        to_z = np.repeat(error[:, None] * w["score"], count, axis=0)
        to_a = (to_z * h).sum(1)
        to_raw = a * (to_a - np.repeat(np.add.reduceat(a * to_a, begin), count))
        to_view = to_raw[:, None] * w["attend"] * f["gate"] * (1 - f["view"] ** 2)
        to_gate = to_raw[:, None] * w["attend"] * f["view"] * f["gate"] * (1 - f["gate"])
        to_h = (to_z * a[:, None] + to_view @ w["view"].T + to_gate @ w["gate"].T) * (1 - h**2)
        slope = {
            "encode": x.T @ to_h, "encode0": to_h.sum(0), "view": h.T @ to_view, "gate": h.T @ to_gate,
            "attend": (f["view"] * f["gate"]).T @ to_raw, "score": f["z"].T @ error, "score0": error.sum(keepdims=True),
        }
        for k, g in slope.items():
            g = g + 1e-5 * w[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            w[k] -= 0.02 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return model


@F.arrow_udf(BinaryType())
def _passage_features(texts: pa.Array) -> pa.Array:
    """Encoded passages of each text for training, as float32 bytes."""
    data, off = utf8(texts)
    out = []
    for i in range(len(texts)):
        x, _ = _encode(data[off[i] : off[i + 1]], off[i : i + 2] - off[i])
        out.append(x.tobytes())
    return pa.array(out, pa.binary())


def fit_quality(labelled: DataFrame, key: Column, text: Column, label: Column, *, train_rows: int = TRAIN_ROWS) -> QualityModel | None:
    """Train on about ``train_rows`` of the labelled rows, drawn by a hash of
    their key, so that copies of a text are drawn one by one. Rows whose label is not 0 or 1 are skipped; without any row
    there is no model."""
    rows = labelled.select(key.alias("key"), text.alias("text"), label.alias("label")).where("label in (0, 1)")
    share = min(1.0, train_rows / max(rows.count(), 1))
    chosen = rows.where(drawn_by(F.xxhash64("key"), share))
    got = chosen.select("label", _passage_features("text").alias("x")).collect()
    if not got:
        return None
    got.sort(key=lambda r: (r.label, bytes(r.x)))
    bags = [np.frombuffer(r.x, np.float32).reshape(-1, FEATURES) for r in got]
    return train(np.concatenate(bags), np.array([len(b) for b in bags]), np.array([r.label for r in got], np.float32))


def quality_score(text: Column, model: QualityModel | None) -> Column:
    """Probability that a text is of good quality, from 0 to 1.

    Null reads as an empty text, which is one passage without content. Without
    a model (no labelled row) every text scores one half.
    """
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        data, off = utf8(texts)
        out = np.zeros(len(texts))
        for i, j in row_slices(off, 1 << 18):
            out[i:j] = model.scores(*_encode(data[off[i] : off[j]], off[i : j + 1] - off[i]))
        return pa.array(out)

    return score(text)


def held_out(key: Column) -> Column:
    """Whether a row is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(key.cast("string")) % 4 == 2, F.lit(False))


def fit_on_documents(documents: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Train on the labelled documents that are not held out."""
    usable = labels.where(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("labelled"), F.col("quality").alias("label"))
    texts = documents.select(F.col("doc_id").alias("id"), "text")
    rows = texts.join(usable, F.col("id") == F.col("labelled"))
    return fit_quality(rows, F.col("id"), F.col("text"), F.col("label"))


def document_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document: ``doc_id``, ``held_out``, ``score`` and
    ``predicted`` (1 from ``THRESHOLD`` on)."""
    model = fit_on_documents(documents, labels)
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
