"""Equal texts against a plain grouping of normalised texts."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from made_texts import session, texts
from sparkelt.llm import exact_copies as ec


def test_hashes_of_pieces_add_up_to_the_whole():
    text = np.random.default_rng(3).integers(0, 256, 5_000, np.uint8).tobytes()
    base, modulus = ec.BASES[0], ec.MODULI[0]
    whole = 0
    for byte in text:
        whole = (whole * base + byte + 1) % modulus
    cuts = [0, 1, 1, 700, 4_999, 5_000]
    pieces = pa.array([text[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())
    after = np.array([len(text) - b for b in cuts[1:]])
    assert ec.piece_hashes(pieces, after, base, modulus).sum() % modulus == whole


# With moduli this small most fingerprints of a length clash.
@pytest.mark.parametrize("moduli", [ec.MODULI, (2, 3)])
@pytest.mark.parametrize("piece_bytes", [7, ec.PIECE_BYTES])
def test_groups_equal_a_plain_grouping(session, texts, piece_bytes, moduli):
    odd = [None, "", " ", "\t\n \r", "a b", "a\x0b\x0c b", "a  b", "a b", " a b", "é" * 9, "é" * 8 + "è", None]
    rows = [(i, t, "x", 0) for i, t in enumerate([*odd, *texts, *texts[:9]])]
    rows += [(None, "a b", "x", 0), (None, "only without id", "x", 0), rows[4], rows[4]]
    groups = defaultdict(list)
    plain = lambda t: re.sub("[\x20\x09-\x0d]+", " ", t or "")
    for doc_id, text, *_ in rows:
        groups[plain(text)].append(doc_id)
    docs = session.createDataFrame(rows, "doc_id long, text string, row string, size int")
    got = ec.exact_copies(docs, piece_bytes=piece_bytes, moduli=moduli).collect()
    wanted = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        kept = [True] + [False] * (len(ids) - 1)
        ordered = sorted(ids, key=lambda i: (i is None, i))
        wanted += [(i, keep, len(ids), k, digest) for i, k in zip(ordered, kept)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, wanted))


def test_empty_table(session):
    assert ec.exact_copies(session.createDataFrame([], "doc_id long, text string")).collect() == []
