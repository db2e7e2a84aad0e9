"""Byte-level BPE and packing against the public tokenizer libraries."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from made_texts import session
from sparkelt.llm import byte_bpe, packing
from sparkelt.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_file
from sparkelt.llm.scratch import Scratch

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _odd_texts() -> list[str]:
    rng = random.Random(5)
    parts = [*"aslltrvemd''''  \n\t1é.!?   ", "'s", "'re", " '", "漢", "😀", "́", "x" * 60, "٣", "\x1c", "İ", "ß"]
    made = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    # Every character between an apostrophe's two sides, newer letters included.
    points = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    made += ["".join(f"a{chr(c)}'s" for c in points[i : i + 4096]) for i in range(0, len(points), 4096)]
    return [*made, "", "a" * 5000, " " * 300, "<|endoftext|>", "It's we'll 'round"]


def test_byte_bpe_equals_the_library(session):
    with open(tokenizer_file(BYTE_TOKENIZER), "rb") as f:
        ranks = byte_bpe.read_ranks(f.read())
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = _odd_texts()
    df = session.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in byte_bpe.encoded_documents(df, tokenizer_file(BYTE_TOKENIZER)).collect()}
    assert bytes(got[-1].ids) == b"" == bytes(got[-1].decoded)
    for i, text in enumerate(texts):
        assert np.frombuffer(got[i].ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(got[i].decoded) == text.encode()


def test_scan_equals_stepwise_states():
    functions = np.random.default_rng(2).integers(0, 256, 5000).astype(np.uint8)
    state, want = byte_bpe.FREE, []
    for f in functions.tolist():
        want.append(state)
        state = f >> 2 * state & 3
    assert byte_bpe.scan_states(functions).tolist() == want


def test_packed_documents_hold_the_right_ids(session):
    path = tokenizer_file(WORD_TOKENIZER)
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    texts = _odd_texts()[-900:]
    df = session.createDataFrame([*enumerate(texts), (None, None), (3, texts[3])], "doc_id long, text string")
    rows = packing.pack_documents(df, path, capacity=64).collect()
    pieces = {(r.doc_id, r.piece): r for r in rows}
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 0], "<u4")
        for at in range(0, len(ids), 64):
            r, part = pieces[i, at // 64], ids[at : at + 64]
            assert (r.start, r.length, r.ids_crc32) == (at, len(part), zlib.crc32(part.tobytes()))
    filled: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 64
    least = packing.fewest_sequences(np.array([r.length for r in rows]), 64)
    assert least <= len(filled) <= least * 1.02 + 1


def test_gaps_of_all_partitions_are_joined(session, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_TASK", 10)
    pieces = session.range(640).selectExpr("id AS doc_id", "0 AS piece", "0L AS start", "1L AS length", "id AS ids_crc32")
    packed = packing.pack_pieces(pieces, Scratch(session, "test"), capacity=1000).collect()
    assert len({r.sequence_id for r in packed}) == 1
    assert sorted(r.offset for r in packed) == list(range(640))


def test_no_task_packs_more_than_its_share(session, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_TASK", 500)
    loads = []

    class Watched(Scratch):
        def save(self, df, name):
            saved = super().save(df, name)
            loads.append([r["count"] for r in saved.groupBy(F.shiftright("sequence_id", 32)).count().collect()])
            return saved

    pieces = session.range(8000).selectExpr("id AS doc_id", "0 AS piece", "0L AS start", "600 + xxhash64(id) % 150 + 150 AS length", "id AS ids_crc32")
    packed = packing.pack_pieces(pieces, Watched(session, "test"), capacity=2048).collect()
    assert len(loads) > 3 and len(loads[-1]) == 1
    assert max(map(max, loads)) < 1.25 * 500
    assert sorted(r.doc_id for r in packed) == list(range(8000))
    filled = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 2048
    in_one_task = packing.best_fit_decreasing(np.sort([r.length for r in packed])[::-1], 2048)[2]
    assert len(filled) <= 1.01 * len(in_one_task)


@pytest.mark.parametrize("lengths, least", [([], 0), ([6, 6, 6], 3), ([5, 5, 5, 5], 2), ([4, 4, 4, 4], 2), ([10, 1], 2)])
def test_lower_bound(lengths, least):
    assert packing.fewest_sequences(np.array(lengths, dtype=np.int64), 10) == least


def test_tokenizer_folder_is_a_parameter():
    assert tokenizer_file("a.json", "/x") == os.path.join("/x", "a.json")
