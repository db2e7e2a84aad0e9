"""Distances of sources against a plain calculation over all terms."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from made_texts import session
from sparkelt.llm.divergence import source_divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def _plain(rows, least, top):
    terms = lambda t: ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in TERM.findall(t or "")]
    docs = [(lang or "", source or "", terms(text)) for lang, source, text in rows]
    out = []
    for lang in {d[0] for d in docs}:
        mine = [d for d in docs if d[0] == lang]
        found = Counter(t for d in mine for t in set(d[2]))
        kept = {t for t, n in found.items() if n >= least}

        def shares(some):
            count = Counter(t for d in some for t in d[2] if t in kept)
            total = sum(count.values()) + 5 * len(kept)
            return count, {t: 1 + 1_000_000_000 * (count[t] + 5) // total for t in kept}

        _, whole = shares(mine)
        groups = {s: shares([d for d in mine if d[1] == s]) for s in {d[1] for d in mine}}
        for source, (count, p) in groups.items():
            pairs = [(sum(abs(p[t] - q[t]) for t in kept), s) for s, (_, q) in groups.items() if s != source]
            more = [(p[t] - whole[t], t) for t in kept if count[t] and p[t] > whole[t]]
            for part, items, limit in (("pair", pairs, None), ("term", more, top)):
                ranked = sorted(items, key=lambda i: (-i[0], i[1].encode()))[:limit]
                out += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.mark.parametrize("shard_postings", [9, 1_000_000])
def test_distances_equal_a_plain_calculation(session, shard_postings):
    rng = random.Random(8)
    words = ["Été", "the", "THE", "a1b", "x_y", "naïve", "漢字", "İi", "zz", " ", "Q"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = []
    for _ in range(160):
        lang, source = rng.choice(["aa", "bb", "", None]), rng.choice(["s", "t", "u", "é", None])
        text = rng.choice([" ", "-", "\n"]).join(rng.choices(words, k=rng.randint(0, 30)) + [source or ""] * 3)
        rows.append((lang, source, text))
    rows += rows[:20] + [("aa", "silent", None), ("aa", "silent", ""), ("bb", "digits", "1 2 3"), ("none", "s", "few"), ("none", "t", ""), ("one", "s", "w")]
    docs = session.createDataFrame([(*r, "x") for r in rows], "lang string, source string, text string, term string")
    got = source_divergence(docs, min_documents=8, top=5, shard_postings=shard_postings)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == _plain(rows, 8, 5)


def test_empty_table(session):
    assert source_divergence(session.createDataFrame([], "lang string, source string, text string")).collect() == []
