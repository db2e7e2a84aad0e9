"""Near-duplicate texts and embeddings against comparisons of all pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from made_texts import session, texts
from sparkelt.llm import embedding_links, jaccard_join
from sparkelt.llm.components import connected_components
from sparkelt.llm.scratch import Scratch


def _expected(linked: np.ndarray) -> list[tuple[int, int]]:
    """Smallest reachable position and number of links of each position."""
    root = list(range(len(linked)))
    for _ in root:
        root = [min([root[i], *(root[j] for j in np.flatnonzero(linked[i]))]) for i in range(len(root))]
    return list(zip(root, linked.sum(1).tolist()))


def test_components_of_a_long_chain(session):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (5, 5), (101, 100), (200, 200), (None, 3)]
    got = connected_components(session.createDataFrame(edges, "a long, b long"), Scratch(session, "test"))
    assert {tuple(r) for r in got.collect()} == {(i, 0) for i in range(61)} | {(100, 100), (101, 100)}


def test_jaccard_join_equals_all_pairs(session, texts, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_TEXTS", 8)  # large groups span many tiles
    grams = [frozenset(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))) if w else frozenset() for w in (t.lower().split() for t in texts)]
    n = len(texts)
    linked = np.array([[i != j and bool(grams[i]) and len(grams[i] & grams[j]) >= 0.8 * len(grams[i] | grams[j]) for j in range(n)] for i in range(n)])
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(n, None, "x", "y"), (None, texts[0], "x", "y"), (0, texts[0], "x", "y")]
    df = session.createDataFrame(rows, "doc_id long, text string, id string, copies string")
    got = {r.doc_id: (r.class_id, r.n_links) for r in jaccard_join.jaccard_join(df).collect()}
    assert got == dict(enumerate(_expected(linked))) | {n: (n, 0)}
    assert linked.sum() > 8 * 8  # the near copies need more than one tile


def test_embedding_links_equal_all_pairs(session, monkeypatch):
    monkeypatch.setattr(embedding_links, "LEAF_VECTORS", 60)
    monkeypatch.setattr(embedding_links, "TILE_VECTORS", 25)
    rng = np.random.default_rng(1)
    x = rng.standard_normal((400, 16))
    x[100:160] = x[100] + 0.08 * rng.standard_normal((60, 16))
    x[160:170] = x[5]
    unit = x.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.95) & ~np.eye(400, dtype=bool)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [1.0, 2.0], [float("inf")] * 16]
    rows += [(400 + i, v, 2) for i, v in enumerate(odd)] + [(None, x[0].tolist(), 3), (0, x[0].tolist(), 3)]
    df = session.createDataFrame(rows, "vec_id long, embedding array<float>, leaf int")
    got = {r.vec_id: (r.component_id, r.n_links) for r in embedding_links.embedding_links(df).collect()}
    assert [got[i] for i in range(400, 407)] == [(i, 0) for i in range(400, 407)]
    want = _expected(linked)
    assert all(got[i][1] <= want[i][1] for i in range(400))  # no link below the limit
    assert sum(got[i][1] for i in range(400)) >= 0.97 * linked.sum()


def test_embedding_links_inside_a_large_dense_group(session):
    n, group = 12_000, 4_000
    rng = np.random.default_rng(2)
    x = rng.standard_normal((n, 64))
    x[:group] = x[0] + 0.17 * rng.standard_normal((group, 64))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = np.concatenate([(unit[i : i + 1000] @ unit.T >= 0.95).sum(1) - 1 for i in range(0, n, 1000)])
    assert links[:group].mean() > 0.9 * group
    df = session.createDataFrame(pa.table({"vec_id": np.arange(n), "embedding": list(x)}))
    got = {r.vec_id: r.n_links for r in embedding_links.embedding_links(df).collect()}
    assert [got[i] for i in range(n)] == links.tolist()


def test_empty_tables(session):
    assert jaccard_join.jaccard_join(session.createDataFrame([], "doc_id long, text string")).count() == 0
    assert embedding_links.embedding_links(session.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_tiles_of_one_group_are_spread_over_tasks(session, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_TEXTS", 5)
    monkeypatch.setattr(embedding_links, "TILE_VECTORS", 5)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: session.conf.get(k) for k in settings}
    for k, v in settings.items():
        session.conf.set(k, v)
    try:
        ids = session.range(60).withColumn("copies", F.lit(1))
        texts = ids.withColumn("text", F.concat(F.lit("text "), "id"))
        classes = texts.select("id", "copies", F.unhex(F.md5("text")).alias("digest"))
        groups = ids.select(F.col("id").alias("node"), F.lit(0).alias("component"))
        tiles = jaccard_join._tiles(texts.select("id", "text"), classes, groups, Scratch(session, "test"))
        vectors = ids.select("*", F.lit(2).alias("size"), F.array(F.lit(1.0), "id").alias("vector"), F.array(F.lit(7)).alias("leaves"))
        for dealt in (tiles, embedding_links._tiles(vectors)):
            places = dealt.select("one", "other", F.spark_partition_id().alias("task")).distinct().collect()
            assert len(places) == len({(r.one, r.other) for r in places}) > 60  # a tile is in one place
            assert len({r.task for r in places}) == 8
    finally:
        for k, v in before.items():
            session.conf.set(k, v)
