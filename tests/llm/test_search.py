"""Text search against scores worked out for every pair."""

import math
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sparkelt.llm.scratch import Scratch
from sparkelt.llm.search import B, K1, top_documents


def test_search_equals_full_scoring(spark):
    rng = random.Random(4)
    texts = [" ".join(f"w{int(rng.paretovariate(0.6)) % 300}" for _ in range(rng.randint(1, 80))) for _ in range(400)]
    texts[10], texts[20], texts[30] = None, "", texts[31]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {(r.query_id, r["rank"]): (r.doc_id, r.score) for r in top_documents(df, F.col("doc_id") % 10 == 0, top=5).collect()}

    counts = [Counter((t or "").split()) for t in texts]
    mean = sum(sum(c.values()) for c in counts) / len(texts)
    having = Counter(w for c in counts for w in c)
    weight = {w: math.log1p((len(texts) - n + 0.5) / (n + 0.5)) for w, n in having.items()}
    want = {}
    for q in range(0, len(texts), 10):
        scores = []
        for d, c in enumerate(counts):
            damping = K1 * (1 - B + B * sum(c.values()) / mean)
            score = sum(weight[w] * c[w] * (K1 + 1) / (c[w] + damping) for w in counts[q] if w in c)
            if score:
                scores.append((-round(score, 9), d, score))
        want |= {(q, i): (d, s) for i, (_, d, s) in enumerate(sorted(scores)[:5], 1)}
    assert got.keys() == want.keys()
    assert [got[k][1] for k in sorted(got)] == pytest.approx([want[k][1] for k in sorted(got)])
    assert sum(got[k][0] == want[k][0] for k in got) >= len(got) - 4  # sums may differ in the last digit on ties


def test_large_shards_are_stored_one_by_one(spark, monkeypatch):
    """Neither the writer nor a reader of the index holds more than a large shard."""
    saved, save = {}, Scratch.save

    def spy(self, df, name, *options):
        saved[name] = save(self, df, name, *options)
        return saved[name]

    monkeypatch.setattr(Scratch, "save", spy)
    words = F.transform(F.sequence(F.lit(1), F.lit(120)), lambda i: F.hash("doc_id", i).cast("string"))
    df = spark.range(0, 20_000, 1, 1).withColumnRenamed("id", "doc_id").withColumn("text", F.array_join(words, " "))
    found = top_documents(df, F.col("doc_id") % 10_000 == 0).where("rank = 1").collect()
    assert sorted((r.query_id, r.doc_id) for r in found) == [(0, 0), (10_000, 10_000)]
    files = [pq.ParquetFile(path.removeprefix("file:")).metadata for path in saved["index"].inputFiles()]
    groups = [file.row_group(i).num_rows for file in files for i in range(file.num_row_groups)]
    assert sum(groups) == 3 and max(groups) == 1


def test_search_of_copies_and_of_texts_without_words(spark):
    texts = ["red fox", "red fox", "red fox", None, "", "blue"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    found = top_documents(df, F.lit(True), top=2).collect()
    assert sorted((r.query_id, r["rank"], r.doc_id) for r in found) == [(q, k, k - 1) for q in range(3) for k in (1, 2)] + [(5, 1, 5)]
    assert top_documents(df.where("doc_id in (3, 4)"), F.lit(True)).count() == 0
