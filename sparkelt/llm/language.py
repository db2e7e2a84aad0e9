"""Language identification by fusing independent evidence with Bayes' rule.

Evidence of a row: its text (byte n-gram likelihoods), the language its markup
declares, and the address it came from. The address works through a prior that
is smoothed level by level: the languages seen on its host, pulled towards
those of its address suffix, pulled towards those of all rows. Every count
behind the declared-language and address tables is a grouped aggregation over
all rows; only the n-gram table is fitted on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from sparkelt.llm.hashing import row_slices, utf8
from sparkelt.llm.scratch import Scratch, drawn_by

LANGUAGES = ("de", "en", "es", "fr")
NGRAM_BUCKETS = 1 << 15
# Rows that the n-gram table is fitted on, at most about this many.
SAMPLE_ROWS = 8_000
# Neighbouring n-grams share bytes, so a long text counts as this many
# independent ones at most.
INDEPENDENT_NGRAMS = 60
# Pseudo-counts with which a parent level speaks in the prior of a child.
PRIOR_WEIGHT = 20.0
MIN_PROBABILITY = 0.5


def _ngram_buckets(data: np.ndarray) -> np.ndarray:
    """Bucket of the three bytes that start at each position but the last two."""
    x = data.astype(np.uint32)
    code = x[:-2] | (x[1:-1] << np.uint32(8)) | (x[2:] << np.uint32(16))
    return (code * np.uint32(2654435761)) >> np.uint32(17)


@F.arrow_udf(ArrayType(StructType([StructField("bucket", LongType()), StructField("n", LongType())])))
def _count_ngrams(texts: pa.Array) -> pa.Array:
    data, off = utf8(texts)
    sizes, buckets, counts = [0], [], []
    for i in range(len(texts)):
        part = data[off[i] : off[i + 1]]
        n = np.bincount(_ngram_buckets(part)) if len(part) > 2 else np.zeros(0, np.int64)
        used = np.flatnonzero(n)
        sizes.append(len(used))
        buckets.append(used)
        counts.append(n[used])
    join = lambda parts: np.concatenate(parts).astype(np.int64) if parts else np.zeros(0, np.int64)
    pairs = pa.StructArray.from_arrays([pa.array(join(buckets)), pa.array(join(counts))], ["bucket", "n"])
    return pa.ListArray.from_arrays(np.cumsum(sizes).astype(np.int32), pairs)


def _fit_ngrams(rows: DataFrame, languages: Sequence[str], sample_rows: int) -> np.ndarray:
    """Log-probability of each bucket in each language, from rows that declare
    one. The sample is drawn by a hash of the text, so it is the same each run."""
    known = rows.where(F.col("declared").isin(*languages))
    total = known.count()
    share = min(1.0, sample_rows / max(total, 1))
    sample = known.where(drawn_by(F.xxhash64("text"), share))
    counts = (
        sample.select("declared", F.explode(_count_ngrams("text")).alias("g"))
        .groupBy("declared", "g.bucket")
        .agg(F.sum("g.n").alias("n"))
        .collect()  # at most one row per bucket and language
    )
    table = np.full((NGRAM_BUCKETS, len(languages)), 0.5)
    for r in counts:
        table[r.bucket, languages.index(r.declared)] += r.n
    return np.log(table / table.sum(0)).astype(np.float32)


def _text_evidence(table: np.ndarray):
    """Log-likelihood of a text in each language, as if its n-grams were
    independent up to a limit. A text of under three bytes says nothing."""

    @F.arrow_udf(ArrayType(DoubleType()))
    def evidence(texts: pa.Array) -> pa.Array:
        data, off = utf8(texts)
        out = np.zeros((len(texts), table.shape[1]))
        for i, j in row_slices(off, 1 << 18):
            part, begin = data[off[i] : off[j]], off[i : j + 1] - off[i]
            if len(part) < 3:
                continue
            bucket = _ngram_buckets(part)
            first, last = np.minimum(begin[:-1], len(bucket)), np.maximum(begin[1:] - 2, begin[:-1])
            n = last - first
            for k in range(table.shape[1]):
                total = np.concatenate([[0.0], np.cumsum(table[bucket, k], dtype=np.float64)])
                out[i:j, k] = np.where(n > 0, (total[np.minimum(last, len(bucket))] - total[first]) / np.maximum(n, 1), 0)
            out[i:j] *= np.minimum(n, INDEPENDENT_NGRAMS)[:, None]
        return pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * out.shape[1], out.ravel())

    return evidence


def _shares(counts: Column, parent: Column, weight: float) -> Column:
    """Counts per language smoothed towards the shares of the parent level."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return F.zip_with(counts, parent, lambda n, p: (n + p * weight) / (total + weight))


def _language_counts(languages: Sequence[str]) -> Column:
    return F.array(*[F.count(F.when(F.col("guess") == k, 1)).cast("double") for k in range(len(languages))])


def identify_language(
    rows: DataFrame,
    key: Column,
    text: Column,
    *,
    declared: Column | None = None,
    host: Column | None = None,
    suffix: Column | None = None,
    languages: Sequence[str] = LANGUAGES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Most probable language of every row.

    ``declared`` is the language that markup or metadata states (only its
    primary subtag counts, in any case), ``host`` and ``suffix`` are parts of
    the row's address; each may be null or left out.

    Returns ``key`` as given, ``language`` (``und`` if no language reaches a
    probability of one half, or the text holds no letter), ``probability`` and
    ``text_language``, the most likely one by the text alone. Rows with null
    or empty texts are undetermined. Repeated rows each give a row, an empty
    table gives none, and other columns are ignored.
    """
    languages = tuple(languages)
    scratch = Scratch(rows.sparkSession, "language")
    none = F.lit(None).cast("string")
    code = F.lower(F.regexp_extract(declared if declared is not None else none, "^\\s*([A-Za-z]{2,3})(?![A-Za-z])", 1))
    plain = rows.select(
        key.alias("key"),
        F.lower(text).alias("text"),
        code.alias("declared"),
        (host if host is not None else none).alias("host"),
        (suffix if suffix is not None else none).alias("suffix"),
    )
    table = _fit_ngrams(plain, languages, sample_rows)
    scored = plain.select(
        "key",
        F.when(F.col("declared").isin(*languages), F.col("declared")).otherwise("").alias("declared"),
        F.coalesce("host", F.lit("")).alias("host"),
        F.coalesce("suffix", F.lit("")).alias("suffix"),
        F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False)).alias("written"),
        _text_evidence(table)("text").alias("evidence"),
    ).withColumn("guess", F.when(F.col("written"), F.array_position("evidence", F.array_max("evidence")) - 1))
    scored = scratch.save(scored, "scored")

    counts = _language_counts(languages)
    even = F.array(*[F.lit(1.0 / len(languages))] * len(languages))
    # One row per declared language, and one for all rows.
    by_declared = {r.declared: r.n for r in scored.groupBy("declared").agg(counts.alias("n")).collect()}
    seen = np.array(list(by_declared.values()) or [[0.0] * len(languages)])
    whole = (seen.sum(0) + 1) / (seen.sum() + len(languages))
    likely = {d: np.log((np.array(n) + 1) / (seen.sum(0) + len(by_declared))) for d, n in by_declared.items()}
    vector = lambda v: F.array(*[F.lit(float(x)) for x in v])
    statement = F.lit(None)
    for d, v in likely.items():
        statement = F.when(F.col("declared") == d, vector(v)).otherwise(statement)

    by_host = scratch.save(scored.groupBy("suffix", "host").agg(counts.alias("n")), "hosts")
    added = F.array(*[F.sum(F.col("n")[k]) for k in range(len(languages))])
    by_suffix = by_host.groupBy("suffix").agg(added.alias("m"))
    by_suffix = by_suffix.select("suffix", _shares(F.col("m"), vector(whole), PRIOR_WEIGHT).alias("parent"))
    prior = by_host.join(by_suffix, "suffix").select(
        "suffix", "host", _shares(F.col("n"), F.col("parent"), PRIOR_WEIGHT).alias("prior")
    )

    fused = scored.join(prior.hint("rebalance"), ["suffix", "host"], "left")
    weight = F.zip_with(
        F.zip_with("evidence", F.coalesce(statement, even), lambda a, b: a + b),
        F.coalesce("prior", even),
        lambda a, b: a + F.log(b),
    )
    fused = fused.withColumn("weight", weight).withColumn("top", F.array_max("weight"))
    mass = F.aggregate("weight", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("top")))
    names = F.array(*[F.lit(x) for x in languages])
    fused = fused.withColumn("probability", F.when(F.col("written"), 1 / mass).otherwise(0.0))
    best = F.element_at(names, F.array_position("weight", F.col("top")).cast("int"))
    return fused.select(
        "key",
        F.when(F.col("probability") >= MIN_PROBABILITY, best).otherwise("und").alias("language"),
        "probability",
        F.when(F.col("written"), F.element_at(names, F.col("guess").cast("int") + 1)).otherwise("und").alias("text_language"),
    )


def page_language(pages: DataFrame) -> DataFrame:
    """Language of every web page (columns ``page_id``, ``url``, ``html``) from
    its visible text, its ``lang`` attribute and its address."""
    markup = "(?is)<(script|style|nav)\\b.*?</\\1\\s*>|<!--.*?-->|<[^>]*>"
    host = F.lower(F.regexp_extract("url", "^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    found = identify_language(
        pages,
        F.col("page_id"),
        F.regexp_replace("html", markup, " "),
        declared=F.regexp_extract("html", "(?i)<html\\b[^>]*?\\blang\\s*=\\s*[\"']?([A-Za-z-]+)", 1),
        host=host,
        suffix=F.regexp_extract(host, "\\.([^.]+)$", 1),
    )
    return found.withColumnRenamed("key", "page_id")
