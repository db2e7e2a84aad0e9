"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes what the one before it kept: documents without a recognisable
language go, then those of poor quality, then all but one of each group of near
duplicates; secrets are replaced in the text; the rest is tokenised and packed.
A stage's result is stored before the next one starts, so a lost executor or a
stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkelt.llm.jaccard_join import jaccard_join
from sparkelt.llm.language import identify_language
from sparkelt.llm.packing import pack_documents
from sparkelt.llm.quality import THRESHOLD, fit_on_documents, quality_score
from sparkelt.llm.queries import WORD_TOKENIZER, tokenizer_file
from sparkelt.llm.scratch import Scratch, prepare
from sparkelt.llm.secrets import REPLACEMENT, find_secrets, redact_secrets
from sparkelt.sources.tables import read_table


ROW = "_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for every row, since ids can repeat or
    be missing. It is stored, so that every later read sees the same numbers."""
    return Scratch(docs.sparkSession, "pipeline").save(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def _without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """The numbered ``rows`` less the rejected ones, without their numbers. The
    rejected numbers are stored first, so Spark knows their size when it picks
    the join and leaves the texts unshuffled where it can."""
    stored = Scratch(rows.sparkSession, "pipeline").save(rejected.select(ROW), "rejected")
    return rows.join(stored, ROW, "left_anti").drop(ROW)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be told."""
    prepare(spark)
    rows = _numbered(docs)
    found = identify_language(rows, F.col(ROW), F.col("text"), declared=F.col("lang"), host=F.col("source"))
    return _without(rows, found.where("language = 'und'").withColumnRenamed("key", ROW))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality model scores at its threshold or above."""
    prepare(spark)
    model = fit_on_documents(docs, read_table(spark, sf_dir, "labels"))
    if model is None:  # nothing to learn from, so nothing to reject by
        return docs
    return docs.where(quality_score(F.col("text"), model) >= THRESHOLD)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group. Texts
    without words are in no group; of those, copies with the same id go."""
    prepare(spark)
    scratch = Scratch(spark, "pipeline")
    rows = _numbered(docs)
    linked = jaccard_join(rows, ROW).where("n_links > 0").select(F.col("doc_id").alias(ROW), "class_id")
    linked = scratch.save(linked.join(rows.select(ROW, "doc_id"), ROW), "linked")
    wordless = rows.where(~F.coalesce(F.col("text").rlike("[^\\x00-\\x20]"), F.lit(False))).select(ROW, "doc_id", "text")
    # A document with an id goes before one without.
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW].alias(ROW)
    kept = linked.groupBy("class_id").agg(first).select(ROW).union(wordless.groupBy("doc_id", "text").agg(F.min(ROW).alias(ROW)).select(ROW))
    return _without(rows, linked.select(ROW).union(wordless.select(ROW)).join(kept, ROW, "left_anti"))


def secrets_replaced(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every document, with secrets in its text replaced."""
    prepare(spark)
    clean = redact_secrets(docs, find_secrets(docs))
    length = F.when(F.contains("text", F.lit(REPLACEMENT)), F.length("text")).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents into training sequences."""
    prepare(spark)
    return pack_documents(docs, tokenizer_file(WORD_TOKENIZER))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", one_of_near_duplicates),
    ("secrets", secrets_replaced),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    scratch = Scratch(prepare(spark), "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir), name)
    return docs
