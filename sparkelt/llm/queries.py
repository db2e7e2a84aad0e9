"""Runnable jobs over a folder of corpus tables: ``job(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkelt.llm import jaccard_join as jaccard
from sparkelt.llm import byte_bpe, divergence, embedding_links, exact_copies, language, packing, personal_data, quality, search, secrets, warc, whitening
from sparkelt.llm.scratch import prepare
from sparkelt.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_multi_50k.tiktoken"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of near-duplicate links of every document."""
    return jaccard.jaccard_join(read_table(prepare(spark), data_dir, "documents"))


def page_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page."""
    return language.page_language(read_table(prepare(spark), data_dir, "pages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    prepare(spark)
    return quality.document_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document placed into training sequences."""
    documents = read_table(prepare(spark), data_dir, "documents")
    return packing.pack_documents(documents, tokenizer_file(WORD_TOKENIZER))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document."""
    return secrets.find_secrets(read_table(prepare(spark), data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of byte-level BPE ids of every document, and digests of its ids
    and of the text decoded from them."""
    documents = read_table(prepare(spark), data_dir, "documents")
    coded = byte_bpe.encoded_documents(documents, tokenizer_file(BYTE_TOKENIZER))
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page, written to WARC archives and read back."""
    return warc.archive_round_trip(read_table(prepare(spark), data_dir, "pages"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: how many spans of each kind the patterns
    settle, a digest of those, and all spans as ``kind:start:end``."""
    found = personal_data.personal_data(read_table(prepare(spark), data_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    settled = F.filter("found", lambda s: s["by_pattern"])
    count = lambda kind: F.size(F.filter(settled, lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(listed(settled), 256).alias("base_sha256"),
        listed("found").alias("spans"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding."""
    return embedding_links.embedding_links(read_table(prepare(spark), data_dir, "embeddings"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best BM25 matches of every document whose id is a multiple of
    100, among all documents."""
    documents = read_table(prepare(spark), data_dir, "documents")
    return search.top_documents(documents, F.col("doc_id") % 100 == 0)


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts that every document is in."""
    return exact_copies.exact_copies(read_table(prepare(spark), data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on its 16 leading components, scaled to unit variance."""
    return whitening.whitened_embeddings(read_table(prepare(spark), data_dir, "embeddings"))


def diverging_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ, and in which terms."""
    return divergence.source_divergence(read_table(prepare(spark), data_dir, "documents"))
