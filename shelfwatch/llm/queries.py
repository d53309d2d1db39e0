"""The corpus operators over the tables of one folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import alignment, exact_dedup, language_id, line_dedup, ngram_join, packing, repeats, source_mix, url_rules, vector_search, warc_archive, word_bpe
from .common import table

#: Site rules for crawled pages: verdict, then host and start of the path.
SITE_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def vocabulary_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names; the byte-level one by default."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(key: str = "doc_id"):
    """A quarter of the keys, never learned from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return vector_search.top_matches(table(spark, root, "embeddings"), "vec_id % 50 = 0", k=5)


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words taken of each document when sources are mixed to their target weights."""
    return source_mix.mixed_sizes(table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, by a model that never saw the held-out ones."""
    documents = table(spark, root, "documents")
    model = language_id.train(documents.where(F.col("doc_id").isNotNull() & ~held_out()))
    told = language_id.identify(documents.select("doc_id", "text"), model)
    return told.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the one that stays of its group of equal texts."""
    return exact_dedup.exact_copies(table(spark, root, "documents"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages the site rules allow or block."""
    return url_rules.judge_urls(table(spark, root, "pages"), SITE_RULES)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats, in strings of 200 bytes."""
    return repeats.repeat_digest(table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return ngram_join.near_duplicates(table(spark, root, "documents"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that earlier documents have."""
    return line_dedup.without_repeated_lines(table(spark, root, "documents").select("doc_id", "text"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as tokens in sequences of 2048."""
    return packing.packed_documents(table(spark, root, "documents"), vocabulary_file())


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as a WARC record, read back from the archive."""
    return warc_archive.archived_pages(spark, table(spark, root, "pages"))


def word_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's word tokens and of the text that they decode to."""
    vocabulary = vocabulary_file("word_bpe_49k.json")
    tokens = word_bpe.decoded(word_bpe.encoded(table(spark, root, "documents"), vocabulary), vocabulary)
    sha = lambda text: F.sha2(text.cast("binary"), 256)
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), sha(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"), sha(F.col("text")).alias("decoded_sha256"))


def token_links(spark: SparkSession, root: str) -> DataFrame:
    """How the byte-level tokens of every document line up with its sentencepiece tokens."""
    rows = alignment.aligned(table(spark, root, "documents"), vocabulary_file(), vocabulary_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return alignment.with_corpus_counts(rows.withColumn("groups_sha256", digest).drop("groups"))
