"""From raw documents to packed training sequences, in five stages.

Each stage reads the documents that the one before has written.  ``run`` applies all of them to
the ``documents`` table of a folder and returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.llm import language_id, line_dedup, ngram_join, packing, source_mix
from shelfwatch.llm.common import saved, table
from shelfwatch.llm.queries import vocabulary_file


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the model knows; texts without letters and unclear ones go."""
    told = language_id.identify(docs, language_id.train(docs))
    return told.where("not rejected").select(docs.columns)


def own_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that earlier ones have."""
    return line_dedup.without_repeated_lines(docs).select(docs.columns)


def one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return ngram_join.one_of_each(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return source_mix.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in training sequences."""
    return packing.packed_documents(docs, vocabulary_file())


STAGES = [
    ("language ID", known_language),
    ("line dedup", own_lines),
    ("n-gram Jaccard join", one_per_group),
    ("source mix", mixed_sources),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table; each result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
