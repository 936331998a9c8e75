"""Prepare documents for training: language, quality, near-duplicates, source mix, tokens.

Every stage takes ``(spark, docs, tables_root)`` and returns a DataFrame that is
stored before the next stage reads it.  All but the last keep the columns of
``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsflow.llm import byte_pairs, language, mixing, near_duplicates, quality
from oddsflow.llm.common import read, stored


def known_language(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return language.in_known_language(docs)


def good_quality(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.good_documents(docs, read(spark, tables_root, "labels"))


def one_of_each(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_duplicates.without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mixing.mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Token ids of every document."""
    return byte_pairs.encode(docs, byte_pairs.read_ranks(byte_pairs.rank_file()))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("mixing", mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_root: str) -> DataFrame:
    """All stages over the documents below ``tables_root``."""
    docs = read(spark, tables_root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_root), name)
    return docs
