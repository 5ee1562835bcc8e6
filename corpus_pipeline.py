"""From raw documents to a tokenized training mix, one stage after the other.

Each stage takes (spark, docs, root) and returns a DataFrame, which is written
as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import bpe, exact_dedup, language, mixing, queries, simhash
from skyledger.session import scratch_path

# A document whose best language is less likely than this is rejected.
LEAST_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents with letters in a language that the model recognises.
    It learns from the labelled documents; without any, letters suffice."""
    model = language.fit(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return (language.identify(docs, model).filter(F.col("lang_pred") != language.NONE)
            .filter(F.col("score") >= LEAST_SCORE).select(docs.columns))


def distinct_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each text, white space aside."""
    return exact_dedup.deduplicated(docs).select(docs.columns)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one(docs).select(docs.columns)


def weighted_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mix the sources to their target weights; documents may appear twice."""
    return mixing.repeated(mixing.mix(docs, mixing.word_count())).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the token ids of every document as little-endian 32-bit integers."""
    return bpe.encode(docs, bpe.read_definition(queries.tokenizer_path()))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", known_language),
    ("exact deduplication", distinct_texts),
    ("near-duplicate removal", dissimilar_texts),
    ("source mixing", weighted_sources),
    ("tokenization", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    folder = scratch_path(spark, "pipeline")
    docs = queries.documents(spark, root)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
