"""Corpus operators applied to the tables of one folder.

Each function takes (spark, root), reads whole tables under ``root`` and
returns one row per document.  Digests stand in for long results, so that two
runs can be compared without moving texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (bpe, exact_dedup, language, language_model, licenses, mixing, packing, quality,
                           secret_scan, sharding, simhash, source_terms, whitening)
from skyledger.llm.rows import stored


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level BPE file in ``folder``, by default in $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document and decode it again: number of tokens, SHA-256 of
    the ids and of the decoded text."""
    definition = bpe.read_definition(tokenizer_path(tokenizers))
    docs = documents(spark, root).select("doc_id", "text")
    encoded = bpe.encode(docs, definition).drop("text")
    return bpe.decode(encoded, definition).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language.  A third of the documents, chosen by
    a checksum of their id, is held out from training to measure accuracy."""
    docs = documents(spark, root).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.fit(docs.filter(~held_out))
    return (language.identify(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mix the sources 3 : 1 : 2 to one and a half times the corpus, in words,
    using no document more than twice."""
    sized = stored(documents(spark, root).select("doc_id", "source", mixing.word_count().alias("size")))
    return (mixing.mix(sized, F.col("size"))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.col("copies")).alias("taken")))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash of every document over shingles of three words, and the group of
    documents that it is linked to by fingerprints at most three bits apart."""
    docs = documents(spark, root).select("doc_id", "text")
    prints = simhash.fingerprints(docs).drop("text")
    return simhash.linked(prints, "doc_id").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the one that stays of all that have its text."""
    docs = documents(spark, root).select("doc_id", "text")
    return exact_dedup.members(docs, columns=["doc_id"]).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_shards(spark: SparkSession, root: str, limit: int = 8 << 20) -> DataFrame:
    """The shard of every document, with shards of at most ``limit`` bytes of text."""
    sized = documents(spark, root).select("doc_id", F.octet_length("text").alias("n_bytes"))
    return sharding.shard(sized, F.col("n_bytes"), limit).select("doc_id", "n_bytes", "shard", "shard_size")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document's words, signs and repetitions, and whether the
    quality rules keep it."""
    docs = documents(spark, root).select("doc_id", "text")
    return quality.judge(docs).select("doc_id", *quality.COUNTS, "base_failed", "kept")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that each document names or contains."""
    found = licenses.scan(documents(spark, root).select("doc_id", "text"))
    return found.select("doc_id", "n_words", F.col("n_places").alias("n_base"), "first_word", "last_word",
                        F.array_join("phrase_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: how many of each exact kind, a digest of
    where they stand, and all spans."""
    docs = documents(spark, root).select("doc_id", "text")
    found = secret_scan.scan(docs, secret_scan.learn(secret_scan.labelled(docs)))
    kinds = [kind for kind, *_ in secret_scan.PATTERNS]

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    base = F.filter("secrets", lambda x: x["kind"].isin(kinds))
    return found.select("doc_id", *map(count, kinds), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Pseudo-log-likelihood of every document under a model of the corpus."""
    docs = documents(spark, root).select("doc_id", "text")
    return language_model.score(docs, language_model.train(docs)).drop("text")


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along the four components of largest variance, one row
    for each component, with the share of the variance that it explains."""
    table = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    vectors = whitening.distinct_vectors(table)
    model = whitening.fit(vectors)
    explained = F.array(*map(F.lit, model.explained)).cast("array<double>")
    return (whitening.whiten(table, model)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                    "deviation", "whitened", F.get(explained, F.col("place")).alias("explained"),
                    F.lit(whitening.identity_error(vectors, model)).alias("identity_error")))


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's tokens in sequences of 4096, with a checksum of each piece."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    return packing.pack(documents(spark, root), definition, end_id=2).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """For every source of each language, how far it is from the others and
    which words it uses more than the language does."""
    return source_terms.divergence(documents(spark, root))
