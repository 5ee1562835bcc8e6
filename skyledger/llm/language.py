"""Language identification with multinomial naive Bayes.

A text is seen as its character 1- to 3-grams, each hashed into one of
``BUCKETS`` buckets.  Spark counts the buckets per language over labelled
documents; the resulting matrix of log-probabilities (languages x buckets,
a few MB at most) is broadcast, and every document is scored by summing the
rows of the buckets that it holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.rows import in_small_batches, packed, unpacked

BUCKETS = 1 << 15
NONE = "und"
# Characters scored at a time: bounds the memory that a long text takes.
BLOCK = 1 << 18

# Digits, punctuation and control characters say little about a language.
_ASCII = np.array([c if chr(c).isalpha() else 32 for c in range(128)], dtype=np.uint32)
_FACTORS = np.array([2654435761, 2246822519, 3266489917], dtype=np.uint32)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # buckets x languages, log-probabilities
    prior: np.ndarray


def _codes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    return np.where(codes < 128, _ASCII[codes & 127], codes)


def _buckets(codes: np.ndarray) -> Iterator[np.ndarray]:
    """For n = 1, 2 and 3, the bucket of the n-gram that starts at each of the
    characters but the last two."""
    size = len(codes) - 2
    mixed = np.zeros(size, dtype=np.uint32)
    for n, factor in enumerate(_FACTORS):
        mixed = (mixed ^ (codes[n:n + size] + np.uint32(n + 1))) * factor
        yield (mixed ^ (mixed >> np.uint32(15))) & np.uint32(BUCKETS - 1)


def _blocks(texts) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts strung together, each followed by two spaces: the documents'
    numbers, where their characters start and end, and the characters.  A text
    longer than a block comes in several parts, each followed by the next two
    characters instead, so that no n-gram is lost between them."""
    numbers, starts, ends, parts, at = [], [], [], [], 0
    gap = np.full(2, 32, dtype=np.uint32)
    for number, text in enumerate(texts):
        for begin in range(0, len(text or ""), BLOCK):
            codes = _codes(text[begin:begin + BLOCK])
            numbers.append(number)
            starts.append(at)
            ends.append(at + len(codes))
            after = _codes(text[begin + BLOCK:begin + BLOCK + 2])[:2]
            parts += [codes, after, gap[len(after):]]
            at += len(codes) + 2
            if at >= BLOCK:
                yield np.array(numbers), np.array([starts, ends]), np.concatenate(parts)
                numbers, starts, ends, parts, at = [], [], [], [], 0
    if numbers:
        yield np.array(numbers), np.array([starts, ends]), np.concatenate(parts)


def _count_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for language, rows in batch.groupby("language"):
            total = counts.setdefault(language, np.zeros(BUCKETS, dtype=np.int64))
            for _, (_, ends), codes in _blocks(rows["text"]):
                inside = np.ones(len(codes), dtype=bool)
                inside[ends] = inside[ends + 1] = False
                for buckets in _buckets(codes):
                    total += np.bincount(buckets[inside[:-2]], minlength=BUCKETS)
    for language, total in counts.items():
        seen = np.flatnonzero(total)
        if len(seen):
            yield pd.DataFrame({"language": language, "bucket": seen, "n": total[seen]}).astype(
                {"language": object})


def fit(docs: DataFrame, text: str = "text", label: str = "lang",
        per_language: int = 2000) -> LanguageModel:
    """Learn from documents with a text and a label.

    About ``per_language`` different texts of each language are used (all of
    them where there are fewer), chosen by their hash; they are read whole.
    Documents whose text or label is NULL teach nothing.  Without any labelled
    document the model knows no language.  ``label`` is expected to hold
    language codes: up to a few thousand different values.
    """
    rows = (packed(in_small_batches(docs), text=text, language=label)
            .filter(F.col("text").isNotNull() & F.col("language").isNotNull()))
    counted = rows.groupBy("language").agg(
        F.count(F.lit(1)).alias("n"), F.approx_count_distinct("text").alias("texts")).collect()
    found = {r["language"]: r["n"] for r in counted}
    languages = sorted(found)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    share = F.create_map(*[F.lit(x) for r in counted
                           for x in (r["language"], min(1.0, per_language / max(1, r["texts"])))])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share[F.col("language")] * 1_000_003
    counts = (rows.filter(drawn).select("language", "text").distinct()
              .mapInPandas(_count_buckets, "language string, bucket int, n long")
              .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas())
    table = np.full((BUCKETS, len(languages)), 0.5)
    column = counts["language"].map({k: i for i, k in enumerate(languages)}).to_numpy(dtype=int)
    table[counts["bucket"].to_numpy(dtype=int), column] += counts["n"].to_numpy(dtype=float)
    prior = np.array([found[k] for k in languages], dtype=float)
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32),
                         np.log(prior / prior.sum()))


def _scores(texts: pd.Series, model: LanguageModel) -> pd.DataFrame:
    totals = np.tile(model.prior, (len(texts), 1))
    columns = [np.ascontiguousarray(model.weights[:, k]) for k in range(len(model.languages))]
    for numbers, bounds, codes in _blocks(texts):
        # Starts and ends take turns, so every second sum is that of a gap.
        cuts = bounds.T.reshape(-1)[:-1]
        for buckets in _buckets(codes):
            for k, weights in enumerate(columns):
                # numbers never repeat in a block but for parts of one text.
                np.add.at(totals[:, k], numbers, np.add.reduceat(weights[buckets], cuts)[::2])
    best = totals.argmax(axis=1)
    chance = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
    known = np.array([any(map(str.isalpha, t or "")) for t in texts], dtype=bool)
    return pd.DataFrame({
        "language": np.where(known, np.array(model.languages, dtype=object)[best], NONE),
        "score": np.where(known, chance, 0.0)})


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the model's probability, 0 to 1).

    A text that is NULL or has no letter is ``und`` with score 0, and so is
    every text when the model knows no language.  Whole texts are scored.
    """
    rows = packed(in_small_batches(docs), text=text)
    if not model.languages:
        return unpacked(rows.withColumns({"lang_pred": F.lit(NONE), "score": F.lit(0.0)}),
                        "lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("language string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield _scores(texts, shared.value)

    return unpacked(rows.withColumn("found", predict("text"))
                    .withColumns({"lang_pred": F.col("found.language"),
                                  "score": F.col("found.score")}), "lang_pred", "score")
