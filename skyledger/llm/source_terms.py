"""How the sources of a language differ in the words they use.

Each task looks at its texts where they lie in Arrow's buffers: words are
pointers to where they start, and a multikey quicksort orders the pointers,
eight bytes at a time, going deeper only where words are still equal.  Runs of
equal words give the number of their places and documents for each source.
Spark adds the runs up, keeps the words found in enough documents and compares
the smoothed shares that they have in each source.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.rows import in_small_batches, packed
from skyledger.operators.relational import top_n_per_group
from skyledger.session import scratch_path

LEAST_DOCUMENTS = 30
MOST_TERMS = 50
# Shares count in billionths; every word has so many places more than found.
UNIT = 1_000_000_000
ADDED = 5
# A table with one line per source goes to every task if it has no more lines.
FEW_SOURCES = 100_000

STEP = 8
# Words still equal after so many bytes are compared whole.
DEEP = 64

# Small letters for A to Z, zero for what separates words.  All bytes of
# characters beyond ASCII belong to words.
LETTERS = np.arange(256, dtype=np.uint8)
LETTERS[65:91] += 32
LETTERS[:65] = LETTERS[91:97] = LETTERS[123:128] = 0


def equal_words(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A number for each word in ``data``, the same for equal words only."""
    run, used = np.zeros(len(starts), dtype=np.int64), 1
    open_, depth = np.arange(len(starts)), 0
    while len(open_) and depth < DEEP:
        at, left = starts[open_] + depth, sizes[open_] - depth
        key = np.zeros(len(open_), dtype=np.uint64)
        for k in range(STEP):
            byte = np.where(left > k, data[at + np.minimum(k, left - 1)], 0)
            key = key << np.uint64(8) | byte.astype(np.uint64)
        order = np.lexsort((key, run[open_])) if depth else np.argsort(key)
        open_, key = open_[order], key[order]
        before = run[open_]
        ends = np.flatnonzero(np.r_[(before[1:] != before[:-1]) | (key[1:] != key[:-1]), True])
        lengths = np.diff(np.r_[-1, ends])
        run[open_] = used + np.repeat(np.arange(len(ends)), lengths)
        used += len(ends)
        depth += STEP
        open_ = open_[(np.repeat(lengths, lengths) > 1) & (sizes[open_] > depth)]
    seen: dict[tuple, int] = {}
    for i in open_.tolist():
        rest = data[starts[i] + depth:starts[i] + sizes[i]].tobytes()
        run[i] = seen.setdefault((run[i], rest), used + len(seen))
    return run


def _places(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Letters of all texts, and of each word its start, size and text number."""
    text = text.cast(pa.large_binary())
    _, offsets, data = text.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[text.offset:text.offset + len(text) + 1]
    letters = LETTERS[np.frombuffer(data or b"", dtype=np.uint8)[bounds[0]:bounds[-1]]]
    bounds = bounds - bounds[0]
    inside = np.r_[letters != 0, False]
    fresh = np.ones(len(inside), dtype=bool)
    fresh[1:] = ~inside[:-1]
    fresh[bounds] = True
    starts = np.flatnonzero(inside & fresh)
    ends = np.flatnonzero(inside & np.r_[fresh[1:] | ~inside[1:], True]) + 1
    return letters, starts, ends - starts, np.searchsorted(bounds, starts, side="right") - 1


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names: dict[tuple, int] = {}
        group = np.array([names.setdefault(pair, len(names)) for pair in zip(
            batch["lang"].to_pylist(), batch["source"].to_pylist())], dtype=np.int64)
        if not len(group):
            continue
        letters, starts, sizes, text = _places(batch["text"])
        run = equal_words(letters, starts, sizes)
        # Places by word and text, then places and texts by word and group.
        both, places = np.unique(run * len(group) + text, return_counts=True)
        cells, cell = np.unique(both // len(group) * len(names) + group[both % len(group)], return_inverse=True)
        sample = np.zeros(run.max(initial=0) + 1, dtype=np.int64)
        sample[run] = np.arange(len(run))
        terms = [letters[starts[i]:starts[i] + sizes[i]].tobytes().decode("utf-8", "replace")
                 for i in sample[cells // len(names)].tolist()]
        # An empty term stands for the group itself.
        pairs = list(names)
        of = np.r_[cells % len(names), np.arange(len(names))].tolist()
        yield pa.RecordBatch.from_pydict({
            "lang": [pairs[k][0] for k in of], "source": [pairs[k][1] for k in of],
            "term": terms + [""] * len(names),
            "n": np.r_[np.bincount(cell, places, len(cells)), np.zeros(len(names))].astype(np.int64),
            "documents": np.r_[np.bincount(cell, minlength=len(cells)), np.bincount(group)]})


def term_counts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``n`` places and ``documents`` of each ``term`` by ``lang`` and ``source``.

    Terms are runs of letters and of characters beyond ASCII, with A to Z in
    small letters.  A NULL text, lang or source counts as empty.  For each
    group there is also a row with an empty term and no places.
    """
    named = {k: F.coalesce(F.col("row")[c].cast("string"), F.lit(""))
             for k, c in (("text", text), ("lang", lang), ("source", source))}
    rows = packed(in_small_batches(docs)).select(*[v.alias(k) for k, v in named.items()])
    return (rows.mapInArrow(_runs, "lang string, source string, term string, n long, documents long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))


def share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of ``n`` among ``total`` places, in exact billionths."""
    wide = lambda c: c.cast("decimal(20,0)")
    return 1 + F.call_function("div", F.lit(UNIT).cast("decimal(10,0)") * wide(n + ADDED),
                               wide(total + ADDED * terms))


def _distances(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums of the differences between any two places of ``shares``, by language."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, shares in batch.groupby("lang")["shares"]:
            table = np.stack(shares.to_numpy())
            found = np.stack([np.abs(table - own[:, None]).sum(axis=0) for own in table.T])
            sums[lang] = sums.get(lang, 0) + found
    for lang, found in sums.items():
        a, b = np.indices(found.shape)
        yield pd.DataFrame({"lang": lang, "a": a.ravel(), "b": b.ravel(), "value": found.ravel()})


def divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
               least: int = LEAST_DOCUMENTS, most: int = MOST_TERMS) -> DataFrame:
    """What sets each source apart: ``lang``, ``source``, ``part``, ``item``,
    ``value`` and ``rank``.

    A language keeps the terms of at least ``least`` documents.  Rows of part
    ``pair`` name every other source of the language, with the sum of the
    differences between both sources' shares of each kept term.  Those of part
    ``term`` name up to ``most`` kept terms that have a larger share in the
    source than in the whole language, with the difference.  Ranks go by
    falling value, then by item.  NULL and empty names are alike; without
    rows there is no result.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "terms")
    (term_counts(docs, text, lang, source).groupBy("lang", "term")
     .agg(F.sum("documents").alias("documents"), F.sum("n").alias("n"),
          F.collect_list(F.struct("source", "n")).alias("sources"))
     .filter((F.col("documents") >= least) | (F.col("term") == "")).write.parquet(path))
    stored = spark.read.parquet(path)
    kept = stored.filter("term != ''")

    each = kept.select("lang", "term", F.col("n").alias("lang_n"), F.inline("sources"))
    groups = stored.filter("term = ''").select("lang", F.inline("sources")).drop("n")
    few = groups.count() <= FEW_SOURCES
    beside = F.broadcast if few else lambda df: df
    totals = each.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    vocabulary = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_total"))
    sized = (groups.join(totals, ["lang", "source"], "left").join(vocabulary, "lang", "left")
             .na.fill(0, ["total", "terms", "lang_total"]))
    # One line a language, with its sources in order.
    profiles = sized.groupBy("lang", "terms").agg(
        F.array_sort(F.collect_list(F.struct("source", "total"))).alias("own"))

    counts = F.map_from_entries("sources")
    dense = F.transform("own", lambda s: share(
        F.coalesce(counts[s["source"]], F.lit(0)), s["total"], F.col("terms")))
    sums = (kept.join(beside(profiles), "lang").select("lang", dense.alias("shares"))
            .mapInPandas(_distances, "lang string, a int, b int, value long")
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    pairs = (profiles.select("lang", "own", F.posexplode("own").alias("a", "x"))
             .select("lang", "a", "x", F.posexplode("own").alias("b", "y")).filter("a != b")
             .join(sums, ["lang", "a", "b"], "left")
             .select("lang", F.col("x.source").alias("source"), F.lit("pair").alias("part"),
                     F.col("y.source").alias("item"), F.coalesce("value", F.lit(0)).alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumn("rank", F.row_number().over(order))

    above = share(F.col("n"), F.col("total"), F.col("terms")) - share(
        F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    terms = (each.filter("n > 0").join(beside(sized), ["lang", "source"])
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), above.alias("value"))
             .filter("value > 0"))
    return pairs.union(top_n_per_group(terms, ["lang", "source"], [F.desc("value"), F.col("item")], most))
