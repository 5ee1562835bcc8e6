"""Finding credentials in texts.

Three exact patterns find assigned secrets, access key ids and long
hexadecimal strings.  Others are found by how they are spelled: two character
Markov models, one of random strings and one of ordinary identifiers, are
compared, and a long string is reported when the first explains it much better.
The models are learned from the table itself, where the exact patterns label
the random strings.  All of it runs as Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.rows import packed, text_or_empty, unpacked

ASSIGN = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
# Kind, pattern, the group whose length counts, and its least length.
PATTERNS = (("assign", ASSIGN, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]{24,}", 0, 24))

LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
IDENTIFIER = "[A-Za-z0-9+/_=-]+"
# A whole identifier of 16 or more characters.
CANDIDATE = f"(?<!{IDENTIFIER[:-1]}){IDENTIFIER[:-1]}{{16,}}"
# Least mean log-likelihood ratio of a step from one character to the next.
LEAST_RATIO = 1.0


# Values that are folded one after the other before whole blocks are.
BLOCK = 256


def preceding(df: DataFrame, name: str, values: str, start: int, fold: Callable[[Column, Column], Column]) -> DataFrame:
    """Add ``name``: for each place of the array ``values``, all earlier values
    folded together, beginning with ``start``.

    Results are collected in blocks, and blocks in one more round, because adding
    to a long array copies it."""
    def scan(block: Column) -> Column:
        return F.aggregate(block, F.array(F.lit(start)), lambda done, x: F.concat(
            done, F.array(fold(F.element_at(done, -1), x))))

    size = F.size(values)
    starts = F.sequence(F.lit(1), F.greatest(size, F.lit(1)), F.lit(BLOCK))
    df = df.withColumn("_blocks", F.transform(starts, lambda i: scan(F.slice(values, i, F.lit(BLOCK)))))
    before = scan(F.transform("_blocks", lambda b: F.element_at(b, -1)))
    joined = F.zip_with("_blocks", F.slice(before, F.lit(1), F.size("_blocks")), lambda b, o: F.transform(
        F.slice(b, F.lit(1), F.size(b) - 1), lambda x: fold(o, x)))
    return df.withColumn(name, F.flatten(joined)).drop("_blocks")


def with_spans(df: DataFrame, name: str, pattern: str, group: int = 0, least: int = 0, text: str = "own") -> DataFrame:
    """Add ``name``: start, end and text of all matches, leftmost first and without
    overlap, whose ``group`` has at least ``least`` characters.

    Positions add up from the lengths of the matches and of what lies between.
    """
    between = F.split(text, pattern, -1)
    matches, groups = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    parts = F.transform(F.arrays_zip(between.alias("gap"), matches.alias("found"), groups.alias("part")), lambda x: F.struct(
        F.length(x["gap"]).alias("gap"), x["found"].alias("found"), F.length(x["part"]).alias("size")))
    df = df.withColumn("_parts", F.when(F.col(text).rlike(pattern), parts).otherwise(
        F.array().cast("array<struct<gap:int,found:string,size:int>>")))
    df = df.withColumn("_widths", F.transform("_parts", lambda x: x["gap"] + F.coalesce(F.length(x["found"]), F.lit(0))))
    df = preceding(df, "_before", "_widths", 0, lambda a, b: a + b)
    placed = F.zip_with("_parts", "_before", lambda x, before: F.struct(
        (before + x["gap"]).alias("start"), (before + x["gap"] + F.length(x["found"])).alias("end"),
        x["found"].alias("found"), x["size"].alias("size")))
    return df.withColumn(name, F.filter(placed, lambda x: x["size"] >= least)).drop("_parts", "_widths", "_before")


def _exact(df: DataFrame) -> DataFrame:
    for kind, *rule in PATTERNS:
        df = with_spans(df, kind, *rule)
    return df


def _steps(token: Column) -> Column:
    """Each pair of neighbouring characters as one number."""
    place = lambda i: F.instr(F.lit(LETTERS), F.substring(token, i, F.lit(1))) - 1
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(token) - 1, F.lit(1))),
                       lambda i: place(i) * len(LETTERS) + place(i + 1))


def learn(samples: DataFrame) -> list[float]:
    """The log-likelihood ratio (random over ordinary) of each step from one
    character to another, from labelled strings: ``token`` and ``is_random``.

    What the samples say about a character is weighed against a prior: a random
    string goes on with any character, an ordinary one as the ordinary samples
    go on from its kind (small letters, capitals, digits, signs).
    """
    counts = (samples.filter(F.length("token") > 1)
              .select("is_random", F.explode(_steps(F.col("token"))).alias("step"))
              .groupBy("is_random", "step").count().collect())
    size = len(LETTERS)
    seen = {kind: np.zeros((size, size)) for kind in (True, False)}
    for kind, step, n in counts:
        seen[kind][divmod(step, size)] += n
    kinds = np.array([[c.islower(), c.isupper(), c.isdigit(), not c.isalnum()] for c in LETTERS], dtype=float)
    between = kinds.T @ seen[False] @ kinds + 1
    between /= between.sum(axis=1, keepdims=True)
    prior = {True: np.full((size, size), 1 / size),
             False: kinds @ (between / kinds.sum(axis=0)) @ kinds.T}
    random, ordinary = (np.log((seen[kind] + size * prior[kind]) / (seen[kind].sum(axis=1, keepdims=True) + size))
                        for kind in (True, False))
    return (random - ordinary).ravel().tolist()


def labelled(docs: DataFrame, text: str = "text", most: int = 5000) -> DataFrame:
    """Labelled strings from about ``most`` documents, chosen by a hash of the
    row: what the exact patterns find is random, other words are ordinary."""
    share = min(1.0, most / max(1, docs.count()))
    drawn = (packed(docs, own=text).filter(F.pmod(F.xxhash64("row"), F.lit(1_000_003)) < share * 1_000_003)
             .select(text_or_empty("own").alias("own")))
    secrets = _exact(drawn).select(F.explode(F.concat("access", "hex")).alias("s")).select(
        F.col("s.found").alias("token"), F.lit(True).alias("is_random"))
    words = drawn.select(F.explode(F.regexp_extract_all("own", F.lit(IDENTIFIER), F.lit(0))).alias("token"))
    return secrets.union(words.filter(~F.col("token").rlike("[0-9]")).withColumn("is_random", F.lit(False)))


def _apart(df: DataFrame, name: str, others: list[str]) -> DataFrame:
    """Keep the spans of ``name`` that overlap none of the ``others``.

    By start, a span overlaps an earlier one that ends behind its start, or the
    next one if that starts before its end: spans of ``name`` don't overlap."""
    ends = lambda kind, own: F.transform(kind, lambda x: F.struct(
        x["start"].alias("start"), F.lit(own).alias("own"), x["end"].alias("end")))
    df = df.withColumn("_all", F.array_sort(F.concat(ends(name, True), *[ends(kind, False) for kind in others])))
    df = df.withColumn("_ends", F.transform("_all", lambda x: F.when(x["own"], 0).otherwise(x["end"])))
    df = preceding(df, "_reached", "_ends", 0, F.greatest)
    following = F.slice("_all", F.lit(2), F.greatest(F.size("_all"), F.lit(1)))
    free = F.zip_with(F.arrays_zip(F.col("_all").alias("x"), F.col("_reached").alias("reached")), following, lambda a, b: F.struct(
        a["x"]["start"].alias("start"), a["x"]["end"].alias("end"),
        (a["x"]["own"] & (a["reached"] <= a["x"]["start"])
         & (F.coalesce(b["own"], F.lit(True)) | (b["start"] >= a["x"]["end"]))).alias("free")))
    return df.withColumn(name, F.filter(free, lambda x: x["free"])).drop("_all", "_ends", "_reached")


def scan(docs: DataFrame, ratios: list[float], text: str = "text") -> DataFrame:
    """Add ``secrets``: kind, start and end (code points, end exclusive) of
    every finding, by start and then kind.

    Kinds are those of ``PATTERNS`` and ``random``: strings with letters,
    outside other findings, that the models take for random.  A NULL
    or empty text has none.
    """
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    df = with_spans(_exact(packed(docs, own=text_or_empty(text))), "long", CANDIDATE)
    kinds = [kind for kind, *_ in PATTERNS]

    def is_random(x: Column) -> Column:
        total = F.aggregate(_steps(x["found"]), F.lit(0.0), lambda a, s: a + F.get(table, s))
        return x["found"].rlike("[A-Za-z]") & (total >= LEAST_RATIO * (F.length(x["found"]) - 1))

    df = _apart(df.withColumn("random", F.filter("long", is_random)), "random", kinds)

    def named(place: int, kind: str) -> Column:
        return F.transform(kind, lambda x: F.struct(
            x["start"].alias("start"), F.lit(place).alias("place"), x["end"].alias("end"), F.lit(kind).alias("kind")))

    found = F.array_sort(F.concat(*[named(k, kind) for k, kind in enumerate([*kinds, "random"])]))
    return unpacked(df.withColumn("secrets", F.transform(found, lambda x: F.struct(
        x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))), "secrets")
