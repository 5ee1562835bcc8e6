"""Mixing sources to target weights by systematic sampling.

Every source gets a target size; target over size is the number of copies to
expect of each of its documents.  Laid end to end, the expected copies of a
source form a line; the line is shifted by one random offset per source, and a
document is emitted once for every whole number that its stretch crosses.
A document so appears the expected number of times, rounded down or up.

Documents lie on the line by size, the largest first, so where one is rounded
down, a neighbour of about its size is rounded up.  What the large documents
still take too much or too little changes the copies to expect of the small
ones behind them.  So any offset comes near the target.

The line needs running totals within a source, and a source may hold a third
of all rows.  So documents of about one size are dealt to slots by a hash;
totals run over the slots of a source and over the documents of a slot, and
no task ever holds a whole source.
"""

from __future__ import annotations

import math
from random import Random

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.rows import WORD, packed, stored, text_or_empty, unpacked

# Sizes are told apart by a sixteenth of a power of two, about 4 %.
SIZE_STEPS = 16
# Documents over this share of their source's mean size are large.
LARGE = 0.5
# A table with one line per source goes to every task if it has no more lines.
FEW_SOURCES = 100_000


def word_count(text: str = "text") -> Column:
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")


def targets(sizes: dict[str | None, int], weights: tuple[float, ...] = (3, 1, 2),
            share: float = 1.5, most: float = 2.0) -> dict[str | None, float]:
    """Target size per source.

    Sources in code-point order, NULL last, take the ``weights`` in turn and
    divide ``share`` times the total size.  No target exceeds ``most`` times
    its source's size; what is cut off is divided among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, out = share * sum(sizes.values()), set(order), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] >= most * sizes[s]}
        if not full:
            return out | {s: unit * weight[s] for s in open_}
        out |= {s: most * sizes[s] for s in full}
        left -= sum(out[s] for s in full)
        open_ -= full
    return out


def _per_source(spark: SparkSession, lines: list[tuple], schema: str) -> DataFrame:
    """Lines as a table to join by source.  Sent to every task, they leave the
    rows of a large source where they are."""
    table = spark.createDataFrame(lines, schema)
    return F.broadcast(table) if len(lines) <= FEW_SOURCES else table


def _source(name: str) -> str | None:
    return name[1:] if name else None


class _Line:
    """One source: its size and target, the copies to expect of each of its
    documents, its offset, and the step of sizes above which documents are large."""

    def __init__(self, size: int, target: float, rows: int, offset: float):
        self.size, self.target, self.offset = size, target, offset
        self.expected = target / size if size else 0.0
        self.edge = math.floor(SIZE_STEPS * math.log2(LARGE * size / rows + 1))


def _copied(placed: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``copies``: the whole numbers that a document's stretch crosses."""
    start = F.col("expected") * F.col("place") + F.col("offset")
    copies = F.floor(start + F.col("expected")) - F.floor(start)
    # Rounding of long lines must not add a copy.
    return placed.join(plan, "of").withColumn("copies", F.least(copies, F.ceil("expected")).cast("long"))


def mix(docs: DataFrame, size: Column, source: str = "source",
        weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
        seed: int = 7) -> DataFrame:
    """Add ``copies`` (how often the mix takes the row, 0 or more),
    ``source_size`` and ``target``.

    ``size`` gives a row's size; NULL and negative sizes count as 0, and a
    source without any size is not taken.  Rows whose source is NULL form a
    source of their own.  Which rows are taken depends on the rows and
    ``seed`` alone, so reruns agree; equal rows are interchangeable.  The plan
    holds one line per source, for up to some hundred thousand sources.
    """
    spark = docs.sparkSession
    # A step of sizes seldom holds more than a few hundredths of a source.
    slots = max(1, math.isqrt(docs.count()) // SIZE_STEPS)
    # A name that is never NULL, so that joins and windows share their shuffle.
    name = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    rows = (packed(docs, source=source, size=size)
            .select("row", name.alias("of"), F.xxhash64("row", F.lit(seed)).alias("draw"),
                    F.greatest(F.coalesce("size", F.lit(0)), F.lit(0)).cast("long").alias("size"))
            .withColumns({"step": F.floor(SIZE_STEPS * F.log2(F.col("size") + 1)),
                          "slot": F.pmod("draw", F.lit(slots))}))
    cells = stored(rows.groupBy("of", "step", "slot").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("size")))
    sources = cells.groupBy("of").agg(F.sum("n").alias("n"), F.sum("size").alias("size")).collect()
    goals = targets({_source(r["of"]): r["size"] for r in sources}, weights, share, most)
    lines = {r["of"]: _Line(r["size"], goals[_source(r["of"])], r["n"], Random(f"{seed}{r['of']}").random())
             for r in sources}

    before = cells.select("of", "step", "slot", (F.sum("n").over(
        Window.partitionBy("of").orderBy(F.desc("step"), "slot")) - F.col("n")).alias("before"))
    place = F.row_number().over(Window.partitionBy("of", "step", "slot").orderBy(F.desc("size"), "draw"))
    placed = (rows.withColumn("place", place).join(before, ["of", "step", "slot"])
              .withColumn("place", F.col("place") + F.col("before") - 1))

    large = _copied(placed, _per_source(spark, [
        (k, x.expected, x.offset, x.edge) for k, x in lines.items()],
        "of string, expected double, offset double, edge long")).filter("step > edge")
    taken = {r["of"]: r for r in large.groupBy("of").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"),
        F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()}
    plan = []
    for k, x in lines.items():
        n, size, got = (taken[k]["n"], taken[k]["size"], taken[k]["taken"]) if k in taken else (0, 0, 0)
        rest = min(most, max(0.0, (x.target - got) / (x.size - size))) if x.size > size else x.expected
        # The line goes on where the large documents end.
        shift = (x.offset + n * (x.expected - rest)) % 1
        plan += [(k, True, x.size, x.target, x.expected, x.offset, x.edge),
                 (k, False, x.size, x.target, rest, shift, x.edge)]
    both = _per_source(spark, plan, "of string, large boolean, source_size long, target double, "
                                    "expected double, offset double, edge long")
    return unpacked(_copied(placed, both).filter("large = (step > edge)"), "copies", "source_size", "target")


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row as many times as ``copies`` says."""
    return mixed.withColumn("copies", F.explode(F.array_repeat("copies", F.col("copies").cast("int"))))
