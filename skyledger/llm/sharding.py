"""Sharding by extendible hashing: shards split until each fits a size limit.

A directory is indexed by the leading bits of a row's hash.  All rows start in
one bucket; only buckets over the limit are divided, on one more bit at a
time.  A shard is named by its bits, so more documents split some shards and
leave all others as they are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.rows import packed, stored, unpacked

KEY_BITS = 64
# The last bits of a key tell apart rows with the same id.
OWN_BITS = 24


def _prefix(key: str | Column, bits: int | Column) -> Column:
    """The leading bits of a key as a string of 0 and 1."""
    return F.substring(F.lpad(F.bin(key), KEY_BITS, "0"), 1, bits)


def directory(rows: DataFrame, limit: int, weight: str = "weight") -> DataFrame:
    """``cell`` and ``bucket``: for each hash prefix in use, the shortest
    prefix of it whose rows weigh no more than ``limit`` together.

    ``rows`` has a 64-bit ``key`` and a weight.  Cells of different length
    don't overlap.  Rows that share a key can't be divided, nor can a single
    row over the limit: their bucket is the whole key.
    """
    total = rows.agg(F.sum(weight)).first()[0] or 0
    depth = min(KEY_BITS, 4 + max(0, math.ceil(math.log2(max(1.0, total / limit)))))
    known, start, open_rows = None, 0, rows.select("key", F.col(weight).alias("weight"))
    while True:
        cells = open_rows.groupBy(_prefix("key", depth).alias("cell")).agg(F.sum("weight").alias("weight"))
        above = cells.withColumn("bits", F.explode(F.sequence(F.lit(start), F.lit(depth)))).withColumn(
            "bucket", F.expr("substring(cell, 1, bits)"))
        fits = above.groupBy("bucket").agg(F.sum("weight").alias("held")).filter(
            (F.col("held") <= limit) | (F.length("bucket") == KEY_BITS))
        found = stored(above.join(fits, "bucket", "left").groupBy("cell").agg(F.min_by(
            "bucket", F.when(F.col("held").isNotNull(), F.col("bits"))).alias("bucket")))
        done = found.filter("bucket IS NOT NULL")
        known = done if known is None else known.union(done)
        over = found.filter("bucket IS NULL").select("cell")
        if depth == KEY_BITS or over.isEmpty():
            return known
        open_rows = open_rows.join(over, _prefix("key", depth) == F.col("cell"), "left_semi")
        start, depth = depth + 1, min(KEY_BITS, depth + 8)


def lookup(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """Add its ``bucket`` to each row, by the directory's cell for its ``key``."""
    lengths = [r[0] for r in cells.select(F.length("cell")).distinct().collect()]
    own = F.explode(F.array(*[_prefix("key", n) for n in lengths] or [F.lit(None).cast("string")]))
    return rows.withColumn("cell", own).join(cells, "cell").drop("cell")


def shard(docs: DataFrame, size: Column, limit: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` (a string of bits, empty if all rows fit one shard) and
    ``shard_size``.  No shard is larger than ``limit``, but for single rows
    that are: each of those has a shard of its own.

    ``size`` gives a row's size; NULL counts as 0.  Rows with the same or a
    NULL ``key`` are told apart by their position in the table, which is read
    once and stored, so that every row keeps its shard.
    """
    own = (1 << OWN_BITS) - 1
    code = F.xxhash64("key").bitwiseAND(F.lit(~own)).bitwiseOR(
        F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(F.lit(own)))
    rows = stored(packed(docs, key=key, weight=size).select(
        "row", code.alias("key"), F.coalesce("weight", F.lit(0)).cast("long").alias("weight")))
    large = F.col("weight") > limit
    cells = directory(rows.filter(~large), limit)
    placed = (lookup(rows.filter(~large), cells)
              .select("row", "weight", F.col("bucket").alias("shard"))
              .union(rows.filter(large).select("row", "weight", _prefix("key", KEY_BITS))))
    sizes = placed.groupBy("shard").agg(F.sum("weight").alias("shard_size"))
    return unpacked(placed.join(sizes, "shard"), "shard", "shard_size")


def write_shards(sharded: DataFrame, path: str) -> None:
    """One Parquet file per shard, in a folder named by its bits; existing
    files under ``path`` make it fail."""
    files = sharded.withColumn("shard", F.concat(F.lit("b"), "shard"))
    files.repartition("shard").write.partitionBy("shard").parquet(path)
