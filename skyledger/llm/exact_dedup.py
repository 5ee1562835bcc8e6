"""Exact duplicates by an extendible-hash index on shared storage.

Texts are equal when they are identical without white space.  A first pass
adds up how many bytes lie under each hash, and the index's directory doubles
wherever a bucket would exceed its limit.  Every row then goes to its bucket.
The task that owns a bucket sorts it by hash, which chains the texts of one
hash; it compares their bytes and chooses the row that stays of equal ones.

More bits can't divide the rows of one hash.  If they exceed a bucket's limit,
as with a text that fills a third of the table, they go to several pages with
an owner each, and only the best row of each page is compared with those of
the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.rows import SPACES, packed, stored, text_or_empty, unpacked
from skyledger.llm.sharding import directory, lookup

# A bucket's limit in bytes is at least this, and so high that about this many
# buckets hold the table.  That keeps the directory small enough for every task.
BUCKET_BYTES = 1 << 18
BUCKETS = 1 << 15
# What a row counts beside its text.
ROW_BYTES = 64


def normalised(text: str = "text") -> Column:
    """The text without white space; NULL counts as empty."""
    return F.regexp_replace(text_or_empty(text), SPACES + "+", "")


def hashed(normal: str) -> Column:
    """The 64-bit key of a normalised text in the index."""
    return F.xxhash64(normal)


def _best_first(*same: str) -> Window:
    """Equal texts from the longest original to the shortest, then by id with
    NULL last; a hash of the row decides the rest."""
    return Window.partitionBy(*same).orderBy(F.desc("length"), F.asc_nulls_last("id"), "draw")


def _all(ordered: Window) -> Window:
    return ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _compared(docs: DataFrame, text: str, key: str, columns: Sequence[str]) -> DataFrame:
    """Each row, with ``columns`` of the input, as its bucket's owner leaves it:
    its ``place`` among equal texts, their number and the id of the first.
    ``page`` is NULL unless the rows of its hash fill several pages."""
    rows = packed(docs, text=text, id=key).select(
        F.struct(*[F.col("row").getField(c).alias(c) for c in columns]).alias("row"), "id",
        normalised().alias("bytes"), F.length(text_or_empty()).alias("length"))
    rows = rows.withColumns({"key": hashed("bytes"), "draw": F.xxhash64("row")})

    held = stored(rows.groupBy("key").agg(F.sum(F.octet_length("bytes") + ROW_BYTES).alias("held")))
    limit = max(BUCKET_BYTES, (held.agg(F.sum("held")).first()[0] or 0) // BUCKETS)
    paged = F.col("held") > limit
    # A hash with pages of its own takes up one entry in its bucket.
    found = directory(held.withColumn("weight", F.when(paged, ROW_BYTES).otherwise(F.col("held"))), limit)
    # Buckets are fewer than the directory's cells, and none starts with another.
    buckets = found.select("bucket", F.col("bucket").alias("cell")).distinct()
    # At most BUCKETS hashes can each hold more than the limit.
    pages = held.filter(paged).select("key", F.ceil(F.col("held") / limit).alias("pages"))

    dealt = (lookup(rows, F.broadcast(buckets)).join(F.broadcast(pages), "key", "left")
             .withColumn("page", F.pmod("draw", "pages")).repartition("bucket", "page"))
    equal = _best_first("bucket", "page", "key", "bytes")
    return dealt.withColumns({
        "place": F.row_number().over(equal), "group_size": F.count(F.lit(1)).over(_all(equal)),
        "keep_id": F.first("id").over(_all(equal)), "text_sha256": F.sha2("bytes", 256)})


def _across_pages(first: DataFrame) -> DataFrame:
    """The first rows of all pages, compared with those of equal texts."""
    equal = _best_first("key", "bytes")
    return first.withColumns({
        "place": F.row_number().over(equal), "group_size": F.sum("group_size").over(_all(equal)),
        "keep_id": F.first("id").over(_all(equal))})


def members(docs: DataFrame, text: str = "text", key: str = "doc_id",
            columns: Sequence[str] | None = None) -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the text
    without white space) to every row.

    ``kept`` is true for exactly one row of each distinct text.  NULL, empty
    and blank texts are equal.  ``columns`` names the input columns to return,
    by default all; without the text, much less is stored.
    """
    # Bytes are needed again only where pages have to be compared.
    again = F.when(F.col("page").isNotNull() & (F.col("place") == 1), F.col("bytes"))
    rows = stored(_compared(docs, text, key, docs.columns if columns is None else columns).select(
        "row", "id", "length", "draw", "key", "page", "place", "group_size", "keep_id", "text_sha256",
        again.alias("bytes")))
    heads = _across_pages(rows.filter("bytes IS NOT NULL")).select(
        "text_sha256", "page", "group_size", "keep_id", (F.col("place") == 1).alias("best"))
    paged = (rows.filter("page IS NOT NULL").drop("group_size", "keep_id").join(heads, ["text_sha256", "page"])
             .withColumn("kept", F.col("best") & (F.col("place") == 1)))
    added = ["keep_id", "group_size", "kept", "text_sha256"]
    whole = rows.filter("page IS NULL").withColumn("kept", F.col("place") == 1)
    return unpacked(whole.select("row", *added).union(paged.select("row", *added)), *added)


def deduplicated(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Exactly one row of each distinct text, the one that ``members`` marks as
    kept, with its own columns."""
    first = stored(_compared(docs, text, key, docs.columns).filter("place = 1").select(
        "row", "id", "length", "draw", "key", "page", "group_size",
        F.when(F.col("page").isNotNull(), F.col("bytes")).alias("bytes")))
    paged = _across_pages(first.filter("page IS NOT NULL")).filter("place = 1")
    return unpacked(first.filter("page IS NULL").select("row").union(paged.select("row")))
