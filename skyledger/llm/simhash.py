"""Near-duplicate documents by SimHash, found with a Gray-order hierarchical index.

A fingerprint has 64 bits; bit b is set if it is set in over half of the
hashes of a document's word shingles.  Documents link when their fingerprints
differ in few bits.

The index is a hierarchy of masked bit patterns.  Two fingerprints that differ
in at most d bits agree on at least one of d + 1 blocks of bits, so the upper
nodes are the patterns of one block each; a crowded node is divided by the
blocks of its remaining bits, and in the end into pairs of parts, so that no
node outgrows a task.  Every node goes to one task.  There its
fingerprints are sorted by Gray rank, which brings similar ones together, and
cut into leaves that carry the bits their members share.  Differences from
those bits add up on the way down, and a leaf or member is dropped with all
below it as soon as they exceed d.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from skyledger.llm.components import components
from skyledger.llm.rows import in_small_batches, packed, stored, unpacked

BITS = 64
SEED = 42
# Fingerprints under one node before it is divided, members of a leaf, and
# pairs of leaves compared at a time.
CROWDED = 4096
LEAF = 16
AT_ONCE = 512


def fingerprint(text: str | None, words: int) -> int:
    """The SimHash of a text as a signed 64-bit integer."""
    split = (text or "").encode().lower().split()
    if not split:
        return 0
    shingles = (zip(*[split[i:] for i in range(words)]) if len(split) >= words else [split])
    hashes = np.fromiter((xxh64_intdigest(b" ".join(s), SEED) for s in shingles), dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for k in range(0, len(hashes), 1 << 15):
        part = hashes[k:k + (1 << 15)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, text: str = "text", words: int = 3) -> DataFrame:
    """Add ``fingerprint`` (long) of the whole text.  A-Z count as a-z, words
    are what ASCII white space separates.  A text with fewer than ``words``
    words has one shingle of all of them; NULL, empty and blank texts have
    fingerprint 0."""

    @F.pandas_udf("long")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return unpacked(packed(in_small_batches(docs), text=text).withColumn("fingerprint", compute("text")), "fingerprint")


def _masks(fixed: int, distance: int) -> list[int]:
    """The bits outside ``fixed``, dealt to distance + 1 blocks."""
    free = [b for b in range(BITS) if not fixed >> b & 1]
    return [sum(1 << int(b) for b in part) for part in np.array_split(free, distance + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _gray_rank(code: Column) -> Column:
    """The position of a bit pattern in Gray order."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def _nodes(prints: DataFrame, distance: int, levels: int = 3) -> DataFrame:
    """Each fingerprint under every ``node`` where it is compared.  Close
    fingerprints share a node, and no node holds many more than 2 * CROWDED."""
    masks = _masks(0, distance)
    nodes = prints.withColumn("mask", F.explode(F.array(*[F.lit(_signed(m)) for m in masks])))
    for level in range(levels + 1):
        nodes = nodes.withColumn("pattern", F.col("fingerprint").bitwiseAND(F.col("mask")))
        crowded = stored(nodes.groupBy("mask", "pattern").agg(F.count(F.lit(1)).alias("n"))
                         .filter(F.col("n") > CROWDED))
        if crowded.isEmpty():
            return nodes.select("fingerprint", F.xxhash64("mask", "pattern").alias("node"))
        nodes = nodes.join(crowded, ["mask", "pattern"], "left")
        if level == levels:
            return _in_parts(nodes)
        below = {m: [m | part for part in _masks(m, distance)] for m in masks}
        children = F.create_map(*[x for m, inner in below.items() for x in (
            F.lit(_signed(m)), F.array(*[F.lit(_signed(i)) for i in inner]))])
        nodes = nodes.select("fingerprint", F.explode(
            F.when(F.col("n").isNull(), F.array("mask")).otherwise(children[F.col("mask")])).alias("mask"))
        # Nodes that were not crowded keep their mask and are never crowded later.
        masks = [i for inner in below.values() for i in inner]


def _in_parts(nodes: DataFrame) -> DataFrame:
    """Nodes with ``n`` fingerprints (NULL: few) that more bits don't divide are
    dealt to parts, and every two parts become a node of their own."""
    parts = F.ceil(F.col("n") / CROWDED)
    own = F.pmod(F.xxhash64("fingerprint"), parts)
    others = F.array_remove(F.sequence(F.lit(0).cast("long"), parts - 1), own)
    return (nodes.withColumn("own", own)
            .withColumn("other", F.explode_outer(F.when(F.col("n").isNotNull(), others)))
            .select("fingerprint", F.xxhash64("mask", "pattern", F.least("own", "other"),
                                              F.greatest("own", "other")).alias("node")))


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For counts (2, 3): the owners 0 0 1 1 1 and the places 0 1 0 1 2."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


def _close_pairs(codes: np.ndarray, node: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of codes under the same node that differ in at most
    ``distance`` bits.  ``codes`` come sorted by node, then Gray rank."""
    first = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
    sizes = np.diff(np.r_[first, len(codes)])
    per_node = -(-sizes // LEAF)
    of, place = _spread(per_node)
    begin = first[of] + place * LEAF
    count = np.minimum(LEAF, first[of] + sizes[of] - begin)
    both, either = np.bitwise_and.reduceat(codes, begin), np.bitwise_or.reduceat(codes, begin)
    shared = ~(both ^ either)

    leaf, ahead = _spread(np.cumsum(per_node)[of] - np.arange(len(of)))
    for k in range(0, len(leaf), AT_ONCE):
        x = leaf[k:k + AT_ONCE]
        y = x + ahead[k:k + AT_ONCE]
        near = np.bitwise_count((both[x] ^ both[y]) & shared[x] & shared[y]) <= distance
        x, y = x[near], y[near]
        pair, i = _spread(count[x])
        i, y = i + begin[x][pair], y[pair]
        so_far = np.bitwise_count((codes[i] ^ both[y]) & shared[y])
        near = so_far <= distance
        i, y, so_far = i[near], y[near], so_far[near]
        pair, j = _spread(count[y])
        j += begin[y][pair]
        i, rest = i[pair], ~shared[y][pair]
        near = (so_far[pair] + np.bitwise_count((codes[i] ^ codes[j]) & rest) <= distance) & (i < j)
        yield i[near], j[near]


def _stars(codes: np.ndarray, node: np.ndarray, distance: int) -> pd.DataFrame:
    """Close codes tied to one member of their group, not to each other."""
    root = np.arange(len(codes))
    for i, j in _close_pairs(codes, node, distance):
        while (root[i] != root[j]).any():
            low = np.minimum(root[i], root[j])
            np.minimum.at(root, root[i], low)
            np.minimum.at(root, root[j], low)
            root = root[root]
    while (root != root[root]).any():
        root = root[root]
    tied = np.flatnonzero(root != np.arange(len(codes)))
    return pd.DataFrame({"a": codes[tied].view(np.int64), "b": codes[root[tied]].view(np.int64)})


def links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints (distinct, in column
    ``fingerprint``) which differ in at most ``distance`` bits: directly, or
    through others that do."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = held["node"] == held["node"].iloc[-1]
            whole, held = held[~last], held[last]  # the last node may go on in the next batch
            if len(whole):
                yield found(whole)
        if held is not None and len(held):
            yield found(held)

    def found(rows: pd.DataFrame) -> pd.DataFrame:
        return _stars(rows["fingerprint"].to_numpy().view(np.uint64), rows["node"].to_numpy(), distance)

    return (_nodes(prints, distance).repartition("node")
            .sortWithinPartitions("node", _gray_rank(F.col("fingerprint")))
            .select("node", "fingerprint").mapInPandas(search, "a long, b long"))


def groups(prints: DataFrame, order: str, distance: int = 3) -> DataFrame:
    """``fingerprint`` and ``component`` for all distinct fingerprints of a
    table: the smallest value of ``order`` (NULL if all are) among the rows
    that can be reached over links.  The component's own fingerprint is in
    ``chosen``."""
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(order).alias("lowest")))
    root = components(links(distinct.select("fingerprint"), distance))
    rooted = (distinct.join(root.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    found = rooted.groupBy("root").agg(F.min_by(
        F.struct("lowest", "fingerprint"),
        F.struct(F.col("lowest").isNull(), "lowest", "fingerprint")).alias("least"))
    return rooted.join(found, "root").select(
        "fingerprint", F.col("least.lowest").alias("component"), F.col("least.fingerprint").alias("chosen"))


def linked(prints: DataFrame, order: str = "doc_id", distance: int = 3) -> DataFrame:
    """Add ``component_id`` to rows with a ``fingerprint``: the smallest
    ``order`` value of all rows reachable over links, itself included."""
    prints = stored(prints)
    found = groups(prints, order, distance).select(
        F.col("fingerprint").alias("code"), F.col("component").alias("component_id"))
    return unpacked(packed(prints, code="fingerprint").join(found, "code"), "component_id")


def keep_one(docs: DataFrame, text: str = "text", order: str = "doc_id", words: int = 3,
             distance: int = 3) -> DataFrame:
    """One row of each group of near duplicates, with its own columns: the one
    with the smallest ``order`` value; NULL comes last, and a hash of the row
    decides between equal values."""
    printed = fingerprints(packed(docs, text=text, order=order), "text", words)
    chosen = groups(stored(printed.select("fingerprint", "order")), "order", distance)
    one = printed.groupBy("fingerprint").agg(F.min_by(
        "row", F.struct(F.col("order").isNull(), "order", F.xxhash64("row"))).alias("row"))
    return unpacked(one.join(chosen.filter("fingerprint = chosen").select("fingerprint"), "fingerprint"))
