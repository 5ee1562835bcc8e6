"""Projections, filters, joins, unions, row positions and top-n.

Every function takes a DataFrame first and returns a DataFrame, so they chain
with ``DataFrame.transform``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.session import checkpoint_root


def _cols(names) -> list[str]:
    if names is None:
        return []
    if isinstance(names, str):
        return [names]
    return list(names)


# -- placement -------------------------------------------------------------

# Rows that a task gets: a few hundred megabytes while they are sorted.
ROWS_PER_TASK = 1_000_000


def by_series(df: DataFrame, *keys: str, tasks: int | None = None) -> DataFrame:
    """The rows hash-partitioned by ``keys``.  A larger table gets more tasks,
    not larger ones: ``tasks``, by default those for its own number of rows."""
    tasks = tasks or tasks_for(df)
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Without a number, Spark may join small partitions.
    return df.repartition(tasks, *keys) if tasks > least else df.repartition(*keys)


def tasks_for(df: DataFrame) -> int:
    """Tasks for a stored table.  It is counted, which Parquet files answer
    without being read."""
    return max(1, -(-df.count() // ROWS_PER_TASK))


# -- projections -----------------------------------------------------------

# -- filters ---------------------------------------------------------------

_OPS = {
    "==": lambda c, v: c.eqNullSafe(v),
    "!=": lambda c, v: ~c.eqNullSafe(v),
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
}


def filter_compare(df: DataFrame, col: str, op: str, value) -> DataFrame:
    """Keep rows where ``col op value``.  ``!=`` keeps missing values and
    ``==`` treats NULL as equal to NULL; order comparisons drop NULL."""
    return df.filter(_OPS[op](F.col(col), F.lit(value)))


def filter_members(df: DataFrame, col: str, values: Iterable,
                   negate: bool = False) -> DataFrame:
    """IN, or NOT IN keeping missing values."""
    member = F.col(col).isin(list(values))
    if negate:
        return df.filter(~F.coalesce(member, F.lit(False)))
    return df.filter(F.coalesce(member, F.lit(False)))


def any_column_matches(df: DataFrame, pattern: str, cols=None) -> Column:
    """True when any listed cell, as text, matches ``pattern``; NULL cells
    count as no match."""
    cols = _cols(cols) or df.columns
    cells = F.array(*[F.col(c).cast("string") for c in cols])
    return F.exists(cells, lambda x: F.coalesce(x.rlike(pattern), F.lit(False)))


def match_any_column(df: DataFrame, pattern: str, keep: bool = True,
                     cols=None) -> DataFrame:
    """Rows where any cell matches (``keep``), or all other rows."""
    hit = any_column_matches(df, pattern, cols)
    return df.filter(hit if keep else ~hit)


# -- row positions ---------------------------------------------------------

def _order_cols(order_by) -> list[Column]:
    out = []
    for c in _cols(order_by) if not isinstance(order_by, Column) else [order_by]:
        out.append(F.col(c) if isinstance(c, str) else c)
    return out


def with_row_id(df: DataFrame, order_by, by=(), name: str = "row_id"
                ) -> DataFrame:
    """Dense 0-based position in ``order_by`` order, within ``by`` groups or
    over the whole table.

    Per group this is ``row_number`` over a partitioned window.  Over the
    whole table the rows are range-partitioned on the order key and sorted
    inside each range; the ranges are counted, their running offsets (one
    row per range, so bounded by the partition count) are broadcast back
    and added to each row's position inside its range.  No task sees more
    than one range.  The ranged rows are checkpointed first: counting and
    numbering then see the same ranges.  Rows that tie on the whole order key are numbered in
    the order of a hash of the whole row.
    """
    order = _order_cols(order_by)
    by = _cols(by)
    if by:
        w = Window.partitionBy(*by).orderBy(*order, F.xxhash64(*[F.col(c) for c in df.columns]))
        return df.withColumn(name, F.row_number().over(w) - 1)
    bucket = "_range_bucket"
    # A hash of the whole row breaks ties, so a recomputed partition numbers
    # its rows the same way (identical rows are interchangeable).
    tie = F.xxhash64(*[F.col(c) for c in df.columns])
    ranged = (df.repartitionByRange(*order).sortWithinPartitions(*order, tie)
                .withColumn(bucket, F.spark_partition_id())
                .withColumn("_local", F.monotonically_increasing_id()
                            - F.shiftleft(F.col(bucket).cast("bigint"), 33)))
    checkpoint_root(df.sparkSession)
    ranged = ranged.checkpoint()
    counts = ranged.groupBy(bucket).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        bucket,
        (F.sum("_n").over(Window.orderBy(bucket)) - F.col("_n")).alias("_off"))
    return (ranged.join(F.broadcast(offsets), on=bucket)
                  .withColumn(name, F.col("_off") + F.col("_local"))
                  .drop(bucket, "_off", "_local"))


def top_n_per_group(df: DataFrame, by, order_by, n: int, rank_col: str = "rank",
                    salt_buckets: int = 16) -> DataFrame:
    """The first ``n`` rows per group in ``order_by`` order, with a 1-based
    rank.

    A hot group is first cut into ``salt_buckets`` slices by a hash of the
    row; each slice keeps its own first ``n``, and only those candidates
    are ranked per group, so no task has to sort a whole hot group.  The
    result is exact because every true top-n row is in the top-n of its
    slice.
    """
    by = _cols(by)
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    # The row hash also breaks ties at the cut, so reruns pick the same rows.
    order = _order_cols(order_by) + [row_hash]
    salt = F.pmod(row_hash, F.lit(salt_buckets))
    w1 = Window.partitionBy(*by, "_salt").orderBy(*order)
    cand = (df.withColumn("_salt", salt)
              .withColumn("_r", F.row_number().over(w1))
              .filter(F.col("_r") <= n).drop("_r", "_salt"))
    w2 = Window.partitionBy(*by).orderBy(*order)
    return (cand.withColumn(rank_col, F.row_number().over(w2))
                .filter(F.col(rank_col) <= n))


def take_rows(df: DataFrame, order_by, n: int = 5, offset: int = 0
              ) -> DataFrame:
    """The first ``n`` rows after ``offset`` in ``order_by`` order."""
    out = df.orderBy(*_order_cols(order_by))
    if offset:
        out = out.offset(offset)
    return out.limit(n)


# -- joins -----------------------------------------------------------------

def _key_condition(left: DataFrame, right: DataFrame, left_on, right_on,
                   null_safe: bool) -> Column:
    cond = None
    for lk, rk in zip(_cols(left_on), _cols(right_on)):
        c = (left[lk].eqNullSafe(right[rk]) if null_safe
             else left[lk] == right[rk])
        cond = c if cond is None else cond & c
    return cond


def left_enrich(df: DataFrame, right: DataFrame, left_on, right_on=None,
                null_safe: bool = True) -> DataFrame:
    """Left join on equally or differently named keys.  Missing keys match
    each other (``null_safe``).  Right key columns that share the left key
    name are dropped.

    The join strategy is left to Catalyst and adaptive execution: a side is
    broadcast only when its measured size is under the broadcast threshold,
    otherwise it is a sort-merge join whose skewed partitions are split.
    """
    right_on = right_on or left_on
    left_on, right_on = _cols(left_on), _cols(right_on)
    if left_on == right_on:
        r = right
        renamed = {k: f"_rk_{k}" for k in right_on}
        r = r.withColumnsRenamed(renamed)
        out = df.join(r, _key_condition(df, r, left_on,
                                        list(renamed.values()), null_safe),
                      "left")
        return out.drop(*renamed.values())
    return df.join(right, _key_condition(df, right, left_on, right_on,
                                         null_safe), "left")


def align_series(df: DataFrame, right: DataFrame, date: str,
                 right_date: str | None = None, by=(), right_by=(),
                 right_grain: str = "day", value_cols=()) -> DataFrame:
    """Left join a month-end series to another series on the exact date.

    With ``right_grain='day'`` each month picks the right side's value of
    its last day; with ``'month'`` the right side is first summed per month
    and labelled by the month's last day.
    """
    right_date = right_date or date
    by, right_by = _cols(by), _cols(right_by) or _cols(by)
    r = right
    if right_grain == "month":
        r = (r.groupBy(*right_by, F.last_day(right_date).alias(right_date))
              .agg(*[F.sum(c).alias(c) for c in _cols(value_cols)]))
    return left_enrich(df, r, by + [date], right_by + [right_date],
                       null_safe=False)


# -- unions ----------------------------------------------------------------

def union_by_position(names: Sequence[str], *frames: DataFrame) -> DataFrame:
    """Give tables the same headers by position, then stack them."""
    out = None
    for f in frames:
        f = f.toDF(*names)
        out = f if out is None else out.union(f)
    return out


def append_rows(df: DataFrame, rows: Sequence, schema=None) -> DataFrame:
    """Add hand-curated rows (partly empty rows allowed)."""
    extra = df.sparkSession.createDataFrame(list(rows), schema or df.schema)
    return df.unionByName(extra, allowMissingColumns=True)
