"""Data-quality profiling, returned as tables.

Each profile is one aggregate pass over the data; per-column results are
turned into rows with ``inline`` over an array of structs, which avoids
scanning the table once per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(names) -> list[str]:
    if names is None:
        return []
    if isinstance(names, str):
        return [names]
    return list(names)


def long_cells(df: DataFrame, cols, keep=(), name: str = "column_name",
               value: str = "value", as_type: str | None = None) -> DataFrame:
    """One row per row and listed column: ``(*keep, name, value)``."""
    cols = _cols(cols)
    cells = F.array(*[F.struct(F.lit(c).alias(name),
                               (F.col(c).cast(as_type) if as_type else F.col(c))
                               .alias(value)) for c in cols])
    return df.select(*_cols(keep), F.inline(cells))


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: Spark type name, non-null and null counts, and the total
    row count.  Empty strings count as non-null."""
    types = dict(df.dtypes)
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(c)).alias(c) for c in df.columns])
    rows = counts.select(
        F.col("_rows"),
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                    F.lit(types[c]).alias("data_type"),
                                    F.col(c).alias("non_null"))
                           for c in df.columns])))
    return rows.select("column_name", "data_type", "non_null",
                       (F.col("_rows") - F.col("non_null")).alias("nulls"),
                       F.col("_rows").alias("rows"))


def any_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def rows_with_nulls(df: DataFrame, cols=None) -> DataFrame:
    """Rows with a missing cell in any listed column (default: all)."""
    return df.filter(any_null(_cols(cols) or df.columns))


def null_counts_by_group(df: DataFrame, by, cols) -> DataFrame:
    """Per group: rows, and per column ``<c>_nulls`` and ``<c>_present``."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in _cols(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}_nulls"))
        aggs.append(F.count(F.col(c)).alias(f"{c}_present"))
    return df.groupBy(*_cols(by)).agg(*aggs)


def duplicate_rows(df: DataFrame, salt_buckets: int = 16) -> DataFrame:
    """Every extra copy of a fully repeated row: a row seen k times comes
    back k - 1 times.  NULL equals NULL.

    Copies are counted per row and salt bucket (a hash of each row's
    position), so even a row repeated across a large share of the table is
    counted by many tasks.  One copy is held back in the row's first bucket,
    and the remaining copies are generated per bucket after a join on the
    row and its bucket, so no single task emits all copies of a hot row.
    """
    cols = df.columns
    salted = df.withColumn("_s", F.pmod(F.xxhash64(F.monotonically_increasing_id()),
                                        F.lit(salt_buckets)))
    counts = salted.groupBy(*cols, "_s").agg(F.count(F.lit(1)).alias("_k"))
    totals = (counts.groupBy(*cols).agg(F.sum("_k").alias("_total"), F.min("_s").alias("_first"))
                    .filter(F.col("_total") > 1))
    # One row per duplicated row and bucket, so the join below is keyed by
    # bucket as well and a hot row's buckets meet in different tasks.
    spread = totals.select(*[F.col(c).alias(f"_r_{c}") for c in cols], "_first",
                           F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))).alias("_rs"))
    cond = counts["_s"] == spread["_rs"]
    for c in cols:
        cond = cond & counts[c].eqNullSafe(spread[f"_r_{c}"])
    joined = counts.join(spread, cond, "inner")
    copies = F.col("_k") - F.when(F.col("_s") == F.col("_first"), 1).otherwise(0)
    return (joined.withColumn("_copies", copies).filter(F.col("_copies") > 0)
                  .withColumn("_n", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
                  .select(*[counts[c] for c in cols]))


def value_counts(df: DataFrame, col: str, value: str = "value",
                 count: str = "count") -> DataFrame:
    """Frequency of each non-null value, most frequent first."""
    return (df.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias(value))
              .agg(F.count(F.lit(1)).alias(count))
              .orderBy(F.desc(count), value))


def column_stats(df: DataFrame, cols) -> DataFrame:
    """Whole-table mean, sample sd, min, max and non-null count per column,
    in one pass."""
    cols = _cols(cols)
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_samp(c).alias(f"{c}__sd"),
                 F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max"),
                 F.count(c).alias(f"{c}__n")]
    one = df.agg(*aggs)
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__sd").alias("sd"),
                 F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"),
                 F.col(f"{c}__n").alias("n")) for c in cols])))


def box_stats(df: DataFrame, cols, accuracy: int = 10000,
              whisker: float = 1.5) -> DataFrame:
    """Box-plot statistics per column: quartiles, whiskers at ``whisker``
    times the inter-quartile range, outlier count and value count.  A column
    without values has n = 0 and NULL statistics.

    Quartiles come from ``percentile_approx`` (rank error about
    1/``accuracy`` of n); whiskers and outliers follow exactly from the
    returned quartiles.  Values are unpivoted once so both passes are
    plain grouped aggregates over ``column_name``.
    """
    cells = long_cells(df, cols, as_type="double")
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    quart = (cells.groupBy("column_name").agg(q.alias("_q"))
                  .select("column_name", F.col("_q")[0].alias("q1"),
                          F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")))
    fences = quart.select(
        "*",
        (F.col("q1") - whisker * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + whisker * (F.col("q3") - F.col("q1"))).alias("_hi"))
    v = F.col("value")
    # One row per profiled column: the fences table has a fixed, tiny size.
    joined = cells.join(F.broadcast(fences), on="column_name")
    return (joined.groupBy("column_name", "q1", "median", "q3")
                  .agg(F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
                       F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
                       F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("outliers"),
                       F.count("value").alias("n")))


def cast_failures(df: DataFrame, parsers: Mapping[str, callable]) -> DataFrame:
    """Values that do not parse as their intended type, with their count.

    ``parsers`` maps a column to a function from Column to the parsed
    Column (NULL when parsing fails).  One scan; the failing cells are
    exploded and counted per ``(column_name, value)``.
    """
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                 (F.col(c).isNotNull() & fn(F.col(c)).isNull()).alias("_bad"))
        for c, fn in parsers.items()])
    return (df.select(F.inline(cells)).filter("_bad")
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")))
