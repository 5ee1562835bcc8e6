"""Cleaning and imputation operators.

Statistics are computed with grouped aggregates (partial aggregation before
the shuffle, so a hot key costs one partial row per task) and joined back
on the group keys.  Windows are only used over naturally bounded groups,
such as one series of days.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import round_half_even
from skyledger.functions.text import is_digits
from skyledger.session import checkpoint_root


def _cols(names) -> list[str]:
    if names is None:
        return []
    if isinstance(names, str):
        return [names]
    return list(names)


def _join_stats(df: DataFrame, stats: DataFrame, by: list[str]) -> DataFrame:
    """Join per-group statistics back to the rows.

    Without group keys the statistics are one row; each becomes a scalar
    subquery, computed once and used as a constant.
    """
    if by:
        return df.join(stats, on=by, how="left")
    return df.select("*", *[stats.select(c).scalar().alias(c) for c in stats.columns])


def dedup(df: DataFrame, cols=None) -> DataFrame:
    """Remove exact repeated rows (over ``cols`` or all columns); NULL
    equals NULL."""
    cols = _cols(cols)
    return df.dropDuplicates(cols) if cols else df.dropDuplicates()


def latest_per_key(df: DataFrame, keys, order: Sequence) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Done as a ``max`` over a struct led by the order columns, so the
    choice is partially aggregated before the shuffle and a hot key costs
    one partial row per task.  NULL sorts lowest.
    """
    keys = _cols(keys)
    order = _cols(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    return (df.groupBy(*keys).agg(best)
              .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest])
              .select(*df.columns))


def latest_per_key_sorted(df: DataFrame, keys, order: Sequence) -> DataFrame:
    """Same choice as :func:`latest_per_key`, as a ``row_number`` window.

    For rows already hash-partitioned by a prefix of ``keys`` whose key
    groups are small; the sort it needs is reused by later windows over
    the same prefix.
    """
    keys = _cols(keys)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in _cols(order)])
    return (df.withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") == 1).drop("_rn"))


def drop_sparse_groups(df: DataFrame, by, col: str, min_count: int = 400
                       ) -> DataFrame:
    """Remove groups with fewer than ``min_count`` non-null ``col`` values."""
    by = _cols(by)
    sparse = (df.groupBy(*by).agg(F.count(col).alias("_n"))
                .filter(F.col("_n") < min_count).select(*by))
    return df.join(sparse, on=by, how="left_anti")


def sparse_groups(df: DataFrame, by, col: str, min_count: int = 400
                  ) -> DataFrame:
    """Groups with fewer than ``min_count`` non-null ``col`` values, with
    that count as ``present``."""
    by = _cols(by)
    return (df.groupBy(*by).agg(F.count(col).alias("present"))
              .filter(F.col("present") < min_count))


def rollup_groups(df: DataFrame, by, parent: str,
                  count_name: str = "null_parent_rows") -> DataFrame:
    """Groups with at least one row whose ``parent`` is missing."""
    by = _cols(by)
    return (df.groupBy(*by)
              .agg(F.count_if(F.col(parent).isNull()).alias(count_name))
              .filter(F.col(count_name) > 0))


def flag_sigma_outliers(df: DataFrame, cols, k: float = 2.0, by=(),
                        reason: str = "reason") -> DataFrame:
    """Mark rows that the sigma rule removes, column by column in turn.

    For each column: a NULL value is ``<col>_missing``, a value <= 0 is
    ``<col>_not_positive``; over the rows still unmarked, a value not
    strictly below ``mean + k * sample sd`` of its group is ``<col>_high``.
    A group with one remaining row has no sd and loses it; equal values
    have sd 0 and all fail the strict bound.  Rows already marked are not
    counted in later statistics.  Returns all rows with ``reason`` (NULL
    for kept rows).
    """
    by = _cols(by)
    out = df.withColumn(reason, F.lit(None).cast("string"))
    for c in _cols(cols):
        v = F.col(c)
        out = out.withColumn(reason, F.when(F.col(reason).isNotNull(), F.col(reason))
                             .when(v.isNull(), F.lit(f"{c}_missing"))
                             .when(v <= 0, F.lit(f"{c}_not_positive")))
        stats = (out.filter(F.col(reason).isNull()).groupBy(*by)
                    .agg((F.avg(c) + F.lit(k) * F.stddev_samp(c)).alias("_bound")))
        out = (_join_stats(out, stats, by)
               .withColumn(reason, F.when(F.col(reason).isNotNull(), F.col(reason))
                           .when(~F.coalesce(v < F.col("_bound"), F.lit(False)),
                                 F.lit(f"{c}_high")))
               .drop("_bound"))
    return out


def sigma_filter(df: DataFrame, cols, k: float = 2.0, by=()) -> DataFrame:
    """Keep rows that pass the sigma rule for every column in turn (see
    :func:`flag_sigma_outliers`)."""
    return (flag_sigma_outliers(df, cols, k, by, reason="_reason")
            .filter(F.col("_reason").isNull()).drop("_reason"))


def mask_above(df: DataFrame, cols, limit: float = 500) -> DataFrame:
    """Cells strictly above ``limit`` become NULL; rows stay."""
    return df.withColumns({c: F.when(~(F.col(c) > limit), F.col(c))
                           for c in _cols(cols)})


def fill_column_mean(df: DataFrame, cols, by=()) -> DataFrame:
    """NULL cells take their column's mean over the group."""
    by = _cols(by)
    cols = _cols(cols)
    stats = df.groupBy(*by).agg(*[F.avg(c).alias(f"_mean_{c}") for c in cols])
    out = _join_stats(df, stats, by)
    return (out.withColumns({c: F.coalesce(F.col(c), F.col(f"_mean_{c}"))
                             for c in cols})
               .drop(*[f"_mean_{c}" for c in cols]))


def fill_row_mean(df: DataFrame, cols) -> DataFrame:
    """NULL cells take the mean of the row's non-null cells among ``cols``."""
    from skyledger.functions.numbers import row_mean
    cols = _cols(cols)
    mean = row_mean(cols)
    return df.withColumns({c: F.coalesce(F.col(c), mean) for c in cols})


def forward_fill(df: DataFrame, cols, order_by, by=()) -> DataFrame:
    """Carry the last non-null value down in ``order_by`` order, within each
    ``by`` group or, with no groups, over the whole table; leading gaps stay
    NULL.

    Without groups the table is range-partitioned on the order key; each
    range is filled on its own, and the last non-null value of every
    earlier range (one row per range, broadcast) fills what is left at the
    start of a range.  The ranges are checkpointed, so that both steps see
    the same ones.  Rows that tie on the order key are filled in an
    unspecified order.
    """
    by = _cols(by)
    cols = _cols(cols)
    order = _cols(order_by)
    if by:
        w = (Window.partitionBy(*by).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})
    bucket = "_range_bucket"
    checkpoint_root(df.sparkSession)
    ranged = (df.repartitionByRange(*order).withColumn(bucket, F.spark_partition_id())
              .checkpoint())
    w = (Window.partitionBy(bucket).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})
    order_key = F.struct(*order)
    tails = ranged.groupBy(bucket).agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order_key)).alias(f"_tail_{c}")
        for c in cols])
    before = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select(bucket, *[F.last(f"_tail_{c}", ignorenulls=True).over(before)
                                   .alias(f"_carry_{c}") for c in cols])
    return (local.join(F.broadcast(carry), bucket, "left")
                 .withColumns({c: F.coalesce(F.col(c), F.col(f"_carry_{c}")) for c in cols})
                 .drop(bucket, *[f"_carry_{c}" for c in cols]))


def override_from_lookup(df: DataFrame, key: str, col: str, lookup: DataFrame,
                         keep_old_as: str | None = None,
                         lookup_key: str | None = None,
                         lookup_value: str | None = None) -> DataFrame:
    """For keys found in ``lookup``, replace ``col`` with the looked-up value
    and keep the old value in ``keep_old_as`` (NULL for other rows).

    ``lookup`` holds one row per key; it is joined, not collected, so
    Catalyst broadcasts it only when it is small.
    """
    lk = lookup_key or key
    lv = lookup_value or col
    lk_df = lookup.select(F.col(lk).alias("_lk"), F.col(lv).alias("_lv"),
                          F.lit(True).alias("_hit"))
    out = df.join(lk_df, df[key] == lk_df["_lk"], "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    if keep_old_as:
        out = out.withColumn(keep_old_as, F.when(hit, F.col(col)))
    return (out.withColumn(col, F.when(hit, F.col("_lv")).otherwise(F.col(col)))
               .drop("_lk", "_lv", "_hit"))


def repair_numeric_text(df: DataFrame, col: str, order_by, by,
                        to_type: str = "double") -> DataFrame:
    """Text that is not a number of digits only becomes NULL; numbers are
    then forward filled in ``order_by`` order per group."""
    df = df.withColumn(col, F.when(is_digits(col), F.col(col).try_cast(to_type)))
    return forward_fill(df, [col], order_by, by)


def missing_dates(df: DataFrame, date: str, by=()) -> DataFrame:
    """Days absent between each group's first and last date.

    The distinct dates of each group are ordered and every gap to the next
    present date is expanded with ``sequence``; no calendar is built and
    anti-joined.  The window runs over distinct dates, so a group holds at
    most one row per calendar day however many rows it has.
    """
    by = _cols(by)
    # NULL dates need no filter: their distance to the next date is NULL,
    # so they open no gap.
    present = df.select(*by, date).distinct()
    w = Window.partitionBy(*by).orderBy(date)
    nxt = present.withColumn("_next", F.lead(date).over(w))
    gaps = nxt.filter(F.datediff("_next", date) > 1)
    return gaps.select(*by, F.explode(F.sequence(F.date_add(date, 1),
                                                 F.date_sub("_next", 1))).alias(date))


def fill_date_gaps(df: DataFrame, date: str, cols, by=(),
                   flag: str | None = "imputed", cast: str = "bigint"
                   ) -> DataFrame:
    """Add each absent day between a group's first and last date, with the
    half-to-even rounded mean of the group's rows in the same calendar
    month (NULL if that month has none).  Other columns are NULL."""
    by = _cols(by)
    cols = _cols(cols)
    gaps = missing_dates(df, date, by)
    monthly = (df.groupBy(*by, F.trunc(date, "month").alias("_month"))
                 .agg(*[round_half_even(F.avg(c)).cast(cast).alias(c)
                        for c in cols]))
    added = (gaps.withColumn("_month", F.trunc(date, "month"))
                 .join(monthly, on=by + ["_month"], how="left").drop("_month"))
    base = df
    if flag:
        base = base.withColumn(flag, F.lit(False))
        added = added.withColumn(flag, F.lit(True))
    return base.unionByName(added, allowMissingColumns=True)


def column_shares(df: DataFrame, placeholders: Sequence[str] = ("-",),
                  cols=None) -> DataFrame:
    """Per column, the share of rows that are NULL or a placeholder text:
    ``(column_name, placeholder_share)``, from one aggregate pass."""
    cols = _cols(cols) or df.columns
    aggs = []
    for c in cols:
        empty = F.col(c).isNull()
        if placeholders:
            empty = empty | F.col(c).cast("string").isin(list(placeholders))
        aggs.append(F.count_if(empty).alias(c))
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    stacked = counts.select(
        "_rows", F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                             F.col(c).alias("_n"))
                                    for c in cols])))
    return stacked.select(
        "column_name",
        F.try_divide(F.col("_n").cast("double"), F.col("_rows")).alias(
            "placeholder_share"))


def drop_empty_columns(df: DataFrame, placeholders: Sequence[str] = ("-",),
                       min_share: float = 0.5) -> tuple[DataFrame, list[str]]:
    """Drop columns that are all NULL or mostly a placeholder.

    Collects one row per column (schema-sized) to decide which columns
    to drop; returns the narrowed table and the dropped names.
    """
    shares = column_shares(df, placeholders).collect()
    dropped = [r["column_name"] for r in shares
               if r["placeholder_share"] is not None
               and (r["placeholder_share"] >= 1.0
                    or r["placeholder_share"] > min_share)]
    return df.drop(*dropped), dropped


# -- bounded series -----------------------------------------------------------
#
# The operators below work on series whose groups are small by construction
# (one counter's days, one country's days).  They run as window functions
# over rows that are already hash-partitioned by the series key, so a whole
# cleaning pipeline is one linear stage after a single shuffle, without
# joining statistics back through extra branches of the plan.

def sigma_filter_series(df: DataFrame, cols, k: float = 2.0, by=()) -> DataFrame:
    """Same rule as :func:`sigma_filter`, computed with windows per series."""
    by = _cols(by)
    w = Window.partitionBy(*by)
    for c in _cols(cols):
        v = F.col(c)
        df = (df.filter(v.isNotNull() & (v > 0))
                .withColumn("_bound", F.avg(c).over(w) + F.lit(k) * F.stddev_samp(c).over(w))
                .filter(v < F.col("_bound")).drop("_bound"))
    return df


def flag_sigma_outliers_series(df: DataFrame, cols, k: float = 2.0, by=(),
                               reason: str = "reason") -> DataFrame:
    """Same marks as :func:`flag_sigma_outliers`, computed with windows per
    series; statistics of a pass cover only the rows still unmarked."""
    by = _cols(by)
    w = Window.partitionBy(*by)
    out = df.withColumn(reason, F.lit(None).cast("string"))
    for c in _cols(cols):
        v = F.col(c)
        out = out.withColumn(reason, F.when(F.col(reason).isNotNull(), F.col(reason))
                             .when(v.isNull(), F.lit(f"{c}_missing"))
                             .when(v <= 0, F.lit(f"{c}_not_positive")))
        live = F.when(F.col(reason).isNull(), v)
        out = (out.withColumn("_bound", F.avg(live).over(w)
                              + F.lit(k) * F.stddev_samp(live).over(w))
                  .withColumn(reason, F.when(F.col(reason).isNotNull(), F.col(reason))
                              .when(~F.coalesce(v < F.col("_bound"), F.lit(False)),
                                    F.lit(f"{c}_high")))
                  .drop("_bound"))
    return out


def fill_series_gaps(df: DataFrame, date: str, cols, by, flag: str = "imputed",
                     cast: str = "bigint") -> DataFrame:
    """Same result as :func:`fill_date_gaps` for one-row-per-day series.

    Each row emits itself plus the absent days up to the next row of its
    series (found with ``lead``).  The added days start empty and then take
    the half-to-even rounded mean of the real rows of their series and
    calendar month, from a window over that month.
    """
    by = _cols(by)
    cols = _cols(cols)
    others = [c for c in df.columns if c not in by + cols + [date]]
    w_order = Window.partitionBy(*by).orderBy(date)
    nxt = F.col("_next")
    gap_days = F.when(F.datediff(nxt, F.col(date)) > 1,
                      F.sequence(F.date_add(date, 1), F.date_sub(nxt, 1))
                      ).otherwise(F.array().cast("array<date>"))
    own = F.struct(F.col(date).alias(date),
                   *[F.col(c).cast(cast).alias(c) for c in cols],
                   F.lit(False).alias(flag))

    def added(d):
        return F.struct(d.alias(date), *[F.lit(None).cast(cast).alias(c) for c in cols],
                        F.lit(True).alias(flag))

    rows = (df.withColumn("_next", F.lead(date).over(w_order))
              .select(*by, *others,
                      F.inline(F.concat(F.array(own), F.transform(gap_days, added)))))
    w_month = Window.partitionBy(*by, F.trunc(date, "month"))
    return rows.withColumns({
        c: F.when(F.col(flag), round_half_even(F.avg(c).over(w_month)).cast(cast))
            .otherwise(F.col(c)) for c in cols})
