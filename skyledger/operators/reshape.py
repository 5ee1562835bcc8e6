"""Aggregation and reshaping: sums, resampling, pivots and melts.

Pivots always take their value list, so the output schema is fixed and no
extra job is run to discover the distinct values.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _cols(names) -> list[str]:
    if names is None:
        return []
    if isinstance(names, str):
        return [names]
    return list(names)


def group_sum(df: DataFrame, by, cols, null_keys: bool = False) -> DataFrame:
    """Sum per key; an all-NULL group sums to 0; rows with a NULL key are
    dropped unless ``null_keys``."""
    by = _cols(by)
    if not null_keys:
        df = df.dropna(subset=by)
    return df.groupBy(*by).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c)
                                 for c in _cols(cols)])


def period_end(date: str, grain: str):
    if grain == "month":
        return F.last_day(date)
    if grain == "year":
        return F.make_date(F.year(date), F.lit(12), F.lit(31))
    if grain == "day":
        return F.col(date)
    raise ValueError(f"unknown grain {grain!r}")


def resample(df: DataFrame, by, date: str, cols, grain: str = "month",
             how: str = "sum", out: str | None = None) -> DataFrame:
    """Sum or mean per entity and period, labelled by the period's last
    day; only periods with rows appear."""
    fn = {"sum": F.sum, "mean": F.avg, "avg": F.avg}[how]
    return (df.groupBy(*_cols(by), period_end(date, grain).alias(out or date))
              .agg(*[fn(c).alias(c) for c in _cols(cols)]))


def column_names(values: Sequence, prefix: str = "") -> list[str]:
    """A column name for each value, safe for SQL: ``ABCD.XS`` becomes
    ``abcd_xs`` behind the prefix.  Values that would share a name are numbered."""
    names: list[str] = []
    for value in values:
        name = prefix + re.sub(r"\W+", "_", str(value).lower()).strip("_")
        same = sum(n == name or n.startswith(f"{name}__") for n in names)
        names.append(f"{name}__{same + 1}" if same else name)
    return names


def pivot_wide(df: DataFrame, index, columns: str, value: str,
               values: Sequence, names: Sequence[str] | None = None
               ) -> DataFrame:
    """Long to wide without aggregation.

    A second row for the same index and column value is an error, raised
    at run time, as a wide table has one cell for it.
    """
    index = _cols(index)
    cells = (df.groupBy(*index, columns)
               .agg(F.max(value).alias("_v"), F.count(F.lit(1)).alias("_n"))
               .withColumn("_v", F.when(F.col("_n") > 1, F.raise_error(
                   F.lit(f"pivot_wide: duplicate {columns} value"))).otherwise(F.col("_v"))))
    wide = cells.groupBy(*index).pivot(columns, list(values)).agg(F.first("_v"))
    if names:
        wide = wide.toDF(*index, *names)
    return wide


def pivot_years(df: DataFrame, by, date: str, value: str, years: Sequence[int],
                prefix: str, zero_for_empty: bool = False) -> DataFrame:
    """Yearly totals as columns named ``prefix + year``."""
    by = _cols(by)
    agg = F.sum(value)
    if zero_for_empty:
        agg = F.coalesce(agg, F.lit(0))
    wide = (df.withColumn("_year", F.year(date)).groupBy(*by)
              .pivot("_year", list(years)).agg(agg))
    return wide.toDF(*by, *[f"{prefix}{y}" for y in years])


def melt(df: DataFrame, ids, cols, var: str = "variable", value: str = "value"
         ) -> DataFrame:
    """Wide to long, keeping NULL cells."""
    return df.unpivot(_cols(ids), _cols(cols), var, value)
