"""Defect injection: reproducible dirty layers for exercising cleaning rules.

Defects are chosen by row positions or key arithmetic, never by random
draws, so a dirty layer is the same on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def inject_duplicates(df: DataFrame, where: Column) -> DataFrame:
    """Append a second copy of the rows matching ``where``."""
    return df.unionByName(df.filter(F.coalesce(where, F.lit(False))))


def drop_every_nth(df: DataFrame, pos, n: int) -> DataFrame:
    """Remove rows whose position is a multiple of ``n``."""
    return df.filter(F.pmod(_col(pos), F.lit(n)) != 0)


def scale_every_nth(df: DataFrame, pos, col: str, n: int, factor) -> DataFrame:
    """Multiply ``col`` by ``factor`` where the position is a multiple of
    ``n``; the column keeps its type."""
    dtype = dict(df.dtypes)[col]
    hit = F.pmod(_col(pos), F.lit(n)) == 0
    return df.withColumn(col, F.when(hit, (F.col(col) * F.lit(factor)).cast(dtype))
                         .otherwise(F.col(col)))


def inject_nulls(df: DataFrame, col: str, where: Column) -> DataFrame:
    """Blank ``col`` where ``where`` holds."""
    return df.withColumn(col, F.when(F.coalesce(where, F.lit(False)),
                                     F.lit(None).cast(dict(df.dtypes)[col]))
                         .otherwise(F.col(col)))
