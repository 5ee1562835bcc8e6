"""Cell grids: rows of spreadsheet or report-page cells, one row per grid
row with an array of cell texts.

Grid operators are column expressions plus windows over one document, so a
grid is never collected as a whole.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names) -> list[str]:
    if names is None:
        return []
    if isinstance(names, str):
        return [names]
    return list(names)


def cells_window(cells: str, start: int, width: int) -> Column:
    """Cells ``start`` to ``start + width - 1`` (0-based); absent cells are NULL."""
    return F.transform(F.sequence(F.lit(start), F.lit(start + width - 1)),
                       lambda i: F.get(F.col(cells), i))


def slice_grid(df: DataFrame, regions: Mapping[int, object], length: int,
               width: int, row_no: str = "row_no", cells: str = "cells",
               tag: str = "year", pos: str = "pos") -> DataFrame:
    """Cut tagged row ranges out of each grid.

    ``regions`` maps a region's first (header) row number to its tag; a
    region is that row and the ``length`` rows after it.  Rows outside all
    regions are dropped; ``pos`` is the row's offset in its region and
    ``cells`` keeps the first ``width`` cells.  The region lookup is a
    plain expression, so no join is needed.
    """
    r = F.col(row_no)
    tag_expr = None
    start_expr = None
    for start, value in sorted(regions.items()):
        inside = (r >= start) & (r <= start + length)
        tag_expr = (F.when(inside, F.lit(value)) if tag_expr is None
                    else tag_expr.when(inside, F.lit(value)))
        start_expr = (F.when(inside, F.lit(start)) if start_expr is None
                      else start_expr.when(inside, F.lit(start)))
    keep = [c for c in df.columns if c not in (row_no, cells)]
    return (df.withColumn(tag, tag_expr).filter(F.col(tag).isNotNull())
              .select(*keep, tag, (r - start_expr).alias(pos),
                      cells_window(cells, 0, width).alias(cells)))


def label_blocks(df: DataFrame, by, pos: str, size: int, first: int = 1,
                 cells: str = "cells", label: str = "label") -> DataFrame:
    """Give each row the label of its block and drop the label rows.

    Rows ``first``, ``first + size``, ... start blocks of ``size`` rows;
    a block's first row names the rows under it (its cell 0, trimmed).
    The label is spread with a window over the block (``size`` rows).
    """
    by = _cols(by)
    block = F.floor((F.col(pos) - first) / size)
    is_label = F.pmod(F.col(pos) - first, F.lit(size)) == 0
    w = Window.partitionBy(*by, "_block")
    return (df.filter(F.col(pos) >= first)
              .withColumn("_block", block)
              .withColumn("_is_label", is_label)
              .withColumn(label, F.max(F.when(F.col("_is_label"),
                                              F.trim(F.get(F.col(cells), 0)))).over(w))
              .filter(~F.col("_is_label")).drop("_block", "_is_label"))


def attach_by_position(df: DataFrame, by, order_by, name: str,
                       values: Sequence, skip_first: bool = False) -> DataFrame:
    """Add a column from a list, by row position within each group.

    The first row (after ``skip_first``) takes ``values[0]``; positions
    past the list give NULL.
    """
    by = _cols(by)
    w = Window.partitionBy(*by).orderBy(*_cols(order_by))
    pos = F.row_number().over(w) - (2 if skip_first else 1)
    lookup = F.array(*[F.lit(v) for v in values])
    out = df.withColumn("_pos", pos)
    if skip_first:
        out = out.filter(F.col("_pos") >= 0)
    return out.withColumn(name, F.get(lookup, F.col("_pos"))).drop("_pos")
