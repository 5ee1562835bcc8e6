"""Number conversion and arithmetic over columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """Floating point NaN becomes NULL."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def to_number(c, strip_thousands: bool = False, trim: bool = True) -> Column:
    """Text to double; unparsable text, empty text and NaN give NULL."""
    text = _col(c)
    if trim:
        text = F.trim(text)
    if strip_thousands:
        text = F.replace(text, F.lit(","), F.lit(""))
    return nan_to_null(text.try_cast("double"))


def to_whole_number(c) -> Column:
    """Text holding an optionally signed integer to bigint, else NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))


def round_half_even(c, scale: int = 0) -> Column:
    """Banker's rounding (2.5 -> 2, 3.5 -> 4)."""
    return F.bround(_col(c), scale)


def row_total(cols: Sequence) -> Column:
    """Sum of the cells; NULL if any is NULL."""
    out = _col(cols[0])
    for c in cols[1:]:
        out = out + _col(c)
    return out


def rescale(c, divisor: float) -> Column:
    return _col(c) / F.lit(float(divisor))


def row_mean(cols: Sequence) -> Column:
    """Mean of the row's non-null cells; NULL when all are NULL."""
    cells = [_col(c).cast("double") for c in cols]
    total = F.lit(0.0)
    count = F.lit(0)
    for cell in cells:
        total = total + F.coalesce(cell, F.lit(0.0))
        count = count + F.when(cell.isNotNull(), 1).otherwise(0)
    return F.when(count > 0, total / count)
