"""Text expressions."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_once(c, sep: str) -> tuple[Column, Column]:
    """Head and rest of ``c`` at the first ``sep``.

    Without a separator the head is the whole text and the rest is NULL;
    NULL stays NULL.
    """
    parts = F.split(_col(c), re.escape(sep), 2)
    return F.get(parts, 0), F.get(parts, 1)


def strip_space(c) -> Column:
    """Remove white space of any kind at both ends: blanks, line breaks, tabs
    and no-break spaces."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def remove_literal(c, text: str) -> Column:
    """Delete every occurrence of ``text`` (literal, not a pattern)."""
    return F.replace(_col(c), F.lit(text), F.lit(""))


def recode(c, mapping: Mapping, default=None, keep_others: bool = True
           ) -> Column:
    """Replace listed values; keep the rest, or send them to ``default``."""
    col = _col(c)
    expr = None
    for old, new in mapping.items():
        cond = col == F.lit(old)
        expr = F.when(cond, F.lit(new)) if expr is None else expr.when(
            cond, F.lit(new))
    fallback = col if keep_others and default is None else F.lit(default)
    return fallback if expr is None else expr.otherwise(fallback)


def is_digits(c) -> Column:
    """True when the text is only numeric characters (so ``1.0`` and ``-1``
    fail); NULL stays NULL."""
    return _col(c).rlike(r"^\p{N}+$")


def squeeze_key(c) -> Column:
    """Letters and digits only, lower-cased: a key that ignores case,
    spaces and punctuation."""
    return F.lower(F.regexp_replace(_col(c), r"[^\p{L}\p{N}]", ""))


def url_segment_after(url, marker: str) -> Column:
    """The path segment that follows ``marker`` in a URL, else NULL."""
    seg = F.regexp_extract(_col(url), re.escape(marker) + r"([^/?#]+)", 1)
    return F.when(seg != "", seg)
