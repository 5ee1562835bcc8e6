"""Carrying a table's own columns through an operator.

An operator packs each input row into one struct column, works on columns of
its own beside it, and unpacks the row at the end.  So no input column can
clash with a working column, whatever its name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.session import checkpoint_root

SPACES = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def packed(df: DataFrame, **columns: str | Column) -> DataFrame:
    """``row`` with all input columns, and beside it, under its keyword, each
    input column that is named or expression over the input that is given."""
    row = F.struct(*[F.col(_quoted(c)) for c in df.columns]).alias("row")
    return df.select(row, *[(F.col(_quoted(c)) if isinstance(c, str) else c).alias(k)
                            for k, c in columns.items()])


def unpacked(df: DataFrame, *added: str) -> DataFrame:
    """The input columns, then the ``added`` ones.  An input column whose name
    equals an added one (in any case) gives way to it."""
    taken = {a.lower() for a in added}
    own = [n for n in df.schema["row"].dataType.names if n.lower() not in taken]
    return df.select(*[F.col("row").getField(n).alias(n) for n in own], *added)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def in_small_batches(df: DataFrame) -> DataFrame:
    """The same rows.  From now on, the session hands Python a megabyte at a
    time instead of ten thousand rows: whole documents may be long, and several
    copies of a batch exist on both sides while it is worked on."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(1 << 20))
    return df


def stored(df: DataFrame) -> DataFrame:
    """The same rows read back from shared storage, so that later steps neither
    recompute them nor depend on an executor that may be lost."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
