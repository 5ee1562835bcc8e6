"""File sinks and sources: Parquet datasets, CSV files, layers, manifests."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.store import TableSet

# How CSV files write NULL, to tell it from empty text.
NULL_TEXT = "\\N"


def write_dataset(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  mode: str = "overwrite") -> str:
    """Write ``df`` as Parquet, replacing earlier output at ``path``.

    Re-running the same job gives the same table, so a job stopped half way
    is simply run again.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def _texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    names = [name for name, kind in df.dtypes if kind == "string"]
    return df.withColumns({name: change(F.col(f"`{name}`")) for name in names}) if names else df


def _if_escaped(text: Column, changed: Column) -> Column:
    """Hardly any text starts with a backslash; the others need no pattern."""
    return F.when(text.startswith("\\"), changed).otherwise(text)


def read_csv(spark: SparkSession, path: str, schema: str,
             encoding: str = "UTF-8") -> DataFrame:
    """Scan headered CSV with a declared schema.  An empty field or ``\\N`` is
    NULL; a quoted empty field is empty text.  The text ``\\N`` itself has one
    more backslash in the file, and so has text that is already like this."""
    rows = (spark.read.option("header", True).option("nullValue", NULL_TEXT)
            .option("encoding", encoding)
            .option("mode", "PERMISSIVE")
            .option("multiLine", True)
            .option("escape", '"')
            .schema(schema).csv(path))
    return _texts(rows, lambda c: _if_escaped(c, F.regexp_replace(c, r"^\\(\\+N)$", "$1")))


def write_csv(df: DataFrame, path: str, row_id: str | None = None,
              order_by: Sequence[str] = (), encoding: str = "UTF-8") -> str:
    """Overwrite headered CSV at ``path``, optionally with a row index.

    With ``row_id`` a dense 0-based index in ``order_by`` order is written
    as the first column.
    """
    if row_id:
        from skyledger.operators.relational import with_row_id
        df = with_row_id(df, list(order_by), name=row_id)
        df = df.select(row_id, *[c for c in df.columns if c != row_id])
    df = _texts(df, lambda c: _if_escaped(c, F.regexp_replace(c, r"^(\\+N)$", r"\\$1")))
    (df.write.mode("overwrite").option("header", True).option("nullValue", NULL_TEXT)
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("encoding", encoding).option("escape", '"')
       .option("multiLine", True).csv(path))
    return path


def write_layers(df: DataFrame, root: str,
                 steps: Mapping[str, Callable[[DataFrame], DataFrame]]
                 ) -> dict[str, DataFrame]:
    """Keep each state of a dataset as its own Parquet dataset.

    ``steps`` maps a layer name (``src``, ``dirty``, ``stage``) to a
    transform of the previous layer.  Each layer is written to
    ``<root>/<name>`` and read back, so the next layer starts from the
    stored data instead of re-running the whole lineage.
    """
    spark = df.sparkSession
    layers: dict[str, DataFrame] = {}
    current = df
    for name, step in steps.items():
        current = step(current)
        path = f"{root.rstrip('/')}/{name}"
        write_dataset(current, path)
        current = spark.read.parquet(path)
        layers[name] = current
    return layers


def load_manifest(spark: SparkSession, datasets: Mapping[str, DataFrame],
                  root: str) -> DataFrame:
    """Replace one named table per manifest entry, all at once, and count its
    rows: ``(table_name, rows)``.  ``store.read_table`` reads them."""
    tables = TableSet(spark, root)
    for name, df in datasets.items():
        tables.write(name, df)
    return tables.commit()
