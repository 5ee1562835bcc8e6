"""Named tables that a job replaces together.

Every run writes its tables to folders of its own.  Its last step is a commit,
one small file that lists them, and readers take each table from the latest
commit that has it.  So a reader sees the tables of one run or those of the run
before, never a mixture, and a run that stops half way changes nothing.

Folders of earlier runs stay, for readers that still use them.  Remove those
that you no longer need with the tools of your storage.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "run string, table_name string"


class TableSet:
    """The tables that one run writes under ``root``; others see them after
    :meth:`commit`.  Only one run at a time may write under a root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.run = f"{datetime.now(timezone.utc):%Y%m%d-%H%M%S-%f}-{uuid.uuid4().hex[:8]}"
        self.tables: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}/{self.run}"

    def aside(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` stored and read back, for later steps of this run only."""
        df.write.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Store ``df`` as the new content of table ``name`` and read it back."""
        self.tables[name] = self.aside(name, df)
        return self.tables[name]

    def commit(self) -> DataFrame:
        """Show the tables to readers; ``table_name`` and ``rows`` of each."""
        record = [(self.run, name) for name in self.tables]
        (self.spark.createDataFrame(record, COMMITS).coalesce(1)
         .write.mode("append").parquet(f"{self.root}/commits"))
        return reduce(DataFrame.union, [
            table.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"))
            for name, table in self.tables.items()])


def replace_table(spark: SparkSession, root: str, name: str, df: DataFrame) -> DataFrame:
    """Store ``df`` as the new content of a single table and read it back."""
    tables = TableSet(spark, root)
    stored = tables.write(name, df)
    tables.commit()
    return stored


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` as the latest commit under ``root`` left it."""
    root = root.rstrip("/")
    run = (spark.read.schema(COMMITS).parquet(f"{root}/commits")
           .filter(F.col("table_name") == name).agg(F.max("run")).first()[0])
    if run is None:
        raise ValueError(f"no table {name!r} under {root}")
    return spark.read.parquet(f"{root}/{name}/{run}")
