"""SQL tables through Spark's JDBC source.

Connection details are arguments; nothing is hard-coded.  Large tables are
read in parallel ranges of a numeric column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def read_tables(spark: SparkSession, url: str, names: Sequence[str],
                properties: Mapping[str, str] | None = None,
                partitioning: Mapping[str, tuple[str, int, int, int]] | None = None
                ) -> dict[str, DataFrame]:
    """Scan SQL tables by name; returns ``{name: DataFrame}``.

    ``partitioning`` maps a table to ``(column, lower, upper, partitions)``
    so that big tables are read by several tasks at once.
    """
    props = dict(properties or {})
    out = {}
    for name in names:
        spec = (partitioning or {}).get(name)
        if spec:
            column, lower, upper, parts = spec
            out[name] = spark.read.jdbc(url, name, column=column,
                                        lowerBound=lower, upperBound=upper,
                                        numPartitions=parts, properties=props)
        else:
            out[name] = spark.read.jdbc(url, name, properties=props)
    return out


def write_table(df: DataFrame, url: str, name: str,
                properties: Mapping[str, str] | None = None,
                batch_size: int = 10000) -> None:
    """Drop, recreate and fill a SQL table with ``df``."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, name, mode="overwrite", properties=props)
