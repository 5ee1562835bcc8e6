"""The history of the daily movement counts: every version of a counter's day
with the time it was current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.plans.traffic import movements, with_report_date
from skyledger.session import shared_path
from skyledger.sources.store import read_table, replace_table

TABLE = "movement_history"
CONTENT = ["airport_code", "departures", "arrivals", "merged"]


def loads(raw: DataFrame) -> DataFrame:
    """The row that counts for each counter, day and ``loaded_at``: the one with
    more departures, then arrivals."""
    content = F.struct(*[F.col(c) for c in CONTENT])
    # NULL is the smallest value in an order of structs.
    rank = F.struct("departures", "arrivals", "airport_code", "merged")
    return (with_report_date(raw).filter(F.col("date").isNotNull())
            .groupBy("counter_id", "date", "loaded_at").agg(F.max_by(content, rank).alias("content")))


def versions(loaded: DataFrame) -> DataFrame:
    """Successive loads with the same content as one version each.

    ``loads`` lists when a version's rows were loaded, so that a late delivery
    can still come between them.  A counter's day has a handful of loads.
    """
    by_load = Window.partitionBy("counter_id", "date").orderBy("loaded_at")
    # Two structs are equal if all their fields are, NULL included.
    starts = ~F.col("content").eqNullSafe(F.lag("content").over(by_load))
    numbered = loaded.withColumn("version", F.sum(starts.cast("int")).over(by_load))
    found = (numbered.groupBy("counter_id", "date", "version")
             .agg(F.first("content").alias("content"), F.array_sort(F.collect_list("loaded_at")).alias("loads")))
    valid_from = F.get("loads", F.lit(0))
    by_version = Window.partitionBy("counter_id", "date").orderBy("version")
    return found.select(
        "content.airport_code", "counter_id", "date", "content.departures", "content.arrivals", "content.merged",
        valid_from.alias("valid_from"), F.lead(valid_from).over(by_version).alias("valid_to"), "loads")


def extended(history: DataFrame, delivery: DataFrame) -> DataFrame:
    """The history after a further delivery of raw rows, whose load times may lie
    before those already known: the same as one built from all rows.  Only days
    that the delivery touches are worked out again."""
    new = loads(delivery)
    keys = ["counter_id", "date"]
    touched = new.select(*keys).distinct()
    known = (history.join(touched, keys, "left_semi")
             .select(*keys, F.explode("loads").alias("loaded_at"), F.struct(*CONTENT).alias("content")))
    rank = F.struct("content.departures", "content.arrivals", "content.airport_code", "content.merged")
    both = (known.unionByName(new).groupBy(*keys, "loaded_at").agg(F.max_by("content", rank).alias("content")))
    untouched = history.join(touched, keys, "left_anti").select(*history.columns)
    return untouched.unionByName(versions(both))


def deliver(spark: SparkSession, delivery: DataFrame, out: str) -> DataFrame:
    """Extend the stored history under ``out`` by a delivery and read it back."""
    return replace_table(spark, out, TABLE, extended(read_table(spark, out, TABLE), delivery))


def movement_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every version of each counter's daily counts, from ``valid_from`` until
    before ``valid_to`` (NULL for the current one).

    The history is stored as a table under ``out`` (by default a fixed folder
    under the checkpoint root), which :func:`deliver` extends."""
    stored = replace_table(spark, out or shared_path(spark, "tables"), TABLE, versions(loads(movements(spark, root))))
    return stored.drop("loads")
