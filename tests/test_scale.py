"""Results must not depend on how a large table is cut into partitions."""

import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyledger.llm.rows import in_small_batches
from skyledger.operators import clean, relational
from skyledger.plans import traffic

ROWS = 2_000_000


def test_positions_are_dense_on_a_large_union(spark):
    half = spark.range(ROWS // 2).withColumn("v", F.xxhash64("id") % 1000)
    df = half.union(half.withColumn("id", F.col("id") + ROWS // 2))
    got = relational.with_row_id(df, ["v"]).agg(
        F.count_distinct("row_id"), F.min("row_id"), F.max("row_id")).first()
    assert tuple(got) == (ROWS, 0, ROWS - 1)


def test_global_fill_on_a_large_table(spark):
    df = spark.range(ROWS).select("id", F.when(F.col("id") % 1000 == 7, F.col("id")).alias("v"),
                                  F.lit("kept").alias("other"))
    want = F.when(F.col("id") >= 7, F.col("id") - F.pmod(F.col("id") - 7, F.lit(1000)))
    filled = clean.forward_fill(df, ["v"], "id")
    assert filled.filter(~F.col("v").eqNullSafe(want)).count() == 0


def test_python_gets_long_texts_in_small_batches(spark):
    @F.pandas_udf("long")
    def size_of_batch(texts: pd.Series) -> pd.Series:
        return pd.Series([texts.str.len().sum()] * len(texts))

    df = in_small_batches(spark.range(0, 60, 1, 1).select(F.repeat(F.lit("x"), 100_000).alias("text")))
    assert df.select(F.max(size_of_batch("text"))).first()[0] < 2_000_000


@pytest.mark.parametrize("query", [
    traffic.missing_movement_days, traffic.series_coverage,
    traffic.dirtify_daily_traffic, traffic.traffic_outlier_report,
])
def test_larger_tables_get_more_tasks(spark, sf0001, monkeypatch, query):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 100)
    text = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert int(re.search(r"hashpartitioning\(counter_id#\d+L?, (\d+)\)", text)[1]) > 50


def test_dirty_series_are_moved_once_to_be_cleaned(spark):
    dirty = spark.range(10).selectExpr("id counter_id", "current_date() date", "id departures", "id arrivals")
    airports = spark.range(10).selectExpr("id counter_id", "'A' airport_code")
    text = traffic.restage_series(dirty, airports)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(counter_id#\d+L?, date", text)
