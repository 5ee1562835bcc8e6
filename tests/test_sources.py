"""File sources and sinks: CSV round trips, manifests and layers."""

import pytest
from pyspark.sql import functions as F

from skyledger.sources import files, store
from skyledger.sources.tables import RAW_SCHEMAS, read_raw
from compare import rows_of_spark


def test_csv_round_trip_with_row_index(spark, odd, tmp_path):
    quotes = read_raw(spark, odd, "share_quotes")
    path = str(tmp_path / "quotes")
    files.write_csv(quotes, path, row_id="row_id", order_by=["ticker", "quote_date", "close"])
    back = files.read_csv(spark, path, "row_id long, " + RAW_SCHEMAS["share_quotes"])
    assert back.count() == quotes.count()
    assert sorted(r.row_id for r in back.select("row_id").collect()) == list(range(quotes.count()))
    assert rows_of_spark(back.drop("row_id")) == rows_of_spark(quotes)


def test_manifest_replaces_tables(spark, tmp_path):
    a = spark.range(5).withColumn("x", F.col("id") * 2)
    b = spark.range(3)
    root = str(tmp_path / "tables")
    first = {r.table_name: r.rows for r in files.load_manifest(spark, {"a": a, "b": b}, root).collect()}
    again = {r.table_name: r.rows for r in
             files.load_manifest(spark, {"a": a.limit(2), "b": b}, root).collect()}
    assert store.read_table(spark, root, "a").count() == 2
    assert first == {"a": 5, "b": 3} and again == {"a": 2, "b": 3}


def test_layers_are_written_and_read_back(spark, tmp_path):
    df = spark.range(10)
    layers = files.write_layers(df, str(tmp_path / "l"), {
        "src": lambda d: d, "dirty": lambda d: d.union(d.limit(2)), "stage": lambda d: d.distinct()})
    assert {k: v.count() for k, v in layers.items()} == {"src": 10, "dirty": 12, "stage": 10}
    assert spark.read.parquet(str(tmp_path / "l" / "stage")).count() == 10


def test_a_stopped_run_leaves_the_old_tables(spark, tmp_path):
    root = str(tmp_path / "tables")
    files.load_manifest(spark, {"a": spark.range(3), "b": spark.range(4)}, root)
    old = store.read_table(spark, root, "a")
    stopped = store.TableSet(spark, root)
    stopped.write("a", spark.range(9))
    assert store.read_table(spark, root, "a").count() == 3
    files.load_manifest(spark, {"a": spark.range(5)}, root)
    # Who reads the old table keeps it; tables that the last run left out stay.
    assert [old.count(), *(store.read_table(spark, root, t).count() for t in "ab")] == [3, 5, 4]
    with pytest.raises(ValueError, match="no table 'c'"):
        store.read_table(spark, root, "c")


def test_only_text_with_a_backslash_is_searched_for_escapes(spark, tmp_path):
    # Made up for this test.
    rows = [("\\N",), ("\\\\N",), ("\\x",), ("plain",), ("",), (None,)]
    path = files.write_csv(spark.createDataFrame(rows, "t string"), str(tmp_path / "t"))
    back = files.read_csv(spark, path, "t string")
    assert sorted(map(str, back.collect())) == sorted(f"Row(t={t!r})" for t, in rows)
    assert "StartsWith" in back._jdf.queryExecution().executedPlan().toString()
