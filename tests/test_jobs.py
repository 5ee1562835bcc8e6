"""Jobs that write tables: layers, the CSV round trip, the quote split."""

from pyspark.sql import functions as F

from skyledger.plans import companies, jobs, prices, traffic
from skyledger.sources.store import TableSet
from compare import rows_of_spark


def written(job, spark, root, folder):
    tables = TableSet(spark, str(folder))
    job(tables, root)
    return {r.table_name: r.rows for r in tables.commit().collect()}


def test_profile_csv_round_trip_is_exact(spark, odd, tmp_path):
    clean = companies.clean_company_profiles(spark, odd)
    back = companies.profile_roundtrip(clean, str(tmp_path / "profiles"))
    assert back.schema.simpleString() == clean.schema.simpleString()
    assert rows_of_spark(back) == rows_of_spark(clean)


def test_quote_split_keeps_every_row_once(spark, odd):
    raw = prices.quotes(spark, odd)
    t, b = prices.split_quotes(raw)
    assert t.count() + b.count() == raw.count()
    assert b.count() == prices.quarantine_bad_quotes(spark, odd).count()
    assert t.filter(F.col("date").isNull()).count() == 0


def test_traffic_layers(spark, sf0001, tmp_path):
    counts = {r.layer: r.rows for r in
              traffic.traffic_layers(spark, sf0001, str(tmp_path / "layers")).collect()}
    src = traffic.clean_daily_traffic(spark, sf0001)
    assert counts["src"] == src.count()
    assert counts["dirty"] == traffic.dirtify_series(src).count()
    stage = spark.read.parquet(str(tmp_path / "layers" / "stage"))
    assert counts["stage"] == stage.count()
    assert stage.groupBy("counter_id", "date").count().filter("count > 1").count() == 0
    # restaging removes the injected spikes: no departures above the source maximum
    top = src.agg(F.max("departures")).first()[0]
    assert stage.agg(F.max("departures")).first()[0] <= top


def test_company_layers(spark, odd, tmp_path):
    counts = written(jobs.write_company_layers, spark, odd, tmp_path)
    src = companies.clean_company_profiles(spark, odd)
    assert counts["airport_dirty"] == counts["airport_src"] + src.agg(F.min("company_id")).join(
        src, src["company_id"] == F.col("min(company_id)")).count()
    assert counts["airport_stage"] == src.dropDuplicates().count()


def test_profile_records_split(spark, sf001, tmp_path):
    counts = written(jobs.write_profile_records, spark, sf001, tmp_path)
    recs = companies.extract_profile_records(spark, sf001)
    assert counts["profile_records"] + counts["rejected_pages"] == recs.count()
