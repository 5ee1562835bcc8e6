"""Company-level tables on small inputs, with expected rows worked out by hand."""

import datetime as dt

import pytest

from skyledger.plans import panel, reports, traffic
from skyledger.sources.store import TableSet, read_table

JAN, FEB, MAR = dt.date(2020, 1, 31), dt.date(2020, 2, 29), dt.date(2020, 3, 31)


def test_panel_has_a_row_where_any_report_has_one(spark):
    sites = spark.createDataFrame([("A", 1, "Y"), ("B", 1, "X"), ("C", 2, "Z"), ("D", None, "X")],
                                  "airport_code string, company_id long, country string")
    profiles = spark.createDataFrame([(1, "t2"), (1, "t1")], "company_id long, ticker string")
    monthly = spark.createDataFrame([(1, JAN, 10), (2, FEB, 5), (None, JAN, 3)],
                                    "company_id long, month_end date, flights long")
    closes = spark.createDataFrame([("t1", FEB, 2.5), ("t2", MAR, 9.0)], "ticker string, month_end date, close double")
    monthly_cases = spark.createDataFrame(
        [("X", JAN, 7.0, 1.0), ("Y", MAR, 1.0, 1.0), ("X", dt.date(2018, 12, 31), 1.0, 1.0)],
        "country string, month_end date, new_cases double, mean_stringency double")
    got = panel.panel(sites, profiles, monthly, closes, monthly_cases).collect()
    assert {tuple(r) for r in got} == {
        (1, "X", "t1", JAN, 10, None, 7.0, 1.0), (1, "X", "t1", FEB, None, 2.5, None, None),
        (2, "Z", None, FEB, 5, None, None, None)}


def test_correlation_by_lag(spark):
    rows = [(1, JAN, 30, 1.0, 1.0), (1, FEB, 20, 1.0, 2.0), (1, MAR, 10, 1.0, 4.0)]
    df = spark.createDataFrame(rows, "company_id long, month_end date, flights long, close double, new_cases double")
    got = {(r.measure, r.lag): (r.pairs, r.correlation) for r in panel.impact_by_lag(df).collect()}
    assert set(got) == {(m, lag) for m in ("flights", "close") for lag in (0, 1, 2)}
    assert got["flights", 1] == (2, pytest.approx(-1)) and got["flights", 2] == (1, None)
    assert got["flights", 0] == (3, pytest.approx(-0.98198, abs=1e-5)) and got["close", 0] == (3, None)


def test_repair_accuracy(spark):
    kind = "counter_id long, date date, departures long, arrivals long, flights long"
    src = spark.createDataFrame([(1, JAN, 1, 2, 3), (1, FEB, 4, None, None), (1, MAR, 5, 5, 10)], kind)
    dirty = spark.createDataFrame([(1, FEB, 4, None, None), (1, MAR, 50, 5, None)], kind)
    stage = spark.createDataFrame([(1, JAN, 2, 2, 4), (1, FEB, 4, None, None)], kind)
    got = {tuple(r) for r in traffic.repair_accuracy(src, dirty, stage).collect()}
    assert got == {(1, "removed", 1, 1, 0, 1.0), (1, "none", 1, 1, 1, None), (1, "changed", 1, 0, 0, None)}


def test_revisions_of_months_before_the_report_date(spark):
    old, new = dt.datetime(2020, 4, 1), dt.datetime(2020, 5, 1)
    day = lambda n, count, at, airport="A": (airport, 1 if airport == "A" else 2, f"2020-03-{n:02}", count, count, None, at)
    rows = [day(1, 5, old), day(2, 6, old), day(3, 5, old), day(2, 7, new), day(1, 1, new, "B"), day(2, 2, new, "B"),
            ("A", 3, "2020-04-29", 9, 9, None, old), ("A", 3, "2020-04-30", 8, 8, None, old)]
    raw = spark.createDataFrame(rows, "airport_code string, counter_id long, report_date string, departures long, "
                                      "arrivals long, merged string, loaded_at timestamp_ntz")
    got = {tuple(r) for r in traffic.flight_revisions(raw, "2020-04-15 00:00:00").collect()}
    assert got == {("A", MAR, 32, 34, 2), ("B", MAR, None, 6, None)}


def test_files_load_unchanged_into_typed_tables(spark, tmp_path):
    text = ['  a ", b\nü ', "", None, None, "x"]
    df = spark.createDataFrame([(t, t, t, dt.date(2020, 1, 1), 3) for t in text],
                               reports.STAGED_SCHEMAS["monthly_traffic_from_sheets"])
    for _ in range(2):
        got = reports.load_files(TableSet(spark, str(tmp_path)), {"monthly_traffic_from_sheets": df}).collect()
        assert [tuple(r)[1:] for r in got] == [
            ("company_name", "string", 5, 2, 12), ("airport", "string", 5, 2, 12), ("category", "string", 5, 2, 12),
            ("month", "date", 5, 0, None), ("amount", "bigint", 5, 0, None)]
    table = read_table(spark, str(tmp_path), "monthly_traffic_from_sheets")
    assert sorted(r.airport or "" for r in table.collect()) == sorted(t or "" for t in text)


def test_keys_find_their_company(spark, sf0001):
    got = panel.company_key_map(spark, sf0001)
    rows = {r["source"]: r["n"] for r in got.groupBy("source").agg({"rows": "sum"}).toDF("source", "n").collect()}
    assert rows["daily_movements"] == traffic.movements(spark, sf0001).count()
    assert got.count() == got.select("source", "key").distinct().count()
    assert got.filter("company_id IS NOT NULL").select("source").distinct().count() == 5
