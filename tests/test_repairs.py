"""Small inputs with odd values, and the rows they should give."""

import datetime as dt

import pytest

from skyledger.operators import clean, profile
from skyledger.operators.extract import page_table_rows
from skyledger.plans import prices
from skyledger.sources import files
from skyledger.streaming import movements


def test_numeric_signs_that_are_no_number_become_null(spark):
    df = spark.createDataFrame([("a", 1, "12"), ("a", 2, "\u00bd"), ("a", 3, "x")], "g string, t int, v string")
    got = clean.repair_numeric_text(df, "v", "t", "g")
    assert [r.v for r in got.sort("t").collect()] == [12.0, 12.0, 12.0]


def test_price_column_without_values_has_a_row(spark):
    df = spark.createDataFrame([(1.0, None), (3.0, None)], "close double, adj double")
    got = {r.column_name: (r.n, r["median"]) for r in profile.box_stats(df, ["close", "adj"]).collect()}
    assert got["close"][0] == 2 and got["adj"] == (0, None)


def test_cells_and_rows_without_end_tags():
    html = "<table class=t><tr><td>a<td>b<tr><td>c<td>d</table>"
    assert page_table_rows(html, "t") == [["a", "b"], ["c", "d"]]
    nested = "<table class=t><tr><td>a<table><tr><td>x</table><td>b</table>"
    assert page_table_rows(nested, "t") == [["ax", "b"]]


def test_csv_gives_back_what_was_written(spark, tmp_path):
    texts = ["  padded  ", "", None, 'a "quoted" text', "two\nlines", "a,b", "back\\slash", "\\N", "\\\\N", "\\", "plain"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, v string")
    path = files.write_csv(df, str(tmp_path / "out"))
    got = files.read_csv(spark, path, "id int, v string")
    assert [r.v for r in got.sort("id").collect()] == texts


def test_drawdown(spark):
    day = lambda n: dt.date(2020, 1, n)
    rows = [("A", day(1), 10.0), ("A", day(2), 20.0), ("A", day(2), 15.0), ("A", day(3), 5.0),
            ("A", day(4), 19.0), ("A", day(5), 21.0), ("B", day(1), 1.0), ("B", day(2), 2.0),
            ("C", day(1), 0.0)]
    df = spark.createDataFrame(rows, "ticker string, date date, close double")
    got = {r.ticker: tuple(r)[1:] for r in prices.drawdowns(df).collect()}
    assert got == {"A": (-0.75, day(2), 20.0, day(3), 5.0, day(5)), "B": (0.0, None, None, None, None, None)}


# Movements made up for the test: two loads of one counter in one month.
FEED = ("airport_code string, counter_id bigint, report_date string, departures bigint, "
        "arrivals bigint, merged string, page_no int, line_no int, loaded_at timestamp_ntz")


def load(spark, day, departures):
    row = ("AAA", 1, f"{day:02}.03.21", departures, 1, None, 0, 0, dt.datetime(2021, 4, day))
    return spark.createDataFrame([row], FEED)


def totals(spark, out):
    return {r.date.day: r.departures for r in movements.read_totals(spark, out).collect()}


def test_feed_stopped_between_its_writes(spark, tmp_path, monkeypatch):
    out = str(tmp_path)
    movements.merge_batch(load(spark, 1, 5), 0, out)
    write, done = movements._write, []

    def stop_after_first(df, path, *by):
        if done:
            raise RuntimeError("stopped")
        done.append(path)
        write(df, path, *by)

    monkeypatch.setattr(movements, "_write", stop_after_first)
    with pytest.raises(RuntimeError):
        movements.merge_batch(load(spark, 2, 7), 1, out)
    assert totals(spark, out) == {1: 5}
    monkeypatch.setattr(movements, "_write", write)
    movements.merge_batch(load(spark, 2, 7), 1, out)
    assert totals(spark, out) == {1: 5, 2: 7}


def test_feed_fails_when_its_tables_cannot_be_read(spark, tmp_path):
    with pytest.raises(Exception, match="rows"):
        movements.merge_batch(load(spark, 2, 7), 3, str(tmp_path / "absent"))
