"""Comparisons, slumps, forecasts, histories and repaired months on small tables
made up for the tests, with expected rows worked out by hand or by brute force."""

import datetime as dt
import itertools
import random
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from skyledger.plans import comparison, history, prices, sheets, traffic, trends
from skyledger.sources.store import replace_table


def day(n, month=1, year=2020):
    return dt.date(year, month, n)


def test_dividends_buy_shares(spark):
    closes = spark.createDataFrame([
        ("A", day(1), 10.0), ("A", day(3), 20.0), ("A", day(3), 30.0), ("A", day(5, 2), 50.0), ("A", None, 1.0),
        ("A", day(6, 2), 0.0), ("B", day(2), 4.0), ("B", day(9, 2), 6.0)], "ticker string, date date, close double")
    quotes = spark.createDataFrame([
        ("A", "Jan 01, 2020", "9 Dividend"),    # on the day of purchase: not ours
        ("A", "Jan 02, 2020", "5 Dividend"), ("A", "Jan 02, 2020", "5 Dividend"),  # paid on January 3, once
        ("A", "Feb 05, 2020", "25  Dividend "), ("A", "Feb 07, 2020", "5 Dividend"), ("A", "??", "5 Dividend"),
        ("A", "Jan 03, 2020", "12.0"), ("A", "Jan 03, 2020", "-1 Dividend")], "ticker string, quote_date string, open string")
    got = {(r.ticker, r.month_end.month): (r.close, r.dividends, pytest.approx(r.value))
           for r in prices.reinvested(closes, quotes).collect()}
    assert got == {("A", 1): (25.0, 5.0, 100 * 1.2 * 2.5), ("A", 2): (50.0, 25.0, 100 * 1.2 * 1.5 * 5),
                   ("B", 1): (4.0, 0.0, 100.0), ("B", 2): (6.0, 0.0, 150.0)}


def test_repaired_months(spark):
    def series(name, amounts):
        return [(name, None, "c", dt.date(2020 + m // 12, m % 12 + 1, 1), a) for m, a in amounts]

    rows = series("X", [(0, 0), (1, 10), (1, 12), (2, 0), (3, 13), (6, 10), (7, 0)])
    rows += series("Y", [(m, 100) for m in range(10)] + [(10, 900), (11, 101)]) + series("Z", [(4, 7)])
    df = spark.createDataFrame(rows, "company_name string, airport string, category string, month date, amount long")
    got = defaultdict(dict)
    for r in sheets.repair_months(df).collect():
        got[r.company_name][r.month.month - 1] = (r.amount, r.reported, r.imputed)
    assert got["X"] == {1: (10, 10, False), 2: (12, 0, True), 3: (13, 13, False), 4: (12, None, True),
                        5: (12, None, True), 6: (10, 10, False)}
    assert got["Y"][10] == (100, 900, True) and len(got["Y"]) == 12 and got["Z"] == {4: (7, 7, False)}


def test_lowest_run_equals_brute_force():
    draw = random.Random(1)
    for _ in range(300):
        values = [draw.randint(1, 4) for _ in range(draw.randint(1, 9))]
        n, best = len(values), None
        for i, j in itertools.combinations(range(n + 1), 2):
            run, rest = values[i:j], values[:i] + values[j:]
            if rest and sum(run) * len(rest) < sum(rest) * len(run):
                spread = sum((v - Fraction(sum(g), len(g))) ** 2 for g in (run, rest) for v in g)
                best = min(best or (spread, i, j - 1), (spread, i, j - 1))
        assert trends.lowest_run(values) == (best and best[1:])


def test_slumps(spark):
    flights = [10, 12, 3, 1, 2, 11, None, 13]
    rows = [("A", day(k + 1), f) for k, f in enumerate(flights)] + [("B", day(k), 5) for k in range(1, 5)]
    got = trends.slumps(spark.createDataFrame(rows, "airport_code string, date date, flights long")).collect()
    assert [tuple(r) for r in got] == [("A", day(3), day(5), 3, 2.0, 11.5, 2 / 11.5 - 1, True)]


def test_forecast_passes_over_odd_days(spark):
    rows = [("A", dt.date(2020, 3, 1) - dt.timedelta(k), 1000 if k == 3 else 100 if k % 7 else 40) for k in range(1, 50)]
    rows += [("OLD", day(1), 5), ("NEW", dt.date(2020, 2, 28), 7), ("NEW", dt.date(2020, 3, 1), 99)]
    known = spark.createDataFrame(rows, "airport_code string, date date, flights long")
    got = {(r.airport_code, r.date): r.expected_flights for r in trends.expected_flights(known, "2020-03-01", 14).collect()}
    assert len(got) == 28 and {v for (a, _), v in got.items() if a == "NEW"} == {7.0}
    assert {d.day: v for (a, d), v in got.items() if a == "A"} == {n: 40.0 if n in (1, 8) else 100.0 for n in range(1, 15)}


def test_forecast_beats_the_latest_week(spark, sf001):
    got = trends.forecast_daily_flights(spark, sf001).collect()
    totals = {(r.airport_code, r.date): r.flights for r in traffic.airport_daily_totals(spark, sf001).collect()}
    ours = plain = 0
    for r in got:
        assert r.expected_flights >= 0 and r.flights == totals.get((r.airport_code, r.date))
        # The week before the start stands in for the latest known one.
        last = totals.get((r.airport_code, dt.date(2021, 11, 24) + dt.timedelta((r.date - dt.date(2021, 12, 1)).days % 7)))
        if r.flights is not None and last is not None:
            ours, plain = ours + abs(r.flights - r.expected_flights), plain + abs(r.flights - last)
    assert 0 < ours < plain


FEED = ("airport_code string, counter_id bigint, report_date string, departures bigint, "
        "arrivals bigint, merged string, page_no int, line_no int, loaded_at timestamp_ntz")


def test_history_grows_like_a_rebuild(spark, tmp_path):
    draw = random.Random(2)
    rows = [("AAA", draw.randint(1, 3), draw.choice(["01.03.21", "2021-03-02", "?"]), draw.choice([1, 2, None]), 5,
             draw.choice([None, None, "1 2"]), 0, 0, dt.datetime(2021, 3, 2, draw.randint(0, 9))) for _ in range(120)]
    raw = spark.createDataFrame(rows, FEED)
    whole = history.versions(history.loads(raw))
    out = str(tmp_path)
    replace_table(spark, out, history.TABLE, history.versions(history.loads(spark.createDataFrame(rows[:40], FEED))))
    for part in (rows[40:90], rows[90:], rows[:5]):
        grown = history.deliver(spark, spark.createDataFrame(part, FEED), out)
    assert sorted(grown.collect(), key=repr) == sorted(whole.collect(), key=repr)
    # At any time, one version of each day is current: the latest row loaded by then.
    for hour in range(10):
        now = dt.datetime(2021, 3, 2, hour)
        current = traffic.current_movements(raw.filter(F.col("loaded_at") <= now), ["counter_id", "date", "departures"])
        at = whole.filter((F.col("valid_from") <= now) & (F.col("valid_to").isNull() | (F.col("valid_to") > now)))
        assert sorted(at.select("counter_id", "date", "departures").collect(), key=repr) == sorted(current.collect(), key=repr)


def test_scorecard_ranks(spark):
    values = [(k, "m", v) for k, v in enumerate([3.0, 1.0, 1.0, 8.0])] + [(9, "n", 2.0)]
    got = comparison.ranked(spark.createDataFrame(values, "company_id long, measure string, value double")).collect()
    assert {r.company_id: (r["rank"], r.median, r.companies) for r in got} == {
        1: (1, 2.0, 4), 2: (1, 2.0, 4), 0: (3, 2.0, 4), 3: (4, 2.0, 4), 9: (1, 2.0, 1)}
    monthly = spark.createDataFrame([(1, day(31), 30), (1, day(31, year=2019), 20), (1, day(29, 2), 9), (2, day(31), 4)],
                                    "company_id long, month_end date, flights long")
    assert [tuple(r) for r in comparison.yearly_change(monthly, "flights").collect()] == [(1, 0.5)]


def test_estimated_emissions(spark):
    emissions = spark.createDataFrame([(1, "1", 10.0, None), (1, "1", 4.0, 2.0), (1, "2", None, None), (2, "1", None, 6.0)],
                                      "company_id long, scope string, v2019 double, v2020 double")
    monthly = spark.createDataFrame([(1, day(31, year=2019), 10), (1, day(31), 5), (1, day(31, 3), 7), (1, day(31, year=2021), 3)],
                                    "company_id long, month_end date, flights long")
    got = {(r.company_id, r.scope, r.year): (r.traffic, pytest.approx(r.co2), pytest.approx(r.estimated_co2))
           for r in comparison.co2_inventory(emissions, monthly).collect()}
    assert got == {(1, 1, 2019): (10.0, 14.0, 0.0), (1, 1, 2020): (6.0, 8.0, 6.0), (1, 1, 2021): (3.0, 4.0, 4.0),
                   (2, 1, 2020): (None, 6.0, 0.0)}
