"""Hand-computed cases and properties of the generic operators."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from skyledger.functions import dates, numbers, text
from skyledger.operators import clean, profile, relational, reshape


def test_not_equal_and_not_in_keep_missing(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "c string")
    assert sorted(r.c or "" for r in relational.filter_members(df, "c", ["a"], negate=True).collect()) == ["", "b"]
    assert sorted(r.c or "" for r in relational.filter_compare(df, "c", "!=", "a").collect()) == ["", "b"]


def test_left_enrich_matches_missing_keys(spark):
    left = spark.createDataFrame([(1, "x"), (None, "y")], "k int, a string")
    right = spark.createDataFrame([(None, "n"), (1, "one")], "k int, b string")
    got = sorted((r.a, r.b) for r in relational.left_enrich(left, right, "k").collect())
    assert got == [("x", "one"), ("y", "n")]


def test_align_series_day_and_month(spark):
    flights = spark.createDataFrame([("c", dt.date(2020, 1, 31), 10)], "k string, date date, f long")
    cases = spark.createDataFrame([("c", dt.date(2020, 1, 30), 5.0), ("c", dt.date(2020, 1, 31), 7.0)],
                                  "k string, date date, n double")
    day = relational.align_series(flights, cases, "date", by="k").collect()[0]
    month = relational.align_series(flights, cases, "date", by="k", right_grain="month",
                                    value_cols=["n"]).collect()[0]
    assert (day.n, month.n) == (7.0, 12.0)


def test_phone_split_and_dot_removal(spark):
    df = spark.createDataFrame([("+99.12.345.678",)], "p string")
    head, rest = text.split_once("p", ".")
    r = df.select(head.alias("h"), text.remove_literal(rest, ".").alias("r")).collect()[0]
    assert (r.h, r.r) == ("+99", "12345678")


def test_digits_only(spark):
    df = spark.createDataFrame([("100",), ("1.0",), ("-1",), ("",), (None,)], "s string")
    assert [r[0] for r in df.select(text.is_digits("s")).collect()] == [True, False, False, False, None]


def test_recode_with_default(spark):
    df = spark.createDataFrame([("Harbora",), ("Velun",), ("Dorsa",)], "a string")
    got = [r[0] for r in df.select(text.recode("a", {"Harbora": "HRB"}, default="OTH",
                                                keep_others=False)).collect()]
    assert got == ["HRB", "OTH", "OTH"]


def test_round_half_even(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-2.5,)], "v double")
    assert [r[0] for r in df.select(numbers.round_half_even("v")).collect()] == [2.0, 4.0, -2.0]


def test_period_keys(spark):
    df = spark.createDataFrame([(dt.date(2021, 2, 3),)], "d date")
    r = df.select(dates.period_key("d"), dates.period_key("d", "year"), dates.month_end("d"),
                  dates.year_end("d")).collect()[0]
    assert tuple(r) == ("2021-02", 2021, dt.date(2021, 2, 28), dt.date(2021, 12, 31))


def test_global_row_id_is_dense_and_ordered(spark):
    vals = random.Random(7).sample(range(100000), 3000)
    df = spark.createDataFrame([(v,) for v in vals], "v int").repartition(5)
    rows = relational.with_row_id(df, ["v"]).collect()
    assert sorted(r.row_id for r in rows) == list(range(3000))
    assert [r.v for r in sorted(rows, key=lambda r: r.row_id)] == sorted(vals)


def test_top_n_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [("hot" if i % 3 else f"g{i % 7}", rnd.randint(0, 50), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, v int, i int")
    got = {(r.g, r.rank): (r.v, r.i) for r in
           relational.top_n_per_group(df, "g", [F.col("v").desc(), F.col("i")], 4).collect()}
    for g in {r[0] for r in rows}:
        best = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[1], r[2]))[:4]
        assert [got[(g, k + 1)] for k in range(len(best))] == [(r[1], r[2]) for r in best]


def test_pivot_then_melt_round_trip(spark):
    df = spark.createDataFrame([(1, "a", 1.0), (1, "b", None), (2, "a", 3.0)], "i int, k string, v double")
    wide = reshape.pivot_wide(df, "i", "k", "v", ["a", "b"])
    back = reshape.melt(wide, ["i"], ["a", "b"], "k", "v").filter("v IS NOT NULL OR (i = 1 AND k = 'b')")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_resample_labels_period_end(spark):
    df = spark.createDataFrame([("x", dt.date(2020, 1, 5), 1), ("x", dt.date(2020, 1, 20), 2),
                                ("x", dt.date(2020, 3, 1), 4)], "e string, d date, v long")
    got = sorted(tuple(r) for r in reshape.resample(df, "e", "d", ["v"]).collect())
    assert got == [("x", dt.date(2020, 1, 31), 3), ("x", dt.date(2020, 3, 31), 4)]


def test_dedup_is_idempotent_and_undoes_duplicates(spark):
    from skyledger.operators.defects import inject_duplicates
    df = spark.createDataFrame([(i, None if i % 4 else "x") for i in range(50)], "i int, s string")
    dirty = inject_duplicates(df, F.col("i") % 3 == 0)
    once = clean.dedup(dirty)
    assert once.count() == df.count() and clean.dedup(once).count() == once.count()


def test_duplicate_rows_returns_extra_copies(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "a")], "i int, s string")
    assert profile.duplicate_rows(df).count() == 2


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    from skyledger.plans import traffic
    raw = traffic.movements(spark, sf0001)
    a = clean.flag_sigma_outliers(raw, ["departures", "arrivals"], by="counter_id")
    b = clean.flag_sigma_outliers(raw.repartition(13), ["departures", "arrivals"], by="counter_id")
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_match_any_column_ignores_nulls(spark):
    df = spark.createDataFrame([("0.52 Dividend", None), ("1.0", "2.0"), (None, None)], "a string, b string")
    assert relational.match_any_column(df, "Dividend", keep=False).count() == 2


def test_drop_empty_columns(spark):
    df = spark.createDataFrame([("1", "-", None), ("2", "-", None), ("3", "7", None)], "a string, b string, c string")
    narrowed, dropped = clean.drop_empty_columns(df, ["-"], 0.5)
    assert dropped == ["b", "c"] and narrowed.columns == ["a"]


def test_union_by_position_and_append(spark):
    a = spark.createDataFrame([(1, "x")], "p int, q string")
    b = spark.createDataFrame([(2, "y")], "r int, s string")
    both = relational.union_by_position(["id", "name"], a, b)
    more = relational.append_rows(both, [(3, None)])
    assert sorted(map(tuple, more.collect()), key=lambda t: t[0]) == [(1, "x"), (2, "y"), (3, None)]


def test_take_rows_offset(spark):
    df = spark.range(10)
    assert [r.id for r in relational.take_rows(df, ["id"], n=3, offset=2).collect()] == [2, 3, 4]


def test_parse_date_formats(spark):
    df = spark.createDataFrame([("Aug 30, 2021",), ("03.04.2020",), ("2019-02-28",), ("x",), (None,)],
                               "s string")
    got = [r[0] for r in df.select(dates.parse_date(
        "s", ["MMM dd, yyyy", "dd.MM.yyyy", "yyyy-MM-dd"])).collect()]
    assert got == [dt.date(2021, 8, 30), dt.date(2020, 4, 3), dt.date(2019, 2, 28), None, None]


def test_date_format_names(spark):
    df = spark.createDataFrame([(" 05.06.19 ",), ("2021-01-02",), ("31.02.21",)], "s string")
    got = [r[0] for r in df.select(dates.date_format_of("s", ["dd.MM.yy", "yyyy-MM-dd"])).collect()]
    assert got == ["dd.MM.yy", "yyyy-MM-dd", "unparsed"]


def test_to_number_and_whole_numbers(spark):
    df = spark.createDataFrame([("1,234.5",), (" 7 ",), ("-",), ("",), ("NaN",), ("12.0",)], "s string")
    r = df.select(numbers.to_number("s", strip_thousands=True).alias("d"),
                  numbers.to_whole_number("s").alias("w")).collect()
    assert [x.d for x in r] == [1234.5, 7.0, None, None, None, 12.0]
    assert [x.w for x in r] == [None, 7, None, None, None, None]


def test_row_mean_and_total(spark):
    df = spark.createDataFrame([(1.0, None, 3.0), (None, None, None)], "a double, b double, c double")
    r = df.select(numbers.row_mean(["a", "b", "c"]).alias("m"),
                  numbers.row_total(["a", "c"]).alias("t")).collect()
    assert (r[0].m, r[0].t, r[1].m, r[1].t) == (2.0, 4.0, None, None)


def test_unknown_month_name_is_null_when_not_strict(spark):
    df = spark.createDataFrame([("Jan", 2020), ("Dezember", 2020)], "m string, y int")
    got = [r[0] for r in df.select(dates.month_name_to_date("m", "y", strict=False)).collect()]
    assert got == [None, dt.date(2020, 12, 1)]


def test_duplicate_rows_of_a_hot_row(spark):
    hot = [(1, None)] * 3000
    rows = hot + [(2, "a"), (2, "a"), (3, "b")]
    df = spark.createDataFrame(rows, "i int, s string").repartition(9)
    got = sorted(map(tuple, profile.duplicate_rows(df).collect()), key=str)
    assert got == sorted([(1, None)] * 2999 + [(2, "a")], key=str)
