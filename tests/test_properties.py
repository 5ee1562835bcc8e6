"""Property tests of the series operators against plain Python models."""

import datetime as dt
import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skyledger.operators import clean

BASE = dt.date(2020, 1, 1)

series = st.lists(
    st.tuples(st.integers(0, 2), st.integers(0, 90), st.one_of(st.none(), st.integers(-5, 60))),
    min_size=1, max_size=60)

SLOW = settings(max_examples=15, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


def one_per_day(rows):
    seen = {}
    for k, d, v in rows:
        seen.setdefault((k, d), v)
    return [(k, d, v) for (k, d), v in seen.items()]


@SLOW
@given(series)
def test_series_gap_fill_equals_generic_fill(spark, rows):
    rows = [(k, BASE + dt.timedelta(days=d), v) for k, d, v in one_per_day(rows)]
    df = spark.createDataFrame(rows, "k int, date date, v long")
    a = clean.fill_series_gaps(df, "date", ["v"], by="k")
    b = clean.fill_date_gaps(df, "date", ["v"], by="k")
    assert sorted(map(tuple, a.select("k", "date", "v", "imputed").collect()), key=str) == \
        sorted(map(tuple, b.select("k", "date", "v", "imputed").collect()), key=str)
    # one row per key and day, no day missing inside the span
    got = a.collect()
    for k in {r.k for r in got}:
        days = sorted(r.date for r in got if r.k == k)
        assert len(days) == len(set(days)) == (days[-1] - days[0]).days + 1


@SLOW
@given(series)
def test_sigma_filter_window_and_join_agree_with_model(spark, rows):
    rows = [(k, d, v) for k, d, v in rows]
    df = spark.createDataFrame(rows, "k int, d int, v long")
    by_window = sorted(map(tuple, clean.sigma_filter_series(df, ["v"], by="k").collect()))
    by_join = sorted(map(tuple, clean.sigma_filter(df, ["v"], by="k").collect()))
    model = []
    for k in {r[0] for r in rows}:
        vals = [r for r in rows if r[0] == k and r[2] is not None and r[2] > 0]
        if len(vals) < 2:
            continue
        bound = statistics.mean(v for *_, v in vals) + 2 * statistics.stdev(v for *_, v in vals)
        model += [r for r in vals if r[2] < bound]
    assert by_window == by_join == sorted(model)


@SLOW
@given(st.lists(st.one_of(st.none(), st.integers(0, 9)), min_size=1, max_size=40))
def test_forward_fill_is_idempotent_and_matches_model(spark, values):
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "t int, v int")
    once = clean.forward_fill(df, ["v"], "t")
    twice = clean.forward_fill(once, ["v"], "t")
    model, last = [], None
    for _, v in rows:
        last = v if v is not None else last
        model.append(last)
    assert [r.v for r in once.orderBy("t").collect()] == model
    assert [r.v for r in twice.orderBy("t").collect()] == model


@SLOW
@given(series)
def test_outlier_reasons_window_and_join_agree(spark, rows):
    df = spark.createDataFrame([(k, d, v, (v or 0) % 7) for k, d, v in rows],
                               "k int, d int, v long, w long")
    a = clean.flag_sigma_outliers_series(df, ["v", "w"], by="k")
    b = clean.flag_sigma_outliers(df, ["v", "w"], by="k")
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
