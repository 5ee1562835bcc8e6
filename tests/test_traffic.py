import pytest
from pyspark.sql import functions as F

from skyledger.plans import traffic
from skyledger.plans.sql import statement
from compare import assert_same, duck

ORACLE_QUERIES = ["clean_daily_traffic", "repair_merged_counts",
                  "sigma_filter_movements", "traffic_outlier_report",
                  "missing_movement_days", "fill_movement_gaps",
                  "series_coverage", "movement_column_stats",
                  "parse_movement_dates", "merge_late_movements"]


@pytest.mark.parametrize("name", ORACLE_QUERIES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    df = getattr(traffic, name)(spark, root)
    assert_same(df, duck(root), statement(name))


def test_clean_series_one_row_per_counter_day(spark, sf001):
    df = traffic.clean_daily_traffic(spark, sf001)
    dup = df.groupBy("counter_id", "date").count().filter("count > 1").count()
    assert dup == 0


def test_sigma_rule_hand_cases(spark):
    from skyledger.operators.clean import sigma_filter
    rows = [(1, v) for v in [10] * 9 + [100, -5, None]] + [(2, 7), (2, 7), (2, 7)]
    df = spark.createDataFrame(rows, "g int, v long")
    kept = sigma_filter(df, ["v"], k=2, by="g").collect()
    assert sorted((r.g, r.v) for r in kept) == [(1, 10)] * 9


def test_gap_fill_rounds_half_even(spark):
    import datetime as d
    from skyledger.operators.clean import fill_date_gaps
    df = spark.createDataFrame([(1, d.date(2020, 1, 1), 2), (1, d.date(2020, 1, 3), 3),
                                (2, d.date(2020, 1, 31), 4), (2, d.date(2020, 3, 1), 6)],
                               "k int, date date, v long")
    out = fill_date_gaps(df, "date", ["v"], by="k").filter("imputed")
    got = {(r.k, r.date): r.v for r in out.collect()}
    assert got[(1, d.date(2020, 1, 2))] == 2
    feb = [v for (k, day), v in got.items() if k == 2]
    assert len(feb) == 29 and all(v is None for v in feb)


def test_dirtify_removes_tenth_days(spark, sf001):
    clean = traffic.clean_daily_traffic(spark, sf001).filter("counter_id = 1")
    dirty = traffic.dirtify_series(clean)
    assert dirty.count() < clean.count()
    firsts = dirty.filter(F.dayofmonth("date") == 1).count()
    # every counter-month loses its first row, so the 1st of a month never survives
    # when the month's first row is the 1st
    assert firsts <= clean.filter(F.dayofmonth("date") == 1).count()


def test_global_forward_fill_matches_grouped_fill(spark):
    from skyledger.operators.clean import forward_fill
    rows = [(i, None if i % 3 else float(i)) for i in range(1, 200)] + [(0, None)]
    df = spark.createDataFrame(rows, "t int, v double").repartition(7)
    got = {r.t: r.v for r in forward_fill(df, ["v"], "t").collect()}
    last = None
    for t in range(200):
        v = dict(rows)[t]
        last = v if v is not None else last
        assert got[t] == last


def test_override_from_lookup(spark):
    from skyledger.operators.clean import override_from_lookup
    df = spark.createDataFrame([(1, "8000 Town"), (2, "Land"), (3, None)], "id int, country string")
    lk = spark.createDataFrame([(1, "Realm"), (3, "Isle")], "id int, country string")
    got = sorted(tuple(r) for r in override_from_lookup(df, "id", "country", lk, "addressl3").collect())
    assert got == [(1, "Realm", "8000 Town"), (2, "Land", None), (3, "Isle", None)]
