import datetime as dt

import pytest

from skyledger.plans import cases
from skyledger.plans.sql import statement
from compare import assert_same, duck

ORACLE = ["daily_cases", "annual_cases", "cases_per_million", "case_stringency_monthly",
          "case_column_profile", "case_null_counts", "duplicate_case_rows",
          "rollup_locations", "sparse_locations"]


@pytest.mark.parametrize("name", ORACLE)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    assert_same(getattr(cases, name)(spark, root), duck(root), statement(name))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_clean_case_counts_without_same_day_rows(spark, request, which):
    # Rows that share a country and date make forward fills order-dependent,
    # so compare only countries with one row per date.
    root = request.getfixturevalue(which)
    df = cases.clean_case_counts(spark, root)
    multi = df.groupBy("country", "date").count().filter("count > 1").select("country").distinct()
    got = df.join(multi, "country", "left_anti")
    sql = (f"SELECT * FROM ({statement('clean_case_counts')}) c WHERE country NOT IN "
           f"(SELECT country FROM ({statement('clean_case_counts')}) x GROUP BY country, date HAVING count(*) > 1)")
    assert_same(got, duck(root), sql)


def test_forward_fill_by_group(spark):
    from skyledger.operators.clean import forward_fill
    df = spark.createDataFrame([("A", 1, 1.0), ("A", 2, None), ("B", 1, None), ("B", 2, 5.0)],
                               "g string, t int, v double")
    got = sorted((r.g, r.t, r.v) for r in forward_fill(df, ["v"], "t", "g").collect())
    assert [v for *_, v in got] == [1.0, 1.0, None, 5.0]


def test_numeric_text_repair(spark):
    from skyledger.operators.clean import repair_numeric_text
    df = spark.createDataFrame([("x", 1, "100"), ("x", 2, "many"), ("x", 3, "1.0"), ("x", 4, "200")],
                               "g string, t int, p string")
    got = [r.p for r in repair_numeric_text(df, "p", "t", "g").orderBy("t").collect()]
    assert got == [100.0, 100.0, 100.0, 200.0]


def test_sparse_groups_hand_case(spark):
    from skyledger.operators.clean import drop_sparse_groups
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", 1.0), ("b", 2.0), ("b", 3.0)],
                               "g string, v double")
    assert {r.g for r in drop_sparse_groups(df, "g", "v", 3).collect()} == {"b"}
