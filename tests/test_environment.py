import pytest

from skyledger.plans import environment
from skyledger.plans.sql import statement
from compare import assert_same, duck

ORACLE = ["environment_indicators", "attach_kpi_units", "env_indicators_long",
          "emissions_summary", "co2_by_scope"]


@pytest.mark.parametrize("name", ORACLE)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    assert_same(getattr(environment, name)(spark, root), duck(root), statement(name))


def test_group_sum_of_nulls_is_zero(spark):
    from skyledger.operators.reshape import group_sum
    df = spark.createDataFrame([("a", None), ("a", None), ("b", 2.0)], "k string, v double")
    assert {r.k: r.v for r in group_sum(df, "k", ["v"]).collect()} == {"a": 0.0, "b": 2.0}


def test_positions_past_the_list_are_null(spark):
    from skyledger.operators.grid import attach_by_position
    df = spark.createDataFrame([(1, i) for i in range(4)], "s int, r int")
    got = [r.u for r in attach_by_position(df, "s", "r", "u", ["x", "y"]).orderBy("r").collect()]
    assert got == ["x", "y", None, None]
