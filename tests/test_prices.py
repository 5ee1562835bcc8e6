import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.plans import prices
from skyledger.plans.sql import statement
from compare import assert_same, duck

ORACLE = ["clean_share_prices", "monthly_close", "share_price_stats",
          "yearly_price_change", "first_quote_rows", "quote_rows_with_nulls",
          "volume_value_counts", "drop_empty_quote_columns", "quote_cast_failures",
          "quarantine_bad_quotes"]


@pytest.mark.parametrize("name", ORACLE)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    assert_same(getattr(prices, name)(spark, root), duck(root), statement(name))


def test_box_stats_against_numpy(spark, sf001):
    got = {r.column_name: r for r in prices.price_box_stats(spark, sf001).collect()}
    con = duck(sf001)
    for c in prices.PRICES:
        vals = np.array([v for (v,) in con.execute(
            f"SELECT try_cast(trim({c}) AS DOUBLE) FROM share_quotes").fetchall()
            if v is not None and not np.isnan(v)])
        r = got[c]
        assert r.n == len(vals)
        srt = np.sort(vals)
        for q, p in ((r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)):
            lo = np.searchsorted(srt, q, "left")
            hi = np.searchsorted(srt, q, "right")
            target = p * len(srt)
            assert lo - 0.01 * len(srt) <= target <= hi + 0.01 * len(srt)
        iqr = r.q3 - r.q1
        lo_f, hi_f = r.q1 - 1.5 * iqr, r.q3 + 1.5 * iqr
        assert r.lower_whisker == srt[srt >= lo_f].min()
        assert r.upper_whisker == srt[srt <= hi_f].max()
        assert r.outliers == int(((srt < lo_f) | (srt > hi_f)).sum())


def test_mask_then_column_mean(spark):
    from skyledger.operators.clean import fill_column_mean, mask_above
    df = spark.createDataFrame([(1, 20.0), (2, 900.0), (3, 40.0)], "i int, v double")
    out = fill_column_mean(mask_above(df, ["v"], 500), ["v"])
    assert sorted(r.v for r in out.collect()) == [20.0, 30.0, 40.0]


def test_row_mean_fill(spark):
    from skyledger.operators.clean import fill_row_mean
    df = spark.createDataFrame([(10.0, None, 8.0, 12.0)], "a double, b double, c double, d double")
    assert fill_row_mean(df, ["a", "b", "c", "d"]).collect()[0].b == 10.0
