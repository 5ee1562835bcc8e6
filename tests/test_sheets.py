import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyledger.functions.dates import month_name_to_date
from skyledger.plans import sheets
from skyledger.plans.sql import statement
from compare import assert_same, duck


@pytest.mark.parametrize("name", ["slice_sheet_regions", "label_sheet_blocks",
                                  "monthly_traffic_from_sheets"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    assert_same(getattr(sheets, name)(spark, root), duck(root), statement(name))


def test_month_name(spark):
    df = spark.createDataFrame([("Jänner", 2020), ("März", 2021)], "m string, y int")
    got = [r[0] for r in df.select(month_name_to_date("m", "y")).collect()]
    assert got == [dt.date(2020, 1, 1), dt.date(2021, 3, 1)]


def test_unknown_month_name_is_an_error(spark):
    df = spark.createDataFrame([("Jan", 2020)], "m string, y int")
    with pytest.raises(Exception):
        df.select(month_name_to_date("m", "y")).collect()


def test_dirtify_monthly_positions(spark):
    rows = [("c", "a", "k", dt.date(2020, m, 1), a) for m, a in
            zip(range(1, 13), [0, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15])]
    facts = spark.createDataFrame(rows, "company_name string, airport string, "
                                  "category string, month date, amount bigint")
    out = sheets.dirtify_facts(facts, spike_every=4, spike=5, blank_every=6).collect()
    by_month = sorted((r.month.month, r.amount) for r in out)
    # g=0 (January, zero) is copied, scaled and then blanked; g=4 scaled; g=6 blanked
    assert by_month[0] == (1, None) and by_month[1] == (1, None)
    assert dict(by_month[1:])[5] == 40
    assert dict(by_month[1:])[7] is None
    assert len(out) == 13
