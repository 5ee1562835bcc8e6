import pytest

from skyledger.plans import companies, reports, traffic
from skyledger.plans.sql import statement
from skyledger.streaming import movements
from compare import assert_same, duck

REPORTS = ["monthly_flights", "annual_flights", "sheet_vs_daily_coverage", "traffic_recovery",
           "traffic_vs_cases", "price_vs_cases", "co2_per_flight"]


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_reports_match_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    assert_same(getattr(reports, name)(spark, root), duck(root), statement(name))


@pytest.mark.parametrize("name", ["clean_company_profiles", "dirtify_company_profiles"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_companies_match_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    assert_same(getattr(companies, name)(spark, root), duck(root), statement(name))


@pytest.mark.parametrize("name", ["airport_daily_totals", "dirtify_daily_traffic"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_traffic_derived_match_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    assert_same(getattr(traffic, name)(spark, root), duck(root), statement(name))


def test_summary_has_one_row_per_priced_company(spark, sf001):
    out = reports.company_summary(spark, sf001)
    assert out.columns == reports.SUMMARY_COLUMNS
    priced = {r.ticker for r in reports.prices.share_price_stats(spark, sf001).collect()}
    rows = out.collect()
    assert rows and all(r.ticker in priced for r in rows)


def test_refresh_writes_all_tables(spark, sf001, tmp_path):
    counts = {r.table_name: r.rows for r in
              reports.refresh(spark, sf001, str(tmp_path / "out")).collect()}
    assert set(counts) == set(reports.STAGED_TABLES.values()) | {
        "agg_airport_summary", "agg_share_price", "agg_covid", "agg_flights", "esg_ratings",
        "profile_records", "rejected_pages", "company_directory", "sigma_kept", "sigma_removed",
        "typed_quotes", "rejected_quotes", "airport_src", "airport_dirty", "airport_stage"}
    assert counts["sigma_removed"] == traffic.traffic_outlier_report(spark, sf001).count()
    again = {r.table_name: r.rows for r in
             reports.refresh(spark, sf001, str(tmp_path / "out")).collect()}
    assert again == counts


@pytest.mark.parametrize("name", ["dirtify_monthly_traffic", "load_staged_tables"])
def test_layers_match_sql(spark, sf001, name):
    from skyledger.plans import sheets
    fn = {"dirtify_monthly_traffic": sheets.dirtify_monthly_traffic,
          "load_staged_tables": reports.load_staged_tables}[name]
    assert_same(fn(spark, sf001), duck(sf001), statement(name))


def test_wide_forms_round_trip(spark, sf001):
    from skyledger.operators.reshape import melt
    monthly = reports.monthly_flights(spark, sf001)
    ids = sorted(r.company_id for r in monthly.select("company_id").distinct().collect())
    wide = reports.flights_wide(monthly, ids)
    back = (melt(wide, ["month_end"], [f"flights_{i}" for i in ids], "company", "flights")
            .filter("flights IS NOT NULL"))
    assert back.count() == monthly.count()
    close = reports.prices.close_wide(reports.prices.monthly_close(spark, sf001), ["HRBA.XS"])
    assert close.columns == ["month_end", "close_hrba_xs"]


def test_pivot_duplicates_are_an_error(spark):
    from skyledger.operators.reshape import pivot_wide
    df = spark.createDataFrame([(1, "a", 1.0), (1, "a", 2.0)], "i int, k string, v double")
    with pytest.raises(Exception):
        pivot_wide(df, "i", "k", "v", ["a"]).collect()


@pytest.mark.parametrize("name", ["sheet_category_totals", "imputed_share_monthly",
                                  "monthly_price_volatility"])
def test_added_queries_match_sql(spark, sf001, name):
    from skyledger.plans import prices, sheets
    fn = {"sheet_category_totals": sheets.sheet_category_totals,
          "imputed_share_monthly": traffic.imputed_share_monthly,
          "monthly_price_volatility": prices.monthly_price_volatility}[name]
    assert_same(fn(spark, sf001), duck(sf001), statement(name))


def test_traffic_layers_match_sql(spark, sf001, tmp_path):
    got = traffic.traffic_layers(spark, sf001, str(tmp_path / "layers"))
    assert_same(got, duck(sf001), statement("daily_traffic_layers"))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_company_summary_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(reports.company_summary(spark, root), duck(root), statement("company_summary"))


def test_refresh_counts_match_sql(spark, sf001, tmp_path):
    got = reports.refresh(spark, sf001, str(tmp_path / "out"))
    assert_same(got, duck(sf001), statement("refresh_reports"))
