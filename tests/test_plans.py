"""Checks on physical plans: where Python runs, which windows are global,
and how often the big movement table is shuffled."""

import re

import pytest

from skyledger.plans import cases, companies, environment, esg, prices, reports, sheets, traffic

QUERIES = {
    "clean_daily_traffic": traffic.clean_daily_traffic,
    "airport_daily_totals": traffic.airport_daily_totals,
    "traffic_outlier_report": traffic.traffic_outlier_report,
    "series_coverage": traffic.series_coverage,
    "missing_movement_days": traffic.missing_movement_days,
    "merge_late_movements": traffic.merge_late_movements,
    "monthly_traffic_from_sheets": sheets.monthly_traffic_from_sheets,
    "clean_share_prices": prices.clean_share_prices,
    "first_quote_rows": prices.first_quote_rows,
    "price_box_stats": prices.price_box_stats,
    "clean_case_counts": cases.clean_case_counts,
    "clean_company_profiles": companies.clean_company_profiles,
    "emissions_summary": environment.emissions_summary,
    "monthly_flights": reports.monthly_flights,
    "company_summary": reports.company_summary,
    "company_directory": companies.company_directory,
    "esg_ratings": esg.esg_ratings,
}
PAGE_QUERIES = {"company_summary", "company_directory", "esg_ratings"}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_python_only_for_pages(spark, sf0001, name):
    text = plan_text(QUERIES[name](spark, sf0001))
    uses_python = bool(re.search(r"MapInPandas|ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas", text))
    assert uses_python == (name in PAGE_QUERIES)


@pytest.mark.parametrize("name", sorted(set(QUERIES) - {"first_quote_rows"}))
def test_no_unpartitioned_window_over_rows(spark, sf0001, name):
    # A window with an empty partition list runs in one task.  The only
    # allowed ones run over one row per range partition (global positions).
    text = plan_text(QUERIES[name](spark, sf0001))
    for line in text.splitlines():
        if re.search(r"\bWindow \[", line) and re.search(r"\], \[\], \[", line):
            assert "_range_bucket" in line, line


@pytest.mark.parametrize("query, parsed", [
    (companies.search_symbols, 1), (companies.company_directory, 2), (esg.esg_ratings, 1)])
def test_each_kind_of_page_is_parsed_once(spark, sf0001, query, parsed):
    text = plan_text(query(spark, sf0001))
    assert len(re.findall(r"MapInPandas", text)) == parsed


@pytest.mark.parametrize("query, table", [
    (sheets.monthly_traffic_from_sheets, "traffic_sheets"), (reports.traffic_recovery, "daily_movements")])
def test_fact_tables_are_scanned_once(spark, sf0001, query, table):
    text = plan_text(query(spark, sf0001))
    assert len(re.findall(rf"FileScan parquet .*{table}", text)) == 1


def test_daily_cleaning_shuffles_the_feed_once(spark, sf0001):
    text = plan_text(traffic.clean_daily_traffic(spark, sf0001))
    assert len(re.findall(r"Exchange hashpartitioning", text)) == 1
    assert "SortMergeJoin" not in text and "BroadcastHashJoin" not in text


def test_scans_are_pruned(spark, sf0001):
    text = plan_text(traffic.series_coverage(spark, sf0001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert "merged" not in schema and "page_no" not in schema


def test_repeated_quotes_are_combined_where_they_are_read(spark, sf0001):
    # One ticker may fill the table with repeated rows.
    text = plan_text(prices.clean_share_prices(spark, sf0001))
    assert "HashAggregate" in text[text.rindex("Exchange hashpartitioning"):]
