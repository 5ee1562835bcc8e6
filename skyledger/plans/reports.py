"""Reporting tables: monthly and yearly flights, traffic recovery, flights
and prices beside cases, CO2 per flight, and the one-row-per-company
summary; plus the jobs that stage all tables and rebuild the reports.

Facts are aggregated before they meet a dimension: daily counter rows are
summed per airport and month before the site list is joined, so a hot
airport costs one partial row per task instead of a skewed join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.operators.reshape import column_names, pivot_wide
from skyledger.plans import cases, companies, environment, esg, jobs, prices, sheets, traffic
from skyledger.session import shared_path
from skyledger.sources.files import read_csv, write_csv
from skyledger.sources.store import TableSet
from skyledger.sources.tables import read_raw

MOVEMENTS_CATEGORY = "Flugbewegungen (an + ab)"
GROUP_LABEL = " Gruppe ("
REPORT_START = "2019-01-01"


def _sites(spark, root):
    return read_raw(spark, root, "airport_sites")


# -- flights ------------------------------------------------------------------

def daily_flight_part(clean_daily: DataFrame, sites: DataFrame) -> DataFrame:
    """Flights per company and month from the cleaned counters."""
    per_airport = clean_daily.groupBy("airport_code", F.last_day("date").alias("month_end")) \
                             .agg(F.sum("flights").alias("flights"))
    return (per_airport.join(sites.select("airport_code", "company_id"), "airport_code")
                       .groupBy("company_id", "month_end")
                       .agg(F.sum("flights").alias("flights")))


def sheet_flight_part(facts: DataFrame, sites: DataFrame) -> DataFrame:
    """Flights per company and month from sheet group totals; the company
    is the owner of the first site code inside the label's parentheses."""
    groups = (facts.filter((F.col("category") == MOVEMENTS_CATEGORY)
                           & F.col("airport").contains(GROUP_LABEL))
                   .withColumn("airport_code",
                               F.trim(F.regexp_extract("airport", r"\(([^,)]*)", 1))))
    per_label = groups.groupBy("airport_code", F.last_day("month").alias("month_end")) \
                      .agg(F.sum("amount").alias("flights"))
    return (per_label.join(sites.select("airport_code", "company_id"), "airport_code")
                     .groupBy("company_id", "month_end")
                     .agg(F.sum("flights").alias("flights")))


def flights_by_month(daily_part: DataFrame, sheet_part: DataFrame) -> DataFrame:
    both = daily_part.unionByName(sheet_part)
    return (both.groupBy("company_id", "month_end").agg(F.sum("flights").alias("flights"))
                .filter((F.col("month_end") >= F.lit(REPORT_START).cast("date"))
                        & (F.col("flights") > 0)))


def monthly_flights_of(clean_daily, facts, sites) -> DataFrame:
    return flights_by_month(daily_flight_part(clean_daily, sites),
                            sheet_flight_part(facts, sites))


def monthly_flights(spark: SparkSession, root: str) -> DataFrame:
    """Monthly flights per company from 2019 on, counters plus sheets."""
    sites = _sites(spark, root)
    return monthly_flights_of(traffic.clean_daily_traffic(spark, root),
                              sheets.monthly_traffic_from_sheets(spark, root), sites)


def flights_by_year(monthly: DataFrame) -> DataFrame:
    return monthly.groupBy("company_id", F.year("month_end").alias("year")) \
                  .agg(F.sum("flights").alias("flights"))


def annual_flights(spark: SparkSession, root: str) -> DataFrame:
    return flights_by_year(monthly_flights(spark, root))


def sheet_vs_daily_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per company and month: flights from counters and from sheets."""
    sites = _sites(spark, root)
    d = daily_flight_part(traffic.clean_daily_traffic(spark, root), sites) \
        .withColumnRenamed("flights", "daily_flights")
    s = sheet_flight_part(sheets.monthly_traffic_from_sheets(spark, root), sites) \
        .withColumnRenamed("flights", "sheet_flights")
    return d.join(s, ["company_id", "month_end"], "full") \
            .select("company_id", "month_end", "daily_flights", "sheet_flights")


def recovery(monthly: DataFrame) -> DataFrame:
    year = F.year("month_end")
    base = F.max(F.when(year == 2019, F.col("flights"))).over(
        Window.partitionBy("company_id", F.month("month_end")))
    return (monthly.filter(F.col("company_id").isNotNull()).withColumn("flights_2019", base)
                 .filter(year.isin(2020, 2021) & F.col("flights_2019").isNotNull())
                 .select("company_id", "month_end", "flights", "flights_2019",
                         (F.col("flights") / F.col("flights_2019")).alias("ratio")))


def traffic_recovery(spark: SparkSession, root: str) -> DataFrame:
    """2020 and 2021 monthly flights as a share of the same month of 2019."""
    return recovery(monthly_flights(spark, root))


# -- beside cases -------------------------------------------------------------

def company_country(sites: DataFrame) -> DataFrame:
    return sites.groupBy("company_id").agg(F.min("country").alias("country"))


def flights_beside_cases(monthly: DataFrame, sites: DataFrame, daily: DataFrame) -> DataFrame:
    with_country = monthly.join(company_country(sites), "company_id", "left")
    day = daily.select("country", F.col("date").alias("month_end"), "new_cases")
    return with_country.join(day, ["country", "month_end"], "left") \
                       .select("company_id", "month_end", "flights", "new_cases")


def traffic_vs_cases(spark: SparkSession, root: str) -> DataFrame:
    """Monthly flights beside the cases of the company's country on the
    month's last day."""
    return flights_beside_cases(monthly_flights(spark, root), _sites(spark, root),
                                cases.daily_cases(spark, root))


def prices_beside_cases(monthly_close: DataFrame, profiles: DataFrame, daily: DataFrame
                        ) -> DataFrame:
    owners = profiles.select("ticker", "country")
    day = daily.select("country", F.col("date").alias("month_end"), "new_cases")
    return (monthly_close.join(owners, "ticker")
                         .join(day, ["country", "month_end"], "left")
                         .select("ticker", "month_end", "close", "new_cases"))


def price_vs_cases(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean close beside the cases of the company's country on the
    month's last day."""
    return prices_beside_cases(prices.monthly_close(spark, root),
                               companies.clean_company_profiles(spark, root),
                               cases.daily_cases(spark, root))


# -- CO2 and the summary ------------------------------------------------------

def co2_per_flight_of(emissions: DataFrame, yearly_flights: DataFrame) -> DataFrame:
    co2 = emissions.unpivot(["company_id"], ["co2_2019", "co2_2020"], "_y", "co2") \
                   .select("company_id", F.substring("_y", 5, 4).cast("int").alias("year"), "co2")
    return (co2.join(yearly_flights, ["company_id", "year"])
               .select("company_id", "year", "co2", "flights",
                       (F.col("co2") / F.col("flights")).alias("co2_per_flight")))


def co2_per_flight(spark: SparkSession, root: str) -> DataFrame:
    return co2_per_flight_of(environment.emissions_summary(spark, root),
                             annual_flights(spark, root))


SUMMARY_COLUMNS = ["company_id", "company_name", "ticker", "country", "esg_score",
                   "mean_share_price", "max_share_price", "min_share_price",
                   "cases_2020", "cases_2021", "flights_2019", "flights_2020",
                   "flights_2021", "co2_2018", "co2_2019", "co2_2020"]


def summary(profiles: DataFrame, ratings: DataFrame, price_stats: DataFrame,
            yearly_cases: DataFrame, yearly_flights: DataFrame, emissions: DataFrame
            ) -> DataFrame:
    """One row per listed company; every input is already aggregated to
    one row per join key, so the joins meet small tables."""
    esg_rows = ratings.select(F.col("airport").alias("company_name"), "esg_score")
    cases_wide = pivot_wide(yearly_cases.filter(F.col("year").isin(2020, 2021)), "country",
                            "year", "new_cases", [2020, 2021], ["cases_2020", "cases_2021"])
    flights_wide = pivot_wide(yearly_flights.filter(F.col("year").isin(2019, 2020, 2021)),
                              "company_id", "year", "flights", [2019, 2020, 2021],
                              ["flights_2019", "flights_2020", "flights_2021"])
    out = (profiles.select("company_id", "company_name", "ticker", "country")
                   .join(esg_rows, "company_name", "left")
                   .join(price_stats, "ticker", "inner")
                   .join(cases_wide, "country", "left")
                   .join(flights_wide, "company_id", "left")
                   .join(emissions, "company_id", "left"))
    return out.select(*SUMMARY_COLUMNS)


def company_summary(spark: SparkSession, root: str) -> DataFrame:
    """ESG score, price statistics, cases, flights and CO2 per company."""
    return summary(companies.clean_company_profiles(spark, root),
                   esg.esg_ratings(spark, root),
                   prices.share_price_stats(spark, root),
                   cases.annual_cases(spark, root),
                   annual_flights(spark, root),
                   environment.emissions_summary(spark, root))


# -- wide forms ---------------------------------------------------------------
#
# Reports stay long by default; these pivot a chosen list of entities into
# columns (one per entity), for a small, fixed set such as the companies of
# a dashboard.  The list is required, so the schema is known up front.

def flights_wide(monthly: DataFrame, company_ids, prefix: str = "flights_") -> DataFrame:
    """Month-end rows with one flight column per listed company."""
    ids = list(company_ids)
    return pivot_wide(monthly, "month_end", "company_id", "flights", ids,
                      [f"{prefix}{i}" for i in ids])


def flights_by_year_wide(monthly: DataFrame, years, prefix: str = "flights_") -> DataFrame:
    """One row per company with one flight total per listed year."""
    from skyledger.operators.reshape import pivot_years
    return pivot_years(monthly, "company_id", "month_end", "flights", list(years), prefix)


def cases_wide(daily: DataFrame, countries, prefix: str = "new_cases_") -> DataFrame:
    """Daily rows with one new-case column per listed country.  A country with
    several rows on a day has their sum, as in the yearly totals."""
    names = list(countries)
    once = daily.groupBy("date", "country").agg(F.sum("new_cases").alias("new_cases"))
    return pivot_wide(once, "date", "country", "new_cases", names, column_names(names, prefix))


def monthly_flights_wide(spark: SparkSession, root: str, company_ids: Sequence[int] | None = None
                         ) -> DataFrame:
    """Monthly flights with one column per company: the given ones, or all
    that have a site (one column each, so for up to a few thousand)."""
    if company_ids is None:
        company_ids = _sorted_values(_sites(spark, root), "company_id")
    return flights_wide(monthly_flights(spark, root), company_ids)


def daily_cases_wide(spark: SparkSession, root: str, countries: Sequence[str] | None = None) -> DataFrame:
    """Daily new cases with one column per country: the given ones, or all
    that host a site."""
    if countries is None:
        countries = _sorted_values(_sites(spark, root), "country")
    return cases_wide(cases.daily_cases(spark, root), countries)


def _sorted_values(df: DataFrame, column: str) -> list:
    return [r[0] for r in df.select(column).distinct().sort(column).collect()]


# -- jobs ---------------------------------------------------------------------

# Staged dataset -> table name.
STAGED_TABLES = {
    "clean_daily_traffic": "daily_flights",
    "clean_share_prices": "share_prices",
    "clean_case_counts": "case_counts",
    "environment_indicators": "airport_env_ind",
    "clean_company_profiles": "airport",
    "monthly_traffic_from_sheets": "monthly_traffic",
}
STAGED_BUILDERS = {
    "clean_daily_traffic": traffic.clean_daily_traffic,
    "clean_share_prices": prices.clean_share_prices,
    "clean_case_counts": cases.clean_case_counts,
    "environment_indicators": environment.environment_indicators,
    "clean_company_profiles": companies.clean_company_profiles,
    "monthly_traffic_from_sheets": sheets.monthly_traffic_from_sheets,
}


# The declared columns of each stored dataset, as Spark DDL.
STAGED_SCHEMAS = {
    "clean_daily_traffic": (
        "airport_code string, counter_id bigint, date date, departures bigint, "
        "arrivals bigint, flights bigint, imputed boolean"),
    "clean_share_prices": (
        "ticker string, date date, open double, high double, low double, "
        "close double, adj_close double, average double"),
    "clean_case_counts": (
        "country string, continent string, date date, total_cases double, "
        "new_cases double, stringency_index double, population double, "
        "population_mio double"),
    "environment_indicators": (
        "source_id bigint, airport string, indicator string, unit string, "
        "v2017 double, v2018 double, v2019 double, v2020 double"),
    "clean_company_profiles": (
        "company_id bigint, company_name string, ticker string, profile string, "
        "industry string, addressl1 string, addressl2 string, addressl3 string, "
        "country string, phone_prefix string, phone string, website string"),
    "monthly_traffic_from_sheets": (
        "company_name string, airport string, category string, month date, "
        "amount bigint"),
    "esg_ratings": (
        "airport string, esg_score double, percentile string, level string, "
        "environment_risk double, social_risk double, governance_risk double"),
}


def stage_tables(tables: TableSet, root: str) -> None:
    """Add each staged table, with its declared columns, to the run's tables."""
    for name, build in STAGED_BUILDERS.items():
        tables.write(STAGED_TABLES[name], build(tables.spark, root).to(StructType.fromDDL(STAGED_SCHEMAS[name])))


def load_staged_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replace each staged table under ``out`` (by default a fixed folder under
    the checkpoint root) and count its rows."""
    tables = TableSet(spark, out or shared_path(spark, "staged"))
    stage_tables(tables, root)
    return tables.commit()


def column_report(table: DataFrame, name: str) -> DataFrame:
    """One row per column of a loaded table: its type, rows, NULLs and, for
    text, the number of characters.  One pass over the table."""
    def about(column: str, kind: str) -> Column:
        characters = (F.coalesce(F.sum(F.length(column)), F.lit(0)) if kind == "string"
                      else F.lit(None)).cast("bigint")
        return F.struct(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"),
                        F.lit(kind).alias("data_type"), F.count(F.lit(1)).alias("rows"),
                        F.count_if(F.col(column).isNull()).alias("nulls"), characters.alias("characters"))

    return table.agg(F.array(*[about(*c) for c in table.dtypes]).alias("columns")).select(F.inline("columns"))


def load_files(tables: TableSet, datasets: dict[str, DataFrame]) -> DataFrame:
    """Store datasets as CSV files, load each into a table of that name with
    its declared columns, and report what arrived."""
    spark, loaded = tables.spark, []
    for name, df in datasets.items():
        file = write_csv(df, tables.path(f"files/{name}"))
        loaded.append(column_report(tables.write(name, read_csv(spark, file, STAGED_SCHEMAS[name])), name))
    tables.commit()
    return reduce(DataFrame.unionByName, loaded)


def load_stored_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The cleaned datasets by way of CSV files into typed tables under ``out``
    (by default a fixed folder under the checkpoint root)."""
    builders = STAGED_BUILDERS | {"esg_ratings": esg.esg_ratings}
    return load_files(TableSet(spark, out or shared_path(spark, "stored_files")),
                      {k: build(spark, root) for k, build in builders.items()})


def refresh(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Rebuild the staged tables, the four report tables and the side tables
    under ``out``.

    The staged tables are written first and the reports are computed from
    the stored tables, so the expensive cleaning runs once and each report
    has a short lineage.  All tables are replaced together at the end; until
    then, and if the run stops, readers see those of the run before.  Returns
    ``(table_name, rows)`` for all tables written.
    """
    tables = TableSet(spark, out)
    stage_tables(tables, root)
    jobs.write_esg_table(tables, root)
    staged = tables.tables
    sites = _sites(spark, root)
    daily = tables.write("agg_covid", cases.cases_in_site_countries(
        staged["case_counts"], sites.select("country").distinct()).select("country", "date", "new_cases"))
    monthly = tables.write("agg_flights", monthly_flights_of(
        staged["daily_flights"], staged["monthly_traffic"], sites))
    tables.write("agg_share_price", prices.monthly_mean_close(staged["share_prices"]))
    tables.write("agg_airport_summary", summary(
        staged["airport"], staged["esg_ratings"], prices.close_stats(staged["share_prices"]),
        cases.yearly_cases(daily), flights_by_year(monthly),
        environment.co2_totals(environment.scope_rows(staged["airport_env_ind"], sites))))
    for write in (jobs.write_profile_records, jobs.write_outlier_side_table, jobs.write_quotes,
                  jobs.write_company_layers):
        write(tables, root)
    return tables.commit()


def refresh_reports(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild all tables in a fixed folder under the checkpoint root."""
    return refresh(spark, root, shared_path(spark, "reports"))
