"""Daily case counts per location: roll-up and sparse-location removal,
dedup, forward fills, population repair, and the reports on top.

A location is one daily series, so every per-location step runs as a
window over rows hash-partitioned by location once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import parse_date
from skyledger.functions.text import is_digits
from skyledger.operators.clean import rollup_groups, sparse_groups
from skyledger.operators.profile import (duplicate_rows, null_counts_by_group,
                                         profile_columns)
from skyledger.sources.tables import read_raw

MIN_PRESENT = 400


def case_reports(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "case_reports")


def clean_cases(raw: DataFrame, min_count: int = MIN_PRESENT) -> DataFrame:
    """Country-day case rows without roll-ups, sparse countries or copies.

    In order: drop every location with a row lacking a continent; drop
    locations with fewer than ``min_count`` non-null total cases (counted
    with copies); drop exact copies; parse the ISO date; forward fill
    stringency and total cases per country in date order; zero-fill new
    cases; blank population text that is not only digits, forward fill it
    and read it as a number; add population in millions.
    """
    by_loc = Window.partitionBy("location")
    # Copies are combined where they are read and carry their number along, so
    # a location that fills the table with repeats is no more work than others.
    once = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    present = F.when(F.col("total_cases").isNotNull(), F.col("_copies")).otherwise(0)
    rows = (once.withColumn("_rollup", F.max(F.col("continent").isNull()).over(by_loc))
                .withColumn("_present", F.sum(present).over(by_loc))
                .filter(~F.col("_rollup") & (F.col("_present") >= min_count))
                .drop("_rollup", "_present", "_copies"))
    rows = rows.select(F.col("location").alias("country"), "continent",
                       parse_date("report_date", ["yyyy-MM-dd"]).alias("date"),
                       "total_cases", "new_cases", "stringency_index",
                       F.when(is_digits("population"), F.col("population").try_cast("double"))
                       .alias("population"))
    w = (Window.partitionBy("country").orderBy("date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumns({
        "stringency_index": F.last("stringency_index", ignorenulls=True).over(w),
        "total_cases": F.last("total_cases", ignorenulls=True).over(w),
        "population": F.last("population", ignorenulls=True).over(w),
        "new_cases": F.coalesce(F.col("new_cases"), F.lit(0.0)),
    })
    return rows.select("country", "continent", "date", "total_cases", "new_cases",
                       "stringency_index", "population",
                       (F.col("population") / 1_000_000).alias("population_mio"))


def clean_case_counts(spark: SparkSession, root: str) -> DataFrame:
    return clean_cases(case_reports(spark, root))


def site_countries(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "airport_sites").select("country").distinct()


def cases_in_site_countries(cases: DataFrame, countries: DataFrame) -> DataFrame:
    """Case rows of countries that host a company site (exact text)."""
    return cases.join(countries, "country", "left_semi")


def daily_case_rows(spark: SparkSession, root: str) -> DataFrame:
    return cases_in_site_countries(clean_case_counts(spark, root),
                                   site_countries(spark, root))


def daily_cases(spark: SparkSession, root: str) -> DataFrame:
    """Daily new cases of every country hosting a company site."""
    return daily_case_rows(spark, root).select("country", "date", "new_cases")


def yearly_cases(daily: DataFrame) -> DataFrame:
    return daily.groupBy("country", F.year("date").alias("year")).agg(
        F.sum("new_cases").alias("new_cases"))


def annual_cases(spark: SparkSession, root: str) -> DataFrame:
    """Yearly new-case totals per site country."""
    return yearly_cases(daily_cases(spark, root))


def cases_per_million(spark: SparkSession, root: str) -> DataFrame:
    """Yearly new cases per million inhabitants of each cleaned country;
    the population is the one on the country's last date of the year."""
    yearly = clean_case_counts(spark, root).groupBy(
        "country", F.year("date").alias("year")).agg(
        F.sum("new_cases").alias("new_cases"),
        F.max_by("population_mio", "date").alias("population_mio"))
    return yearly.withColumn(
        "per_million", F.when(F.col("population_mio") != 0,
                              F.col("new_cases") / F.col("population_mio")))


def case_stringency_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Mean stringency and new cases per site country and month."""
    return daily_case_rows(spark, root).groupBy(
        "country", F.last_day("date").alias("month_end")).agg(
        F.avg("stringency_index").alias("mean_stringency"),
        F.sum("new_cases").alias("new_cases"))


def case_column_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile_columns(case_reports(spark, root))


def case_null_counts(spark: SparkSession, root: str) -> DataFrame:
    return null_counts_by_group(case_reports(spark, root), "location",
                                ["continent", "total_cases", "new_cases",
                                 "stringency_index"])


def duplicate_case_rows(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_rows(case_reports(spark, root))


def rollup_locations(spark: SparkSession, root: str) -> DataFrame:
    """Locations with rows lacking a continent (world, continents, ...)."""
    return rollup_groups(case_reports(spark, root), "location", "continent",
                         count_name="null_continent_rows")


def sparse_locations(spark: SparkSession, root: str, min_count: int = MIN_PRESENT
                     ) -> DataFrame:
    """Locations with fewer than ``min_count`` non-null total cases."""
    return sparse_groups(case_reports(spark, root), "location", "total_cases",
                         min_count)
