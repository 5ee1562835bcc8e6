"""Environment indicator tables scraped per site: one schema for all
tables, typed yearly values, and CO2 totals per company.

Indicator tables are small per source (about eight rows), and site labels
are matched to the site list with a join on a normalised label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.numbers import to_number
from skyledger.operators.grid import attach_by_position
from skyledger.operators.reshape import melt
from skyledger.sources.tables import read_raw

YEARS = [2017, 2018, 2019, 2020]
# Indicator names of the three CO2 scopes, matched exactly (case-sensitive).
CO2_SCOPES = {"CO2 emissions, scope 1": 1, "CO2 emissions, scope 2": 2,
              "CO2 emissions, scope 3": 3}
# Units of the indicator rows in their usual table order: three CO2 scopes,
# energy, water, waste and noise events.
DEFAULT_UNITS = ["t", "t", "t", "MWh", "m3", "t", "count"]


def env_kpis(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "env_kpis")


def indicator_rows(raw: DataFrame) -> DataFrame:
    """All source tables under one schema: header rows and the spacer
    column dropped, labels trimmed, yearly values read as numbers (thousands
    commas removed; empty or unparsable text is NULL)."""
    return (raw.filter(F.col("row_no") != 0)
               .select("source_id", F.trim("airport").alias("airport"),
                       F.trim("kpi").alias("indicator"), "unit",
                       *[to_number(f"y{y}", strip_thousands=True).alias(f"v{y}")
                         for y in YEARS]))


def environment_indicators(spark: SparkSession, root: str) -> DataFrame:
    return indicator_rows(env_kpis(spark, root))


def attach_kpi_units(spark: SparkSession, root: str, units=None) -> DataFrame:
    """Units attached to each table's data rows by their position."""
    units = list(units or DEFAULT_UNITS)
    rows = env_kpis(spark, root).filter(F.col("row_no") != 0)
    return attach_by_position(rows, "source_id", "row_no", "unit_attached",
                              units).select("source_id", "row_no", "kpi", "unit_attached")


def env_indicators_long(spark: SparkSession, root: str) -> DataFrame:
    """One row per indicator and year, NULL values kept."""
    wide = environment_indicators(spark, root)
    long = melt(wide, ["source_id", "airport", "indicator", "unit"],
                [f"v{y}" for y in YEARS], "_year", "value")
    return long.select("source_id", "airport", "indicator", "unit",
                       F.substring("_year", 2, 4).cast("int").alias("year"), "value")


def scope_rows(indicators: DataFrame, sites: DataFrame) -> DataFrame:
    """CO2 scope rows with the company of their site.

    The site label is matched to ``site_name`` ignoring case and outer
    spaces; rows of unknown sites are dropped.
    """
    scope = F.create_map(*[x for k, v in CO2_SCOPES.items() for x in (F.lit(k), F.lit(v))])
    rows = (indicators.filter(F.col("indicator").isin(list(CO2_SCOPES)))
                      .withColumn("scope", F.try_element_at(scope, F.col("indicator")))
                      .withColumn("_label", F.lower(F.trim("airport"))))
    names = sites.select(F.lower(F.trim("site_name")).alias("_label"), "company_id").distinct()
    return rows.join(names, "_label").drop("_label")


def _sites(spark, root):
    return read_raw(spark, root, "airport_sites")


def co2_totals(scopes: DataFrame, years=(2018, 2019, 2020)) -> DataFrame:
    return scopes.groupBy("company_id").agg(
        *[F.coalesce(F.sum(f"v{y}"), F.lit(0.0)).alias(f"co2_{y}") for y in years])


def emissions_summary(spark: SparkSession, root: str) -> DataFrame:
    """Scope 1 + 2 + 3 CO2 per company, one column per year 2018-2020."""
    return co2_totals(scope_rows(environment_indicators(spark, root), _sites(spark, root)))


def co2_by_scope(spark: SparkSession, root: str) -> DataFrame:
    """CO2 per company, scope and year, kept long."""
    scopes = scope_rows(environment_indicators(spark, root), _sites(spark, root))
    long = melt(scopes, ["company_id", "scope"], [f"v{y}" for y in YEARS], "_year", "v")
    return (long.filter(F.col("v").isNotNull())
                .groupBy("company_id", F.col("scope").cast("int").alias("scope"),
                         F.substring("_year", 2, 4).cast("int").alias("year"))
                .agg(F.sum("v").alias("co2")))
