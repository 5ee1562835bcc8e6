"""Companies compared with each other: a scorecard of risk, emissions, traffic
and share price, and a CO2 inventory that fills in what was not reported."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.relational import with_row_id
from skyledger.operators.reshape import pivot_wide
from skyledger.plans import companies, environment, esg, panel, prices, reports
from skyledger.session import shared_path
from skyledger.sources.store import replace_table

# Years that need a CO2 figure, each with those to estimate it from, nearest
# first.  Nothing is reported for 2021.
ESTIMATED_FROM = {2019: [2020], 2020: [2019], 2021: [2020, 2019]}
REPORTED = (2019, 2020)


def yearly_change(monthly: DataFrame, value: str) -> DataFrame:
    """Change of each company's ``value`` from 2019 to 2020 over the calendar
    months that have one in both years."""
    year = F.year("month_end")
    months = monthly.groupBy("company_id", F.month("month_end")).agg(
        *[F.max(F.when(year == y, F.col(value)).cast("double")).alias(f"v{y}") for y in (2019, 2020)])
    return (months.dropna().groupBy("company_id")
            .agg((F.try_divide(F.sum("v2020"), F.sum("v2019")) - 1).alias("value")))


def ranked(values: DataFrame) -> DataFrame:
    """``rank`` of each value within its measure, lowest first, with the median
    and the number of ``companies``.

    Positions over the whole table give all three, so no task ever sorts a whole
    measure."""
    placed = with_row_id(values, ["measure", "value"], name="place")
    sizes = placed.groupBy("measure").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("companies"))
    placed = placed.join(sizes, "measure").withColumn("place", F.col("place") - F.col("first"))
    half = (F.col("companies") - 1) / 2
    middle = (placed.filter(F.col("place").between(F.floor(half), F.ceil(half)))
              .groupBy("measure").agg(F.avg("value").alias("median")))
    ranks = placed.groupBy("measure", "value").agg((F.min("place") + 1).cast("int").alias("rank"))
    return (placed.join(ranks, ["measure", "value"]).join(middle, "measure")
            .select("company_id", "measure", "value", "rank", "median", "companies"))


def company_scorecard(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each company beside its competitors: ESG risk, CO2 per flight in 2020, and
    the change of flights and share price from 2019 to 2020.

    Missing values take no part.  The scorecard is written as a table under
    ``out`` (by default a fixed folder under the checkpoint root) and read back."""
    ratings = esg.esg_ratings(spark, root)
    owners = panel.rated_companies(ratings, companies.operators(spark, root)).toDF(*panel.KEY_MAP_COLUMNS)
    scores = (ratings.join(owners.select(F.col("key").alias("airport"), "company_id"), "airport")
              .groupBy("company_id").agg(F.min("esg_score").alias("value")))
    per_flight = (reports.co2_per_flight(spark, root).filter("year = 2020 AND co2_per_flight != 0")
                  .select("company_id", F.col("co2_per_flight").alias("value")))
    tickers = (companies.clean_company_profiles(spark, root).groupBy("company_id").agg(F.min("ticker").alias("ticker")))
    closes = prices.monthly_close(spark, root).join(tickers, "ticker")
    measures = {"esg_score": scores, "co2_per_flight": per_flight,
                "flights_change": yearly_change(reports.monthly_flights(spark, root), "flights"),
                "close_change": yearly_change(closes, "close")}
    values = reduce(DataFrame.unionByName, [
        df.filter("company_id IS NOT NULL AND value IS NOT NULL").select("company_id", F.lit(name).alias("measure"), "value")
        for name, df in measures.items()])
    return replace_table(spark, out or shared_path(spark, "tables"), "company_scorecard", ranked(values))


def co2_inventory(emissions: DataFrame, monthly: DataFrame) -> DataFrame:
    """CO2 per company, scope and year, with estimates for what is missing.

    A year that an emission row lacks takes the row's CO2 per flight of the
    nearest year with both, times its own traffic.  Traffic is the mean of a
    year's monthly flights, so months without a figure don't lower it."""
    years = list(ESTIMATED_FROM)
    traffic = pivot_wide(monthly.groupBy("company_id", F.year("month_end").alias("year"))
                         .agg(F.avg("flights").alias("traffic")).filter(F.col("year").isin(years)),
                         "company_id", "year", "traffic", years, [f"t{y}" for y in years])
    rows = emissions.select("company_id", F.col("scope").cast("int").alias("scope"),
                            *[f"v{y}" for y in REPORTED]).join(traffic, "company_id", "left")

    def figure(year: int, bases: list[int]):
        own = F.col(f"v{year}") if year in REPORTED else F.lit(None).cast("double")
        rate = F.coalesce(*[F.try_divide(f"v{base}", f"t{base}") for base in bases])
        return F.struct(F.lit(year).alias("year"), F.col(f"t{year}").alias("traffic"), own.alias("own"),
                        F.when(own.isNull(), rate * F.col(f"t{year}")).alias("estimate"))

    figures = rows.select("company_id", "scope", F.inline(F.array(*[figure(*f) for f in ESTIMATED_FROM.items()])))
    return (figures.withColumn("co2", F.coalesce("own", "estimate")).filter("co2 IS NOT NULL")
            .groupBy("company_id", "scope", "year").agg(
                F.max("traffic").alias("traffic"), F.sum("co2").alias("co2"),
                F.coalesce(F.sum("estimate"), F.lit(0.0)).alias("estimated_co2")))


def company_co2_inventory(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """A CO2 figure per company, scope and year 2019 to 2021, estimated from
    flights where none was reported.  It is written as a table under ``out`` (by
    default a fixed folder under the checkpoint root) and read back."""
    emissions = environment.scope_rows(environment.environment_indicators(spark, root), reports._sites(spark, root))
    return replace_table(spark, out or shared_path(spark, "tables"), "company_co2_inventory",
                         co2_inventory(emissions, reports.monthly_flights(spark, root)))
