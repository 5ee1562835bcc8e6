"""Company-level tables that set the reports side by side: which company each
source key belongs to, a monthly panel of flights, prices and cases, and how
closely traffic and prices follow the cases."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.relational import union_by_position
from skyledger.plans import cases, companies, esg, prices, reports
from skyledger.session import scratch_path
from skyledger.sources.files import write_dataset
from skyledger.sources.tables import read_raw

MEASURES = ["flights", "close"]


def panel(sites: DataFrame, profiles: DataFrame, monthly: DataFrame, closes: DataFrame,
          monthly_cases: DataFrame) -> DataFrame:
    """One row per company and month that any of the three reports covers.

    A company takes the smallest country of its sites and its smallest ticker.
    The reports are monthly already, so their rows are put below each other
    and grouped once; what a report lacks stays NULL.
    """
    own = (sites.filter(F.col("company_id").isNotNull())
                .groupBy("company_id").agg(F.min("country").alias("country"))
                .join(profiles.groupBy("company_id").agg(F.min("ticker").alias("ticker")),
                      "company_id", "left"))
    parts = [monthly.select("company_id", "month_end", "flights"),
             closes.join(own, "ticker").select("company_id", "month_end", "close"),
             monthly_cases.join(own, "country")
                          .select("company_id", "month_end", "new_cases", "mean_stringency")]
    values = ["flights", "close", "new_cases", "mean_stringency"]
    rows = (reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
            .filter(F.col("month_end") >= F.last_day(F.lit(reports.REPORT_START).cast("date")))
            .groupBy("company_id", "month_end").agg(*[F.max(c).alias(c) for c in values]))
    return rows.join(own, "company_id").select("company_id", "country", "ticker", "month_end", *values)


def company_monthly_panel(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flights, mean share price, new cases and stringency per company and
    month, written as a report table to ``out`` (by default a new folder under
    the checkpoint root) and read back."""
    df = panel(read_raw(spark, root, "airport_sites"), companies.clean_company_profiles(spark, root),
               reports.monthly_flights(spark, root), prices.monthly_close(spark, root),
               cases.case_stringency_monthly(spark, root))
    return spark.read.parquet(write_dataset(df, out or scratch_path(spark, "company_monthly_panel")))


def impact_by_lag(monthly_panel: DataFrame, largest_lag: int = 3) -> DataFrame:
    """Correlation of each measure with the new cases of the same company
    ``lag`` months earlier; NULL where one side never changes."""
    values = (monthly_panel.select("company_id", "month_end", *[F.col(m).cast("double") for m in MEASURES])
              .unpivot(["company_id", "month_end"], MEASURES, "measure", "value")
              .filter("value IS NOT NULL"))
    earlier = (monthly_panel.filter("new_cases IS NOT NULL")
               .select("company_id", "month_end", "new_cases",
                       F.explode(F.sequence(F.lit(0), F.lit(largest_lag))).alias("lag"))
               .withColumn("month_end", F.last_day(F.add_months("month_end", F.col("lag")))))
    varies = (F.min("value") < F.max("value")) & (F.min("new_cases") < F.max("new_cases"))
    return (values.join(earlier, ["company_id", "month_end"])
            .groupBy("company_id", "measure", "lag")
            .agg(F.count(F.lit(1)).alias("pairs"), F.covar_pop("value", "new_cases").alias("together"),
                 (F.stddev_pop("value") * F.stddev_pop("new_cases")).alias("apart"), varies.alias("varies"))
            .withColumn("r", F.try_divide("together", "apart"))
            .select("company_id", "measure", "lag", "pairs",
                    F.when(F.col("varies"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "r"))).alias("correlation")))


def case_impact_by_lag(spark: SparkSession, root: str, largest_lag: int = 3) -> DataFrame:
    """How flights and share prices move with a country's cases, in the same
    month and up to ``largest_lag`` months later."""
    return impact_by_lag(company_monthly_panel(spark, root), largest_lag)


def _name(text: str) -> Column:
    """Letters and digits of a company name in lower case; NULL without any."""
    return F.nullif(F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]", ""), F.lit(""))


def _label(text: str) -> Column:
    return F.lower(F.regexp_replace(text, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))


def owned_keys(source: str, rows: DataFrame, key: str, owners: DataFrame, owner_key: str,
               compared: Callable[[str], Column]) -> DataFrame:
    """The source's name, each of its keys, the company that owns it and how many
    rows have it.  Both sides' keys are made comparable by ``compared``.

    Keys are counted before they are looked up, so a frequent key is one row."""
    counted = (rows.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("key"))
               .agg(F.count(F.lit(1)).alias("rows")))
    companies_of = owners.groupBy(compared(owner_key).alias("match")).agg(F.min("company_id"))
    return (counted.withColumn("match", compared("key")).join(companies_of, "match", "left")
            .select(F.lit(source), "key", "min(company_id)", "rows"))


def rated_companies(rated: DataFrame, operators: DataFrame) -> DataFrame:
    return owned_keys("esg_ratings", rated, "airport", operators, "company_name", _name)


KEY_MAP_COLUMNS = ["source", "key", "company_id", "rows"]


def company_key_map(spark: SparkSession, root: str) -> DataFrame:
    """Each source's company keys, how many rows have them, and the company
    that they belong to (NULL: none, so the reports leave these rows out)."""
    sites, operators = (read_raw(spark, root, t) for t in ("airport_sites", "airport_operators"))
    heads = read_raw(spark, root, "traffic_sheets").filter("row_no = 0").select(F.get("cells", F.lit(0)).alias("cell"))

    def table(name: str) -> DataFrame:
        return read_raw(spark, root, name)

    return union_by_position(
        KEY_MAP_COLUMNS,
        owned_keys("daily_movements", table("daily_movements"), "airport_code", sites, "airport_code", F.col),
        owned_keys("traffic_sheets", heads, "cell", operators, "company_name", _name),
        owned_keys("env_kpis", table("env_kpis"), "airport", sites, "site_name", _label),
        owned_keys("share_quotes", table("share_quotes"), "ticker", operators, "ticker", F.col),
        rated_companies(esg.esg_ratings(spark, root), operators))
