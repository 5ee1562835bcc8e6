"""ESG ratings from stored rating pages plus curated peer rows, with the
peer ranking and the name check against the company list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import to_number
from skyledger.functions.text import squeeze_key, strip_space
from skyledger.operators.extract import extract_elements
from skyledger.sources.tables import read_raw

# Classes of the rating page elements.
ESG_CLASSES = ["esg-title", "esg-score", "esg-pct", "esg-level", "risk-score"]
RATING_COLUMNS = ["airport", "esg_score", "percentile", "level", "environment_risk",
                  "social_risk", "governance_risk"]


def web_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "web_pages")


def esg_fields(pages: DataFrame) -> DataFrame:
    """Every element with exactly one of the rating classes, on esg pages:
    ``page_id, field, pos, value`` (value trimmed)."""
    esg = pages.filter(F.col("kind") == "esg").select("page_id", "html")
    elements = extract_elements(esg, [(None, c) for c in ESG_CLASSES])
    return elements.select("page_id", F.col("css_class").alias("field"), "pos",
                           strip_space("text").alias("value"))


def extract_esg_fields(spark: SparkSession, root: str) -> DataFrame:
    return esg_fields(web_pages(spark, root))


def ratings_from_pages(pages: DataFrame) -> DataFrame:
    """One rating row per esg page: the last title, score, percentile and
    level, and the first three risk scores (environment, social,
    governance)."""
    def last(field: str) -> Column:
        return F.max_by("value", F.when(F.col("field") == field, F.col("pos")))

    def risk(pos: int) -> Column:
        return F.max(F.when((F.col("field") == "risk-score") & (F.col("pos") == pos), F.col("value")))

    found = esg_fields(pages).groupBy("page_id").agg(
        last("esg-title").alias("airport"), to_number(last("esg-score")).alias("esg_score"),
        last("esg-pct").alias("percentile"), last("esg-level").alias("level"),
        to_number(risk(0)).alias("environment_risk"), to_number(risk(1)).alias("social_risk"),
        to_number(risk(2)).alias("governance_risk"))
    # Pages without any of the elements have a row too.
    esg = pages.filter(F.col("kind") == "esg").select("page_id")
    return esg.join(found, "page_id", "left").select(*RATING_COLUMNS)


def ratings(pages: DataFrame, peers: DataFrame) -> DataFrame:
    return ratings_from_pages(pages).unionByName(peers.select(*RATING_COLUMNS))


def esg_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Scraped ratings plus the curated peer rows."""
    return ratings(web_pages(spark, root), read_raw(spark, root, "esg_peers"))


def peer_ranking(rated: DataFrame) -> DataFrame:
    """Rank names by ESG risk score, lowest first; equal scores share a
    rank and the next rank skips.

    Names are counted per score and per whole score.  Running sums over the
    whole scores, then over the scores within each, tell how many names come
    before a score, so no task sees all names.
    """
    named = (rated.filter(F.col("esg_score").isNotNull() & F.col("airport").isNotNull())
                  .groupBy(F.trim("airport").alias("airport"))
                  .agg(F.min("esg_score").alias("esg_score")))
    scores = (named.groupBy("esg_score").agg(F.count(F.lit(1)).alias("_n"))
                   .withColumn("_whole", F.floor("esg_score")))
    whole = scores.groupBy("_whole").agg(F.sum("_n").alias("_held"))
    whole = whole.select("_whole", F.sum("_held").over(Window.partitionBy()).alias("peers"),
                         (F.sum("_held").over(Window.orderBy("_whole")) - F.col("_held")).alias("_below"))
    within = F.sum("_n").over(Window.partitionBy("_whole").orderBy("esg_score")) - F.col("_n")
    ranks = scores.withColumn("_within", within).join(whole, "_whole").select(
        "esg_score", (F.col("_below") + F.col("_within") + 1).cast("int").alias("rank"), "peers")
    return named.join(ranks, "esg_score").select("airport", "esg_score", "rank", "peers")


def esg_peer_ranking(spark: SparkSession, root: str) -> DataFrame:
    return peer_ranking(esg_ratings(spark, root))


def name_mismatches(rated: DataFrame, companies: DataFrame) -> DataFrame:
    """Rating names with no exact company name, and the company whose
    letters and digits (lower-cased) are the same, if any."""
    names = rated.select("airport").filter(F.col("airport").isNotNull()).distinct()
    unmatched = names.join(companies.select(F.col("company_name").alias("airport")),
                           "airport", "left_anti")
    keyed = (companies.select(squeeze_key("company_name").alias("_k"), "company_name")
                      .groupBy("_k").agg(F.min("company_name").alias("candidate")))
    return (unmatched.withColumn("_k", squeeze_key("airport"))
                     .join(keyed, "_k", "left").select("airport", "candidate"))


def esg_name_mismatches(spark: SparkSession, root: str) -> DataFrame:
    from skyledger.plans.companies import clean_company_profiles
    return name_mismatches(esg_ratings(spark, root), clean_company_profiles(spark, root))
