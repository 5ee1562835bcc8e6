"""Company profiles: cleaning of scraped profiles, the dirty layer, the CSV
round trip, and extraction of listings and profiles from stored pages."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.text import remove_literal, split_once, strip_space, url_segment_after
from skyledger.operators.defects import inject_duplicates, inject_nulls
from skyledger.operators.extract import (extract_elements, extract_tables,
                                         records_from_elements)
from skyledger.sources.files import read_csv, write_csv
from skyledger.sources.tables import read_raw

PROFILE_COLUMNS = ["company_id", "company_name", "ticker", "profile", "industry",
                   "addressl1", "addressl2", "addressl3", "country", "phone_prefix",
                   "phone", "website"]
# Declared schema of the staged company table (CSV round trip).
STAGED_PROFILE_SCHEMA = (
    "company_id bigint, company_name string, ticker string, profile string, "
    "industry string, addressl1 string, addressl2 string, addressl3 string, "
    "country string, phone_prefix string, phone string, website string")


def operators(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "airport_operators")


def sites(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "airport_sites")


def split_phone(df: DataFrame, phone: str = "phone") -> DataFrame:
    """``phone_prefix`` is the phone up to its first dot and ``phone`` the
    rest with every dot removed; a phone without a dot is all prefix."""
    head, rest = split_once(phone, ".")
    return df.withColumns({"phone_prefix": head, phone: remove_literal(rest, ".")})


def normalise_name(c):
    """Trim and write a trailing `` A.G.`` as `` AG``."""
    return F.regexp_replace(F.trim(c), r" A\.G\.$", " AG")


def repair_country(profiles: DataFrame, site_rows: DataFrame) -> DataFrame:
    """Where country is NULL or none of the company's site countries, keep
    the old value as ``addressl3`` and take the smallest site country.

    Both lookups are aggregates of the site list (at most one row per
    company, or per company and country) joined on ``company_id``.
    """
    pairs = (site_rows.select("company_id", F.col("country").alias("_site_country"))
                      .distinct().withColumn("_match", F.lit(True)))
    first = site_rows.groupBy("company_id").agg(F.min("country").alias("_first_country"))
    joined = (profiles
              .join(pairs, (profiles["company_id"] == pairs["company_id"])
                    & (profiles["country"] == pairs["_site_country"]), "left")
              .drop(pairs["company_id"]).drop("_site_country")
              .join(first, "company_id", "left"))
    wrong = F.col("country").isNull() | F.col("_match").isNull()
    return (joined.withColumn("addressl3", F.when(wrong, F.col("country")))
                  .withColumn("country", F.when(wrong, F.col("_first_country"))
                              .otherwise(F.col("country")))
                  .drop("_match", "_first_country"))


def clean_profiles(raw: DataFrame, site_rows: DataFrame) -> DataFrame:
    """Scraped profiles to the staged company table."""
    df = raw.withColumn("company_name", normalise_name(F.col("company_name")))
    df = split_phone(df).dropDuplicates()
    return repair_country(df, site_rows).select(*PROFILE_COLUMNS)


def clean_company_profiles(spark: SparkSession, root: str) -> DataFrame:
    return clean_profiles(operators(spark, root), sites(spark, root))


def dirtify_profiles(clean: DataFrame, copy_ids: Collection[int] | None = None,
                     blank_ids: Collection[int] | None = None, ids: DataFrame | None = None) -> DataFrame:
    """Rows of companies in ``copy_ids`` appear once more, and companies in
    ``blank_ids`` lose their ticker.  By default these are the company with
    the smallest and the one with the largest ``company_id`` in ``ids`` (a
    table with the same companies that costs less to read, or ``clean``)."""
    ids = clean if ids is None else ids

    def chosen(given: Collection[int] | None, end: Column) -> Column:
        return F.col("company_id") == ids.agg(end).scalar() if given is None else F.col("company_id").isin(list(given))

    out = inject_nulls(clean, "ticker", chosen(blank_ids, F.max("company_id")))
    return inject_duplicates(out, chosen(copy_ids, F.min("company_id")))


def dirtify_company_profiles(spark: SparkSession, root: str, copy_ids: Collection[int] | None = None,
                             blank_ids: Collection[int] | None = None) -> DataFrame:
    """Dirty company layer with copied rows and missing tickers."""
    # Cleaning keeps every company, so the raw table has the same ids.
    return (dirtify_profiles(clean_company_profiles(spark, root), copy_ids, blank_ids, operators(spark, root))
            .select("company_id", "company_name", "ticker", "country", "phone"))


def profile_roundtrip(clean: DataFrame, path: str) -> DataFrame:
    """Write profiles to headered UTF-8 CSV and read them back with the
    declared schema."""
    write_csv(clean, path)
    return read_csv(clean.sparkSession, path, STAGED_PROFILE_SCHEMA)


def profile_layers_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    from skyledger.session import scratch_path
    return profile_roundtrip(clean_company_profiles(spark, root),
                             scratch_path(spark, "profiles_csv"))


# -- stored pages -------------------------------------------------------------

def web_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "web_pages")


def page_tables(pages: DataFrame, css_class: str = "lookup-table", index: int = 0,
                skip_rows: int = 0) -> DataFrame:
    return extract_tables(pages.select("page_id", "html"), css_class=css_class,
                          index=index, skip_rows=skip_rows)


def extract_page_tables(spark: SparkSession, root: str, css_class: str = "lookup-table",
                        index: int = 0, skip_rows: int = 0) -> DataFrame:
    """Rows of the n-th table with the given class of every stored page."""
    return page_tables(web_pages(spark, root), css_class, index, skip_rows)


def listed_symbols(pages: DataFrame, column: str = "Symbol") -> DataFrame:
    """Distinct non-empty symbols of the lookup tables of search pages.

    The header row names the columns, so the symbol column is found per
    page, with a window over the rows of its table: each page is parsed once.
    """
    rows = page_tables(pages.filter((F.col("kind") == "search") & F.col("page_id").isNotNull()))
    place = F.max(F.when(F.col("row_no") == 0, F.array_position("cells", column))).over(
        Window.partitionBy("page_id"))
    symbols = (rows.withColumn("_place", place).filter((F.col("row_no") > 0) & (F.col("_place") > 0))
                   .select(strip_space(F.get("cells", (F.col("_place") - 1).cast("int"))).alias("symbol")))
    return symbols.filter(F.col("symbol").isNotNull() & (F.col("symbol") != "")).distinct()


def search_symbols(spark: SparkSession, root: str) -> DataFrame:
    return listed_symbols(web_pages(spark, root))


# Profile page fields: element tag and exact class attribute.
PROFILE_FIELDS = {"company_name": ("h1", "co-name"), "profile": ("section", "co-desc"),
                  "industry": ("span", "co-field"), "address": ("p", "co-addr"),
                  "phone": ("a", "co-phone"), "website": ("a", "co-web")}
INDUSTRY_PREFIX = "Industry: "


def profile_records(pages: DataFrame) -> DataFrame:
    """One record per profile page, ``rejected`` when a field is absent."""
    profiles = pages.filter(F.col("kind") == "profile").select("page_id", "url", "html")
    elements = extract_elements(profiles, list(PROFILE_FIELDS.values()))
    elements = elements.withColumn("text", strip_space("text"))
    is_field = (F.col("css_class") == "co-field") & (F.col("tag") == "span")
    elements = (elements.filter(~is_field | F.col("text").startswith(INDUSTRY_PREFIX))
                        .withColumn("text", F.when(is_field, F.col("text").substr(
                            F.lit(len(INDUSTRY_PREFIX) + 1), F.length("text"))).otherwise(F.col("text"))))
    rec = records_from_elements(elements, PROFILE_FIELDS)
    lines = F.split(F.col("address"), r"\s*\n\s*")
    out = (profiles.select("page_id", url_segment_after("url", "/quote/").alias("ticker"))
                   .join(rec, "page_id", "left")
                   .select("page_id", "ticker", "company_name", "profile", "industry",
                           F.get(lines, 0).alias("addressl1"),
                           F.get(lines, 1).alias("addressl2"), "phone", "website"))
    fields = ["company_name", "profile", "industry", "addressl1", "addressl2", "phone", "website"]
    rejected = F.lit(False)
    for c in fields:
        rejected = rejected | F.col(c).isNull()
    return out.withColumn("rejected", rejected)


def extract_profile_records(spark: SparkSession, root: str) -> DataFrame:
    return profile_records(web_pages(spark, root))


def directory(pages: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Cleaned profiles of the companies listed on search pages.  ``records``
    are the profile records of the same pages, if they are stored already."""
    records = (profile_records(pages) if records is None else records).filter(~F.col("rejected"))
    listed = listed_symbols(pages)
    joined = records.join(listed, records["ticker"] == listed["symbol"], "inner")
    out = split_phone(joined).select("ticker", "company_name", "profile", "industry",
                                     "addressl1", "addressl2", "phone_prefix", "phone",
                                     "website")
    return out.dropDuplicates()


def company_directory(spark: SparkSession, root: str) -> DataFrame:
    return directory(web_pages(spark, root))
