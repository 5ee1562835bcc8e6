"""Raw input tables and their declared schemas.

Each raw dataset is one Parquet table ``<root>/<name>.parquet`` (a file or
a folder of part files).  Reading with the declared schema keeps column
types stable across loads and lets Catalyst prune columns and push filters
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the raw layer, as Spark DDL.
RAW_SCHEMAS: dict[str, str] = {
    "airport_sites": (
        "airport_code string, company_id bigint, site_name string, "
        "country string, opened_year int"),
    "airport_operators": (
        "company_id bigint, company_name string, ticker string, "
        "profile string, industry string, addressl1 string, "
        "addressl2 string, country string, phone string, website string"),
    "daily_movements": (
        "airport_code string, counter_id bigint, report_date string, "
        "departures bigint, arrivals bigint, merged string, page_no int, "
        "line_no int, loaded_at timestamp_ntz"),
    "traffic_sheets": "doc_id bigint, row_no int, cells array<string>",
    "share_quotes": (
        "ticker string, quote_date string, open string, high string, "
        "low string, close string, adj_close string, volume string"),
    "case_reports": (
        "location string, continent string, report_date string, "
        "total_cases double, new_cases double, stringency_index double, "
        "population string"),
    "env_kpis": (
        "source_id bigint, airport string, row_no int, kpi string, "
        "unit string, y2017 string, y2018 string, y2019 string, "
        "y2020 string, spacer string"),
    "web_pages": (
        "page_id bigint, url string, kind string, fetched_at timestamp_ntz, "
        "html string"),
    "esg_peers": (
        "airport string, esg_score double, percentile string, level string, "
        "environment_risk double, social_risk double, "
        "governance_risk double"),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the schema stored in the files."""
    return spark.read.parquet(table_path(root, name))


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a raw input table with its declared schema.

    Floating point NaN in double columns is turned into NULL, so that
    missing values have one representation downstream.
    """
    from pyspark.sql import functions as F

    df = spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(root, name))
    doubles = [f.name for f in df.schema.fields
               if f.dataType.typeName() == "double"]
    if doubles:
        df = df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double"))
                             for c in doubles})
    return df
