"""Reading and writing datasets: Parquet tables, CSV files and JDBC tables."""

from skyledger.sources.tables import RAW_SCHEMAS, read_raw, read_table
from skyledger.sources.files import (read_csv, write_csv, write_dataset,
                                     write_layers, load_manifest)
from skyledger.sources.jdbc import read_tables, write_table

__all__ = ["RAW_SCHEMAS", "read_raw", "read_table", "read_csv", "write_csv",
           "write_dataset", "write_layers", "load_manifest", "read_tables",
           "write_table"]
