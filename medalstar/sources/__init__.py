"""Files and named tables."""

from medalstar.sources.files import load_delimited, read_table_file, scan_parquet, sink_csv
from medalstar.sources.tables import TableStore, sql_transform

__all__ = ["TableStore", "load_delimited", "read_table_file", "scan_parquet", "sink_csv", "sql_transform"]
