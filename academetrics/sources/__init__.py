"""Readers and writers: Parquet tables by name, headed CSV files."""

from academetrics.sources.csv import read_csv, read_csv_with_rejects, write_csv
from academetrics.sources.tables import read_table, read_tables, table_path

__all__ = ["read_csv", "read_csv_with_rejects", "read_table", "read_tables", "table_path", "write_csv"]
