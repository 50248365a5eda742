"""Readers and writers for raw extracts and published tables."""

from ledgerline.sources.raw import RawTables, read_raw
from ledgerline.sources.files import read_csv, write_csv, write_parquet_tables, write_json_report

__all__ = ["RawTables", "read_raw", "read_csv", "write_csv", "write_parquet_tables", "write_json_report"]
