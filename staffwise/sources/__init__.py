"""Readers and writers for the HR tables."""

from staffwise.sources.releases import Releases, publish_tables
from staffwise.sources.tables import (
    export_csv,
    read_csv_export,
    read_jdbc,
    read_raw_csv,
    read_table,
    table_path,
    write_table,
)

__all__ = [
    "export_csv",
    "read_csv_export",
    "read_jdbc",
    "read_raw_csv",
    "read_table",
    "Releases",
    "publish_tables",
    "table_path",
    "write_table",
]
