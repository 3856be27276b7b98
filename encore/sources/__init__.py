"""Readers for the tables, text exports and message streams the jobs consume."""

from encore.sources.tables import TABLE_COLUMNS, read_table, table_path
from encore.sources.streams import table_stream

__all__ = ["TABLE_COLUMNS", "read_table", "table_path", "table_stream"]
