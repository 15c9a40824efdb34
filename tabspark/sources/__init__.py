"""Declared schemas and readers/writers for the project's tables and files."""

from tabspark.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
